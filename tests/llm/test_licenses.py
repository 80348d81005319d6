"""Tests for license template matching and license inheritance from parent directories."""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from auditloom.llm.license_texts import TEMPLATES
from auditloom.llm.licenses import scan_licenses
from tests.compare import physical_plan
from tests.llm.corpus import (
    create_df,
    random_words,
    collect_records,
    with_extra_columns,
)

SAMPLE_CODE = "\n".join(" ".join(random_words(seed, 8)) for seed in range(20))


def create_source_files_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string())


def as_line_comments(text):
    return "".join(f"# {line.strip()}\n" for line in text.splitlines())


def test_cosine_similarity_matches_dense_reference(spark):
    templates = {
        "A": ["license to use and use again"],
        "B": ["no license to copy", "copy it"],
    }
    texts = [
        "A license to use, by Ann.",
        "license: copy copy copy it",
        "No license to use",
    ]

    def count_terms(text):
        words = re.findall("[a-z]+", text.lower())
        return Counter(words + list(map(" ".join, zip(words, words[1:]))))

    with_spdx = {
        name: [*variants, f"SPDX-License-Identifier: {name}"]
        for name, variants in templates.items()
    }
    template_terms = [
        (name, count_terms(text))
        for name, variants in with_spdx.items()
        for text in variants
    ]
    doc_freq = Counter(term for _, counts in template_terms for term in counts)
    idf = {
        term: 1 + math.log((1 + len(template_terms)) / (1 + n))
        for term, n in doc_freq.items()
    }

    def cosine(*term_counts):
        a, b = (
            {t: (1 + math.log(n)) * idf.get(t, 1) for t, n in tf.items()}
            for tf in term_counts
        )
        dot_product = sum(a[term] * b.get(term, 0) for term in a)
        return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())

    files_df = create_source_files_df(
        spark, [(n, f"f{n}", text) for n, text in enumerate(texts)]
    )
    for text, row in zip(
        texts, collect_records(scan_licenses(files_df, templates, 0.0), "doc_id")
    ):
        best_score, name = max(
            (cosine(count_terms(text), counts), name) for name, counts in template_terms
        )
        assert (row["license"], row["cosine"]) == (name, pytest.approx(best_score))


def test_file_uses_own_license_or_inherits_from_nearest_license_file(spark):
    mit, bsd, apache = (
        TEMPLATES[name][-1] for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
    )
    cases = {
        "p/LICENSE": (f"Copyright 2020 Ann Example\n\n{mit}", "MIT", "license_file"),
        "p/a.py": (SAMPLE_CODE, "MIT", "inherited"),
        "p/x/y/z/deep.py": (SAMPLE_CODE, "MIT", "inherited"),
        "p/own.py": (as_line_comments(apache) + SAMPLE_CODE, "Apache-2.0", "header"),
        "p/old.c": (
            as_line_comments(TEMPLATES["GPL-2.0"][-1]) + SAMPLE_CODE,
            "GPL-2.0",
            "header",
        ),
        "p/tag.c": (
            f"// SPDX-License-Identifier: MPL-2.0\n{SAMPLE_CODE}",
            "MPL-2.0",
            "header",
        ),
        "p/end.md": (
            f"{SAMPLE_CODE * 2000}\nLicensed under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "header",
        ),
        "p/talk.md": (
            "She had no permission to drive without a license.",
            "MIT",
            "inherited",
        ),
        "p/lib/COPYING.txt": (
            f"All rights reserved.\n{bsd}",
            "BSD-3-Clause",
            "license_file",
        ),
        "p/lib/sub/b.py": (SAMPLE_CODE, "BSD-3-Clause", "inherited"),
        "p/library/c.py": (SAMPLE_CODE, "MIT", "inherited"),
        "p/vendor/LICENSE": ("Ask us first.", None, "license_file"),
        "p/vendor/d.py": (SAMPLE_CODE, None, "inherited"),
        "p/tools/license_check.py": (SAMPLE_CODE, "MIT", "inherited"),
        "p/tools/g.py": (SAMPLE_CODE, "MIT", "inherited"),
        "r/MIT-LICENSE.txt": (mit, "MIT", "license_file"),
        "r/h.rb": (SAMPLE_CODE, "MIT", "inherited"),
        "q/e.py": (SAMPLE_CODE, None, "none"),
        "q/f.py": (
            f"{SAMPLE_CODE}\nAll rights reserved.",
            "LicenseRef-Reserved",
            "header",
        ),
    }
    scanned_df = scan_licenses(
        create_source_files_df(
            spark, [(0, path, text) for path, (text, *_) in cases.items()]
        )
    )
    rows_by_path = {row["path"]: row for row in collect_records(scanned_df)}
    expected = {path: case[1:] for path, case in cases.items()}
    assert {
        path: (row["license"], row["origin"]) for path, row in rows_by_path.items()
    } == expected
    assert rows_by_path["p/lib/sub/b.py"]["license_path"] == "p/lib/COPYING.txt"
    assert "Python" not in physical_plan(scanned_df)


def test_distinguishes_related_licenses_regardless_of_line_wrapping(spark):
    notices = [
        (name, text) for name, variants in TEMPLATES.items() for text in variants
    ]
    wrapped = (textwrap.fill(" ".join(text.split()), 90) for _, text in notices)
    headers = (
        as_line_comments(f"Copyright 2020 Ann Example\n\n{text}") for text in wrapped
    )
    files_df = create_source_files_df(
        spark,
        [(n, f"f{n}.py", header + SAMPLE_CODE) for n, header in enumerate(headers)],
    )
    licenses = [
        row["license"] for row in collect_records(scan_licenses(files_df), "doc_id")
    ]
    assert licenses == [name for name, _ in notices]


def test_license_title_takes_precedence_over_cited_license(spark):
    titles = {
        "Apache-2.0": "\n      Apache License\n   Version 2.0, January 2004",
        "CC0-1.0": "Creative Commons Legal Code\r\n\r\nCC0 1.0 Universal",
        "LGPL-2.1": "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999",
    }
    # Synthetic license body.
    body = f"\n\n{SAMPLE_CODE}\nYou may instead use the GNU General Public License, version 2.\n{SAMPLE_CODE}"
    files_df = create_source_files_df(
        spark, [(0, f"{name}/COPYING", title + body) for name, title in titles.items()]
    )
    assert [
        row["license"] for row in collect_records(scan_licenses(files_df), "path")
    ] == list(titles)


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    mit = TEMPLATES["MIT"][0]
    apache = TEMPLATES["Apache-2.0"][0]
    rows = [(1, "LICENSE-MIT", mit), (2, "/LICENSE-APACHE", apache), (3, "a//b", None)]
    rows += [(4, "", ""), (4, "", ""), (5, None, SAMPLE_CODE), (None, None, mit)]
    files_df = with_extra_columns(
        create_source_files_df(spark, rows), "license", "passages", "folders", "notices"
    )
    licenses = [
        row["license"] for row in collect_records(scan_licenses(files_df), "doc_id")
    ]
    assert licenses == ["MIT", *["Apache-2.0"] * 4, None, "MIT"]


def test_handles_empty_input(spark):
    assert scan_licenses(create_source_files_df(spark, [])).isEmpty()
