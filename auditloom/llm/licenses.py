"""Detect each file's license from its own notice, falling back to the nearest license file.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors of
unigrams and bigrams. Dot products are computed by joining on term with a small template index.
Uses only built-in DataFrame operations, and shuffles notices and paths rather than whole files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from auditloom.llm.frames import keep, let
from auditloom.llm.license_texts import FALLBACK_LICENSE, TEMPLATES
from auditloom.operators.joins import skew_join
from auditloom.sources.tables import create_literal_df

# The template index is broadcast, so larger template sets are rejected.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_LICENSE_FILE = (
    r"(?i)(^|/)((un|(apache|bsd|[al]?gpl|mit)[_-])?licen[cs]es?|copying)([._-][^/]*)?$"
)
# Extensions of code and data files, which may be named like license files but grant no license.
_PROGRAM_FILE = (
    r"(?i)\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|py|pyc|pyi|rb|rs|scala|sh|sql|swift"
    r"|toml|ts|tsx|xml|yaml|yml)$"
)
# Long license texts cite other licenses, so the title (first line or two) identifies them best.
_TITLE_PATTERNS = (r"\A\s*+(.*)", r"\A\s*+(.*+\s*+.*)")
# A line containing one of these keywords may be part of a notice.
_LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|rights|permission|warrant|redistribut|public domain|creative commons"
# Maximum number of other lines between consecutive keyword lines of the same notice.
_NOTICE_GAP = 2


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return the ``license`` and match evidence for each file (``doc_id``, ``path``, ``text``).

    Paths must be slash-separated and start with a prefix that identifies the project. ``origin`` is
    ``header`` for a notice anywhere in the file, ``license_file`` for a file such as LICENSE (also
    matched on its full text and title), ``inherited`` if taken from the nearest directory with a
    license file, or ``none``. ``cosine`` is the similarity score and ``license_path`` is the file
    that matched. If a file contains several licenses, the best match is reported. A license file
    that matches no template still overrides those in parent directories, so it and the files that
    inherit from it get a null license. Source code, such as ``license.py``, is never treated as a
    license file.

    Ties are broken by license, then path, in code point order. Null or empty text has no notice,
    and files with a null path are excluded from inheritance in both directions. Texts are searched
    in full. Each input row produces one output row, including duplicates and rows with null ids.
    Other columns are ignored. Empty input produces empty output.
    """
    path = col("path")
    text = coalesce("text", lit(""))
    has_license_filename = path.rlike(_LICENSE_FILE) & ~path.rlike(_PROGRAM_FILE)
    is_license_file = coalesce(has_license_filename, lit(False))
    titles = (regexp_extract(text, pattern, 1) for pattern in _TITLE_PATTERNS)
    text_and_titles = when(is_license_file, array(text, *titles)).otherwise(array())
    passages = array_distinct(concat(_extract_notices(text), text_and_titles)).alias(
        "passages"
    )
    scanned = keep(files.select("doc_id", "path", passages))

    # Score identical sets of notices once. Key files without notices by path to avoid skew.
    hash_input = when(size("passages") > 0, to_json("passages")).otherwise(col("path"))
    scanned = scanned.withColumn("notices", unhex(sha2(hash_input, 256)))
    matches = _find_best_matches(
        scanned, _build_template_index(files.sparkSession, templates), min_cosine
    )
    folders = array_remove(split(regexp_replace(path, "[^/]*$", ""), "/"), "")
    file_matches = skew_join(
        scanned.drop("passages"), matches, ["notices"], "left"
    ).drop("notices")
    file_matches = keep(file_matches.withColumn("folders", folders))

    direct_match = struct("license", "cosine", "path")
    sort_key = struct(-coalesce("cosine", lit(0.0)), "license", "path")
    license_files = file_matches.filter(is_license_file)
    directory_licenses = license_files.groupBy("folders").agg(
        min_by(direct_match, sort_key).alias("above")
    )
    declares_license = is_license_file | col("license").isNotNull()
    resolved_match = when(declares_license, direct_match).otherwise(col("above"))
    origin = (
        when(is_license_file, "license_file")
        .when(declares_license, "header")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    return skew_join(
        file_matches,
        _resolve_inherited_licenses(file_matches, directory_licenses),
        ["folders"],
        "left",
    ).select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        origin.alias("origin"),
        resolved_match["cosine"].alias("cosine"),
        resolved_match["path"].alias("license_path"),
    )


def _extract_notices(text: Column) -> Column:
    """Extract each line with a license keyword, plus each block spanning nearby keyword lines."""

    def build_notices(lines: Column, keyword_line_nums: Column) -> Column:
        def make_boundary_predicate(direction: int):
            def has_no_neighbor(line_num: Column, index: Column) -> Column:
                gap = F.abs(get(keyword_line_nums, index + direction) - line_num) - 1
                return coalesce(gap > _NOTICE_GAP, lit(True))

            return has_no_neighbor

        def join_lines(first: Column, last: Column) -> Column:
            return array_join(F.slice(lines, first + 1, last - first + 1), "\n")

        blocks = zip_with(
            F.filter(keyword_line_nums, make_boundary_predicate(-1)),
            F.filter(keyword_line_nums, make_boundary_predicate(1)),
            join_lines,
        )
        return concat(
            transform(keyword_line_nums, lambda line_num: lines[line_num]), blocks
        )

    def extract_from_lines(lines: Column) -> Column:
        keyword_line_nums = array_compact(
            transform(
                lines,
                lambda line, index: when(line.rlike(_LICENSE_KEYWORD_PATTERN), index),
            )
        )
        return let(keyword_line_nums, lambda line_nums: build_notices(lines, line_nums))

    return let(split(text, "\n"), extract_from_lines)


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram per ``passage``."""

    def append_bigrams(words: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return concat(word, lit(" "), get(words, index + 1))

        return concat(words, array_compact(transform(words, build_bigram)))

    words = regexp_extract_all(lower("passage"), lit(r"\p{L}+|\p{N}+"), 0)
    terms = passages.select(
        *key_cols, explode(let(words, append_bigrams)).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Index each ``term`` with its ``idf`` and its L2-normalized ``weight`` in each template."""
    license_texts = [
        (license_id, text)
        for license_id, variants in templates.items()
        for text in (*variants, f"SPDX-License-Identifier: {license_id}")
    ]
    if not 0 < sum(len(text) for _, text in license_texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Give templates of up to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    rows = [
        (template_id, *template) for template_id, template in enumerate(license_texts)
    ]
    templates_df = create_literal_df(
        spark, rows, "template int, license string, passage string"
    )
    base_idf = log(
        (1 + len(license_texts)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    tf_idf = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template")))
    terms = _term_frequencies(templates_df, "template", "license").withColumn(
        "idf", 1 + base_idf
    )
    return keep(terms.withColumn("weight", tf_idf / l2_norm).drop("tf"))


def _find_best_matches(
    scanned: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best-matching ``license`` across the passages in each set of ``notices``."""
    passages = scanned.select(
        "notices", posexplode("passages").alias("number", "passage")
    )
    terms = _term_frequencies(passages.distinct(), "notices", "number")
    # Out-of-vocabulary terms (e.g. author names) get the minimum IDF, as if in every template.
    terms = terms.join(
        broadcast(index.select("term", "idf").distinct()), "term", "left"
    )
    tf_idf = col("tf") * coalesce("idf", lit(1.0))
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("notices", "number")))
    sort_key = struct(col("license") == FALLBACK_LICENSE, -col("cosine"), "license")
    return (
        terms.select("notices", "number", "term", (tf_idf / l2_norm).alias("value"))
        .join(broadcast(index), "term")
        .groupBy("notices", "number", "template", "license")
        .agg(F.round(F.sum(col("value") * col("weight")), 9).alias("cosine"))
        .filter(col("cosine") >= min_cosine)
        .groupBy("notices")
        .agg(min_by(struct("license", "cosine"), sort_key).alias("match"))
        .select("notices", "match.*")
    )


def _resolve_inherited_licenses(
    files: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Find the nearest license file for each directory, in the directory itself or an ancestor."""
    directories = files.select("folders").dropna().distinct()
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), size("folders")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("folders", 1, col("depth")))
    licensed_ancestors = skew_join(
        ancestors,
        directory_licenses.withColumnRenamed("folders", "ancestor"),
        ["ancestor"],
    )
    return licensed_ancestors.groupBy("folders").agg(
        max_by("above", "depth").alias("above")
    )
