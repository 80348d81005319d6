"""Tests for the quality rule ledger, filtering policies and rule ablations."""

import random
from collections import Counter

from auditloom import cli
from auditloom.llm import jobs, quality
from auditloom.llm.__main__ import COMMANDS
from auditloom.llm.text import WORD_PATTERN
from auditloom.plain_sql import load_sql_query
from tests.compare import assert_matches_sql, physical_plan
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    random_words,
    collect_records,
    with_extra_columns,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_lines(seed, template="{}."):
    return "\n".join(
        template.format(" ".join(random_words(100 * seed + n, 12))) for n in range(10)
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = [
        "a",
        "b",
        "é😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n\n ",
        "a a a",
        "a a a a",
        " ".join(random_words(1, 40_000) * 2 + ["end"]),
    ]
    ledger_rows = collect_records(
        quality.build_ledger(documents(spark, enumerate(texts))), "doc_id"
    )
    actual = [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in ledger_rows]
    assert actual == [reference_quality_metrics(text) for text in texts]


def test_each_rule_sets_distinct_failure_bit(spark):
    # Each synthetic text violates exactly one rule.
    failing_text_by_rule = {
        "too_short": " ".join(random_words(1, 49)) + ".",
        "repetitive": " ".join(random_words(2, 30) * 2) + ".",
        "symbol_heavy": make_lines(3, "{}##."),
        "repeated_lines": "\nThanks.\n".join(make_lines(4).split("\n")),
        "odd_word_length": " ".join(word * 4 for word in random_words(5, 60)) + ".",
        "shouting": make_lines(6).upper(),
        "few_letters": " ".join(word + "12345" for word in random_words(7, 60)) + ".",
        "bullet_list": make_lines(8, "- {}."),
        "trailing_off": make_lines(9, "{}... \r"),
        "unpunctuated": make_lines(10, "{}"),
    }
    texts = [
        *failing_text_by_rule.values(),
        make_lines(11),
        " ".join(random_words(12, 50)) + ".",
        None,
    ]
    ledger_rows = collect_records(
        quality.build_ledger(documents(spark, enumerate(texts))), "doc_id"
    )
    assert list(failing_text_by_rule) == list(quality.RULES)
    assert [row["failure_bits"] for row in ledger_rows] == [
        1 << n for n in range(10)
    ] + [0, 0, 1]


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    failures = [
        [],
        ["too_short"],
        ["shouting"],
        ["bullet_list"],
        ["bullet_list", "unpunctuated"],
    ]
    rows = [
        (10**n, quality.rules_to_bitmask(rules)) for n, rules in enumerate(failures)
    ]
    ledger_df = spark.createDataFrame(rows, "n_words long, failure_bits long")
    kept_flags = [
        [
            row["kept"]
            for row in collect_records(
                quality.apply_policy(ledger_df, policy), "n_words"
            )
        ]
        for policy in quality.POLICIES
    ]
    assert kept_flags == [[1, 0, 1, 1, 1], [1, 0, 0, 1, 0], [1, 0, 0, 0, 0]]

    ablations = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.compute_ablations(ledger_df).collect()
    }
    assert ablations[1, "shouting"] == (4, 1, 0, 0)
    assert ablations[2, "bullet_list"] == (2, 2, 1, 10_000)
    assert ablations[3, "bullet_list"] == (1, 2, 1, 1000)
    assert quality.compute_ablations(ledger_df.limit(0)).isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, make_lines(1)),
        (1, make_lines(1)),
        (None, make_lines(2)),
        (2, None),
        (3, ""),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "n_words", "kept", "_measured", "document"
    )
    filtered_df = quality.filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    filtered_rows = collect_records(filtered_df, "doc_id")
    assert [(row["doc_id"], row["kept"]) for row in filtered_rows] == [
        (1, "kept")
    ] * 2 + [(None, "kept")]

    ledger_rows = collect_records(quality.build_ledger(docs_df), "doc_id")
    assert [row["n_words"] for row in ledger_rows] == [120, 120, 0, 0, 120]
    assert extra_columns_preserved(filtered_rows + ledger_rows)
    assert quality.filter_documents(docs_df.limit(0)).isEmpty()


def test_filter_tokenizes_once_without_shuffle(spark, sample_dir):
    plan = physical_plan(
        quality.filter_documents(jobs.read_table(spark, sample_dir)), "formatted"
    )
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_job_matches_reference_sql(spark, sample_dir):
    query = load_sql_query("llm", "quality_ledger")
    assert_matches_sql(jobs.quality_ledger(spark, sample_dir), query, sample_dir)


def test_kept_flag_matches_labels(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    labeled_rows = collect_records(
        jobs.quality_ledger(spark, sample_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["kept"] == (row["quality"] == 1 and not row["base_failed"])
        for row in labeled_rows
    )


def test_ablations_command_reads_ledger_command_output(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    cli.main(
        ["quality_ledger", sample_dir, "--output", str(tmp_path / "ledger")], COMMANDS
    )
    cli.main(["quality_ablations", str(tmp_path / "ledger"), "--show", "30"], COMMANDS)
    assert capsys.readouterr().out.count("symbol_heavy") == len(quality.POLICIES)
