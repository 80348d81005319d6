"""Tests for column expression helpers."""

import fnmatch
import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, lit

from auditloom.functions import (
    handles,
    names,
    numbers,
    patterns,
    ranges,
    rights,
    statements,
    times,
)
from auditloom.settings import MAX_SETTINGS, Settings
from tests.builders import at, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_fold_normalizes_only_case_and_trailing_spaces(spark):
    raw_names = ["WEB1  ", " Web1", "CAFÉ", "tab\t", "wide\u3000", ""]
    expected = ["web1", " web1", "café", "tab\t", "wide\u3000", ""]
    assert evaluate(spark, names.fold, [*raw_names, None]) == [*expected, None]
    assert list(map(names.fold_text, raw_names)) == expected


def test_is_one_of_returns_false_for_null_name_or_empty_list(spark):
    assert evaluate(
        spark, lambda name: names.is_one_of(name, ["A "]), ["a", "b", None]
    ) == [
        True,
        False,
        False,
    ]
    assert evaluate(spark, lambda name: names.is_one_of(name, []), ["a", None]) == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    "name", ["Sales", "a", "A_1 ", "ak", "a b", " a", "éa", "i\u0307", ""]
)
def test_name_equals_pushdown_predicate_matches_all_name_variants(spark, name):
    stored_names = [
        "sales",
        "sALES  ",
        "sal",
        "a",
        "A ",
        "a_1",
        "A\u212a",
        "A B",
        " A",
        "ÉA",
        "İ",
        " ",
    ]
    matches = evaluate(
        spark, lambda column: names.name_equals(column, name), stored_names
    )
    assert matches == [
        names.fold_text(value) == names.fold_text(name) for value in stored_names
    ]
    assert any(matches)


def test_string_truncation_counts_code_points(spark):
    texts = ["📦é📦x", "a", None]
    assert evaluate(spark, lambda text: names.keep_left(text, 2), texts) == [
        "📦é",
        "a",
        None,
    ]
    assert evaluate(spark, lambda text: names.keep_right(text, 2), texts) == [
        "📦x",
        "a",
        None,
    ]


def test_timestamp_conversions_ignore_dst_and_preserve_century(spark):
    timestamps = [
        at("2024-03-10 02:30"),
        at("2024-11-03 01:59:59.999999"),
        at("1900-01-01 00:59:59.5"),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]

    def round_trip_epoch_hour(column):
        return times.from_epoch_hour(times.to_epoch_hour(column))

    def round_trip_instant(column):
        return times.as_wall_clock(times.as_instant(column))

    assert evaluate(spark, times.hour_bucket, timestamps, "timestamp_ntz") == hours
    assert evaluate(spark, round_trip_epoch_hour, timestamps, "timestamp_ntz") == hours
    assert evaluate(spark, round_trip_instant, timestamps, "timestamp_ntz") == [
        ts.replace(microsecond=0) for ts in timestamps
    ]


def test_extracts_day_label_and_month(spark):
    timestamps = [
        at("2024-01-05 23:29:59.9"),
        at("2024-01-05 23:30"),
        at("2024-01-05 23:59"),
    ]
    assert set(evaluate(spark, times.day_label, timestamps, "timestamp_ntz")) == {
        "01/05/24"
    }
    assert set(evaluate(spark, times.month_of, timestamps, "timestamp_ntz")) == {
        date(2024, 1, 1)
    }


def test_slot_start_ignores_time_zone_and_handles_pre_epoch_timestamps(spark):
    expected_starts = {
        "2024-01-05 23:29:59.9": "2024-01-05 23:00",
        "2024-01-05 23:30": "2024-01-05 23:30",
        "2024-03-10 02:59": "2024-03-10 02:30",
        "1900-01-01 00:00:00.000001": "1900-01-01 00:00",
        "1969-12-31 23:59:59": "1969-12-31 23:30",
    }
    half_hour_start = partial(times.slot_start, length=timedelta(minutes=30))
    starts = evaluate(spark, half_hour_start, map(at, expected_starts), "timestamp_ntz")
    assert starts == list(map(at, expected_starts.values()))


@pytest.mark.parametrize("wanted", [[], [-2, -1, 0, 7], range(-90, 90, 3)])
def test_range_predicates_handle_few_and_many_ranges(spark, wanted):
    days = range(-100, 100)
    expected = [day in wanted for day in days]
    assert (
        evaluate(spark, partial(ranges.is_among, numbers=wanted), days, "bigint")
        == expected
    )

    day_predicate = partial(ranges.is_on_days, days=wanted)
    for base_time in (at("1970-01-01"), at("1970-01-01 23:59:59.999999")):
        timestamps = [base_time + timedelta(day) for day in days]
        assert evaluate(spark, day_predicate, timestamps, "timestamp_ntz") == expected


def test_years_before_handles_leap_day():
    assert times.years_before(datetime(2024, 2, 29, 7, 30)) == datetime(
        2023, 2, 28, 7, 30
    )


def test_integer_divide_truncates_and_returns_null_for_zero_divisor(spark):
    quotients = evaluate(
        spark, lambda n: numbers.integer_divide(lit(7), n), [2, -2, 0], "bigint"
    )
    assert quotients == [3, -3, None]


def test_is_at_least_multiple_is_exact_beyond_64_bits(spark):
    values = [-(2**63), -(2**62), -5, -1, 0, 1, 4, 5, 2**62, 2**63 - 1]
    pairs_df = make_df(
        spark, "number bigint, base bigint", product(values, [*values, None])
    )
    for row in pairs_df.withColumn(
        "holds", numbers.is_at_least_multiple("number", 5, "base")
    ).collect():
        assert row.holds == (None if row.base is None else row.number >= 5 * row.base)


def test_parses_rights_from_names_lists_numbers_and_generic_bits(spark):
    expected_levels = {
        "FullControl": "FullControl",
        "268435456": "FullControl",
        "Modify, Synchronize": "Modify",
        "ReadAndExecute,Write, Delete": "Modify",
        "-1610612736": "ReadAndExecute",
        "Read, Write": "Read",
        "278": "Write",
        "ListDirectory": "Special",
        "Unheard Of": "None",
        "": "None",
    }
    actual = evaluate(
        spark,
        lambda text: rights.rights_level(rights.rights_mask(text)),
        expected_levels,
    )
    assert actual == list(expected_levels.values())
    assert evaluate(spark, rights.rights_names, [0x10001, 0], "bigint") == [
        "ReadData, Delete",
        "",
    ]


def test_handles_convert_between_binary_and_hex(spark):
    assert evaluate(spark, handles.hex_handle, [b"\x00\xab", b"", None], "binary") == [
        "0x00AB",
        "0x",
        None,
    ]
    assert evaluate(spark, handles.binary_handle, ["0x00ab", "0x", None]) == [
        b"\x00\xab",
        b"",
        None,
    ]
    with pytest.raises(PySparkException, match="CONVERSION_INVALID_INPUT"):
        evaluate(spark, handles.binary_handle, ["0xZZ"])


@pytest.mark.parametrize(
    ("pattern", "matching", "other"),
    [
        ("corp\\b%", "CORP\\bob", "corpbob"),
        ("CORP\\%", "corp\\", "corp%"),
        ("%\\", "a\\", "a"),
        ("[a-c]%", "CORP\\bob", "dan"),
        ("[^c]%", "dan", "CORP\\bob"),
        ("a_c  ", "A📦C ", "ac"),
        ("a%c", "a\nb\nc", "a\nc\n"),
        ("a.c_", "a.cd", "abcd"),
        ("[%_]x", "%x", "ax"),
        ("[[]x]", "[x]", "x"),
        ("[a-]", "-", "b"),
        ("[\\&&d]", "\\", "7"),
        ("", " ", "a"),
    ],
)
def test_wildcards(spark, pattern, matching, other):
    results = evaluate(
        spark, lambda name: patterns.name_matches(name, pattern), [matching, other]
    )
    assert results == [True, False]


@pytest.mark.parametrize("pattern", ["[a", "a[", "[]", "[^]", "[c-a]", "[^c-a]"])
def test_malformed_character_class_matches_nothing(spark, pattern):
    texts = [pattern, "a", "b", "z", ""]
    assert not any(
        evaluate(spark, lambda name: patterns.name_matches(name, pattern), texts)
    )


def test_wildcards_agree_with_fnmatch(spark):
    rng = random.Random(3)
    like_to_glob = {
        "%": "*",
        "_": "?",
        "a": "a",
        "b": "b",
        "\\": "\\",
        "[ab]": "[ab]",
        "[^a]": "[!a]",
    }
    texts = ["".join(rng.choices("ab\\\n", k=rng.randrange(6))) for _ in range(200)]
    token_lists = [
        rng.choices(["%", *like_to_glob], k=rng.randrange(6)) for _ in range(80)
    ]

    def match_patterns(text):
        return array(
            *(patterns.name_matches(text, "".join(tokens)) for tokens in token_lists)
        )

    assert evaluate(spark, match_patterns, texts) == [
        [
            fnmatch.fnmatchcase(text, "".join(map(like_to_glob.get, tokens)))
            for tokens in token_lists
        ]
        for text in texts
    ]


def test_text_contains_scans_long_text_fully_without_backtracking(spark):
    texts = ["a" * 50_000, "a" * 50_000 + "B"]
    matches = evaluate(
        spark, lambda text: patterns.text_contains(text, "a%a%a%a%a%b"), texts
    )
    assert matches == [False, True]


def test_extracts_object_names(spark):
    text = "SELECT 1 FROM [Dbo].[T] JOIN\ndbo.t, plain JOIN plain xfrom a.b INTO(c.d) USING e.f.g"
    assert evaluate(spark, statements.object_names, [text]) == [["dbo.t", "e.f.g"]]


def test_statement_shape_normalizes_literals_case_and_whitespace(spark):
    cases = {
        " SELECT  a1\r\nFROM t WHERE x IN (1, 22, 333) ": "select a1 from t where x in (?)",
        "set n = 'it''s 5', m = 1.25": "set n = ?, m = ?.?",
        "x = 12ab and _1 = 'open": "x = 12ab and _1 = 'open",
        "\n": "",
    }
    assert evaluate(spark, statements.statement_shape, list(cases)) == list(
        cases.values()
    )


def test_settings_lookup_uses_normalized_name(spark):
    rows = [
        ("SQLInstanceName", "db2"),
        ("sqlinstancename ", "DB1"),
        ("SQLInstanceName", "db2"),
    ]
    settings = Settings.from_table(make_df(spark, "audit_settings", rows))
    assert settings.values("SQLINSTANCENAME") == ["DB1", "db2"]
    assert settings.value("SQLInstanceName") == "DB1"
    assert settings.value("MaxFileCount", "20") == "20"
    assert not settings.knows_infrastructure


def test_rejects_settings_table_over_row_limit(spark):
    settings_df = spark.range(MAX_SETTINGS + 1).selectExpr(
        "'a' param_name", "string(id) param_value"
    )
    with pytest.raises(ValueError, match="more than"):
        Settings.from_table(settings_df)
