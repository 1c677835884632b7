"""Test column expressions against hand-written expected values and plain Python equivalents."""

import csv
import hashlib
import io
import random
from datetime import date
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelmart.enrichment.answers import extract_hits, with_outcome
from reelmart.functions.aggregates import first_non_null
from reelmart.functions.csv_fields import parse_field, has_fields, split_fields
from reelmart.functions.dates import calendar_columns, parse_iso_date, epoch_to_utc_date
from reelmart.functions.display import format_millions, format_with_commas
from reelmart.functions.keys import hash_key
from reelmart.functions.numbers import (
    parse_grouped_integer,
    parse_integer,
    parse_rating,
)
from reelmart.functions.text import contains_ignore_case, normalize_name, split_list
from tests.compare import assert_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected output."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_cases


def test_hash_key_concatenates_values_in_order_and_encodes_null_as_none(check):
    hash_inputs = {
        "Amélie": "Amélie|2024-01-05",
        None: "None|2024-01-05",
        " a ": " a |2024-01-05",
    }
    digests = {
        title: hashlib.md5(text.encode()).hexdigest()
        for title, text in hash_inputs.items()
    }
    check(hash_key("x", F.lit("2024-01-05")), digests)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_date_accepts_only_valid_iso_dates(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
    ]
    check(
        parse_iso_date("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_strict_date_parsing_raises_on_malformed_text_but_allows_null(check):
    check(
        parse_iso_date("x", strict=True), {None: None, "2024-01-05": date(2024, 1, 5)}
    )
    with pytest.raises(SparkRuntimeException, match="malformed date: 2024-02-30"):
        check(parse_iso_date("x", strict=True), {"2024-02-30": None})


def test_epoch_seconds_convert_to_utc_dates(check):
    cases = {0: date(1970, 1, 1), 86_399: date(1970, 1, 1), -1: date(1969, 12, 31)}
    check(epoch_to_utc_date("x"), cases, "bigint")


def test_calendar_columns_use_full_english_names(check):
    calendar_text = F.concat_ws(" ", *calendar_columns("x").values())
    check(
        calendar_text, {date(2024, 9, 1): "2024 9 September Sunday", None: ""}, "date"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsers_require_a_full_match(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys(
        [None, "", "N/A", "NaN", "7.5d", "7,5/10", " 7", "7\n", "1e3"]
    )
    check(
        parse_rating("x"),
        {"7.5/10": 7.5, "7.5": 7.5, "8/": 8.0, "-1": None, **invalid_cases},
    )
    check(
        parse_integer("x"),
        {"12.0": 12, "-007": -7, "12.00": None, "9" * 19: None, **invalid_cases},
    )
    check(
        parse_grouped_integer("x", "$"),
        {"$1,234": 1234, "1,234": None, "$1.5": None, **invalid_cases},
    )


def test_split_list_keeps_duplicate_and_empty_items(check):
    padded = "\tA\N{NO-BREAK SPACE},\N{EM SPACE}B C\n"
    check(
        split_list("x"),
        {"A, A,": ["A", "A", ""], padded: ["A", "B C"], "": [""], None: None},
    )


def test_search_is_literal_and_ignores_case(check):
    check(
        contains_ignore_case("x", "sci.fi ("),
        {"SCI.FI (old)": True, "Sci-Fi (old)": False},
    )
    check(contains_ignore_case("x", "драма"), {"ДРАМА": True, None: None})


def test_normalize_name_changes_only_ascii_characters(check):
    check(
        normalize_name("x"),
        {"The É-Team: 2!": "theÉteam2", "?!\0\n": "", "Мост_": "Мост"},
    )


def test_number_formatting_rounds_half_to_even_and_preserves_sign(check):
    dollar_cases = {
        125_000: "$0.12M",
        135_000: "$0.14M",
        -1: "$-0.00M",
        0: "$0.00M",
        None: "N/A",
    }
    extreme_cases = {1_234_500_000: "$1234.50M", -(2**63): "$-9223372036854.78M"}
    check(format_millions("x"), dollar_cases | extreme_cases, "bigint")
    check(
        format_with_commas("x"),
        {1234.5: "1,234", 3.5: "4", -0.2: "-0", None: "N/A"},
        "double",
    )
    check(format_with_commas("x", 1, "%"), {60.0: "60.0%"}, "double")


def test_first_non_null_skips_null_values_and_sorts_nulls_last(spark):
    rows = [
        (1, None, 1),
        (1, "c", 2),
        (1, "b", 2),
        (1, "a", None),
        (2, "z", None),
        (3, None, 1),
    ]
    df = spark.createDataFrame(rows, "id int, value string, position int")
    result_df = df.groupBy("id").agg(first_non_null("value", "position"))
    assert_rows(result_df, [(1, "b"), (2, "z"), (3, None)])


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "^"])
def test_csv_fields_round_trip_through_csv_writer(check, delimiter):
    rng = random.Random(1)
    cases = {}
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 100:
        lengths = rng.choices(range(4), k=3)
        values = ["".join(rng.choices('a",|\t^\\ é', k=length)) for length in lengths]
        line = io.StringIO()
        csv.writer(
            line, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(values)
        cases[line.getvalue()] = [value or None for value in values]
    values = F.array(
        *(parse_field(split_fields("x", delimiter)[index]) for index in range(3))
    )
    check(F.when(has_fields("x", 3, delimiter), values), cases)


def test_has_fields_accepts_valid_csv_and_rejects_malformed_lines(check):
    texts = [
        "".join(chars) for length in range(7) for chars in product('a",', repeat=length)
    ]
    fields = [text for text in texts if set(text) <= {"a"}]
    fields += ['"' + text.replace('"', '""') + '"' for text in texts if len(text) < 4]
    valid_lines = {f"{first},{second}" for first in fields for second in fields}
    check(has_fields("x", 2), {text: text in valid_lines for text in texts})


def test_long_csv_fields_are_not_truncated(check):
    line = '1,"' + 'ab""' * 50_000 + '"'
    length = F.length(parse_field(split_fields("x")[1]))
    check(F.when(has_fields("x", 2), length), {line: 150_000, line[:-1]: None})


def test_with_outcome_classifies_lookup_responses(spark):
    # The malformed responses are synthetic test data.
    outcomes = {
        "{}": "found",
        '{"Response":"false"}': "found",
        '{"Response":"True","Error":"limit","Ratings":7}': "found",
        '{"Response":"False"}': "not_found",
        '{"Response":"False","Error":"Request LIMIT reached!"}': "rate_limited",
        **dict.fromkeys(
            [None, "", "[{}]", "{bad", "{} {}", "{}}", "{'a':1}", "limit"], "error"
        ),
    }
    responses_df = spark.createDataFrame(
        [(payload,) for payload in outcomes], "payload string"
    )
    assert dict(with_outcome(responses_df).collect()) == outcomes


def test_extract_hits_uses_last_rating_per_source_and_falls_back_when_empty(spark):
    ratings = {
        '[{"Source":"IMDb","Value":"1"},{"Source":"IMDb","Value":"2"}]': (
            "2",
            None,
            None,
        ),
        '[{"Source":"IMDb","Value":"1"},{"Source":"IMDb"}]': ("7.9", None, None),
        '[{"Source":"Metacritic"},{"Source":"rotten tomatoes","Value":"9%"}]': (
            "7.9",
            None,
            "",
        ),
        '[1,{"Source":"Metacritic, Rotten Tomatoes","Value":"9%"}]': (
            "7.9",
            "9%",
            None,
        ),
        '{"Source":"IMDb","Value":"1"}': ("7.9", None, None),
        '[{"Source":"Metacritic","Value":"1","Value":"2"}]': ("7.9", None, "2"),
    }
    payloads = [(f'{{"imdbRating":"7.9","Ratings":{entries}}}',) for entries in ratings]
    responses_df = spark.createDataFrame(payloads, "payload string")
    assert_rows(
        extract_hits(responses_df, ["imdb_rating", "rotten_tomatoes", "metacritic"]),
        ratings.values(),
    )


def test_malformed_json_is_rejected_and_every_hit_is_flattened(spark):
    # The corrupted responses are synthetic test data.
    malformed_payloads = [
        '{"Title":"x"},"Year":"2020"',
        'null,"body":{"Title":"y"}',
        '{"Title":"x"},{"Title":"y"}',
        '{"Title":"x"},{"seal":""}]',
        '{"Title":"x"}]',
        '{"Title":[',
    ]
    valid_payloads = [
        '{"Title":"d","Ratings":[{"Source":"Metacritic","Value":"1","Value":"2"}]}',
        '{"Title":"e","Ratings":[1,{"a":1,"a":2}],"seal":7}',
        '{"Title":"f","Ratings":[{"Value":1e999999}]}',
    ]
    responses_df = spark.createDataFrame(
        zip(malformed_payloads + valid_payloads), "payload string"
    )
    expected = dict.fromkeys(malformed_payloads, "error") | dict.fromkeys(
        valid_payloads, "found"
    )
    assert dict(with_outcome(responses_df).collect()) == expected
    assert_rows(extract_hits(responses_df).select("title"), "def")
