import hashlib
from datetime import UTC, datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, transform

from classmill.functions import arrays, encoding, keys, missing, text
from classmill.session import configured
from classmill.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import evaluate


@pytest.fixture
def value(spark):
    return col("value")


@pytest.mark.parametrize("separator", [",", "\t"])
def test_split_fields_matches_reference_parser_on_all_short_lines(
    spark, value, separator
):
    alphabet = ["a", '"', "\\", separator]
    lines = [
        "".join(line)
        for length in range(7)
        for line in product(alphabet, repeat=length)
    ]
    fields_and_count = struct(
        text.split_fields(value, separator), text.count_fields(value, separator)
    )
    for line, (fields, count) in zip(
        lines, evaluate(spark, lines, "string", fields_and_count), strict=True
    ):
        expected = brute_force.split_line(line, separator)
        assert (fields, count) == (expected, expected and len(expected)), line


def test_long_quoted_field_is_not_truncated(spark, value):
    content = 'a,"' * 200_000
    line = '1,"' + content.replace('"', '""') + '"'
    assert evaluate(spark, [line], "string", text.split_fields(value, ",")) == [
        ["1", content]
    ]


def test_strips_only_one_trailing_carriage_return(spark, value):
    actual = evaluate(
        spark, ["a\r", "a\r\r", "\ra", ""], "string", text.strip_carriage_return(value)
    )
    assert actual == ["a", "a\r", "\ra", ""]


def test_parse_number_accepts_only_finite_ascii_decimals(spark, value):
    valid_cases = {
        "7": 7.0,
        " +19 ": 19.0,
        ".5": 0.5,
        "33.": 33.0,
        "7.5E-2": 0.075,
        "-007": -7.0,
    }
    invalid_cases = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "7d",
        "0,5",
        "1e999",
        "0x1p3",
        "\t7",
        "7\n",
        "７",
    ]
    actual = evaluate(
        spark, [*valid_cases, *invalid_cases], "string", text.parse_number(value)
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_parse_integer_returns_null_on_overflow_or_invalid_input(spark, value):
    texts = [" -2147483648", "+2147483647 ", "2147483648", "1.0", "1e2", "+"]
    actual = evaluate(spark, texts, "string", text.parse_integer(value, "int"))
    assert actual == [-(2**31), 2**31 - 1, None, None, None, None]


def test_parse_numbers_fast_path_matches_strict_parser(spark, value):
    lines = [
        "".join(line) for length in range(6) for line in product('01,."', repeat=length)
    ]
    strict_expr = transform(text.split_fields(value, ","), text.parse_number)
    assert all(
        evaluate(
            spark, lines, "string", text.parse_numbers(value).eqNullSafe(strict_expr)
        )
    )


def test_fill_zero_replaces_null_and_non_finite_values(spark):
    actual = evaluate(
        spark, [None, nan, inf, -inf, -7.25], "double", missing.fill_zero("value")
    )
    assert actual == [0, 0, 0, 0, -7.25]


def test_whitespace_is_not_treated_as_missing(spark):
    actual = evaluate(spark, [None, "", " ", "?"], "string", missing.non_empty("value"))
    assert actual == [None, None, " ", "?"]


def test_binary_flag_requires_exact_match(spark, value):
    texts = ["male", "Male", "male ", "female", None]
    assert evaluate(spark, texts, "string", encoding.binary_flag(value, "male")) == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_unknown_and_missing_categories_get_default_code(spark, value):
    code = encoding.encode_category(value, {"C": 1, "Q": 2}, default=3)
    assert evaluate(spark, ["C", "Q", "S", "", None], "string", code) == [1, 2, 3, 3, 3]


def test_one_hot_encode_returns_zeros_for_missing_category(spark, value):
    indicators = concat_ws("", *encoding.one_hot_encode(value, ["C", "Q"]))
    actual = evaluate(spark, ["C", "Q", "S", "c", "", None], "string", indicators)
    assert actual == ["100", "010", "001", "001", "000", "000"]


def test_decode_label_maps_labels_to_descriptions(spark, value):
    description = encoding.decode_label(value, {0: "no", 1: "yes"})
    assert evaluate(spark, [1, 0, 2, None], "int", description) == [
        "yes",
        "no",
        None,
        None,
    ]


def test_reshape_uses_row_major_order(spark, value):
    actual = evaluate(
        spark, [[1, 2, 3, 4, 5, 6], None], "array<int>", arrays.reshape(value, 2, 3)
    )
    assert actual == [[[1, 2, 3], [4, 5, 6]], None]


def test_reshape_rejects_length_mismatch(spark, value):
    with pytest.raises(PySparkException, match="cannot reshape 5 values to 2 by 3"):
        evaluate(spark, [[1, 2, 3, 4, 5]], "array<int>", arrays.reshape(value, 2, 3))


def test_is_complete_requires_expected_length_and_no_nulls(spark, value):
    values = [
        list(array)
        for length in range(4)
        for array in product([0, -1, None], repeat=length)
    ]
    actual = evaluate(
        spark, [*values, None], "array<int>", arrays.is_complete(value, 2)
    )
    assert actual == [
        *(len(array) == 2 and None not in array for array in values),
        False,
    ]


def test_one_hot_vector(spark, value):
    actual = evaluate(spark, [0, 2, None], "int", arrays.one_hot_vector(value, 3))
    assert actual == [[1, 0, 0], [0, 0, 1], [0, 0, 0]]


def test_constants_preserve_double_precision(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    assert evaluate(spark, [0], "int", arrays.constant_array(numbers, "double")) == [
        numbers
    ]
    products = F.array(
        *(arrays.weighted_sum(["value"], [number]) for number in numbers)
    )
    assert evaluate(spark, [1.0], "double", products) == [numbers]


def test_uniform_is_derived_from_md5_prefix(spark):
    ids = [7, -1, 2**63 - 1]
    expected = [
        int(hashlib.md5(f"3:{key}".encode()).hexdigest()[:8], 16) / 2**32 for key in ids
    ]
    assert evaluate(spark, ids, "bigint", keys.uniform("value", seed=3)) == expected


def test_utc_dates_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Taipei"}):
        actual = evaluate(
            spark, [*timestamps, None], "timestamp", keys.utc_day("value")
        )
    assert actual == ["2025-01-31", "1969-12-31", "unknown"]


def test_digest_ignores_row_order_but_not_duplicates(spark):
    def compute_digest(*values):
        return (
            create_small_dataframe(spark, zip(values), "value int")
            .agg(keys.digest(["value"]))
            .first()[0]
        )

    assert compute_digest(1, 2, 3) == compute_digest(3, 1, 2)
    assert (
        len(
            {
                compute_digest(1, 2, 2),
                compute_digest(1, 3, 3),
                compute_digest(1),
                compute_digest(),
            }
        )
        == 4
    )
