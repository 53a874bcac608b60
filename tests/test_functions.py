"""Edge-case tests for column expressions. The malformed JSON and text inputs are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import INF, NAN, parse_timestamp, make_df
from tillwright.functions.columns import any_of, rounded_percent
from tillwright.functions.dates import HOUR, utc_day, utc_floor, utc_month, in_months
from tillwright.functions.display import format_bytes, format_grouped
from tillwright.functions.draws import format_serial_id
from tillwright.functions.json_values import parse_strict_json
from tillwright.functions.money import finite_mean, money_sum, to_rounded_cents
from tillwright.functions.text import ascii_lower, split_csv_line, parse_text_field
from tillwright.operators.validation import validate_documents
from tillwright.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        inputs = make_df(
            spark, build_schema(x=data_type), [(value,) for value in cases]
        )
        assert_rows_equal(inputs.select("x", expression), cases.items(), ordered=True)

    return assert_cases


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    line_items = [(rng.randint(1, 5), rng.randint(1, 200_000)) for _ in range(5_000)]
    amounts = make_df(
        spark,
        build_schema(x=DOUBLE),
        [(quantity * (price / 100),) for quantity, price in line_items],
    )
    expected = float(
        Decimal(sum(quantity * price for quantity, price in line_items)) / 100
    )
    assert {
        amounts.repartition(n).agg(money_sum("x")).first()[0] for n in (1, 3, 8)
    } == {expected}


def test_money_aggregates_skip_non_finite_values_and_keep_fractional_cents(spark):
    amounts = make_df(
        spark,
        build_schema(x=DOUBLE),
        [(x,) for x in (0.001, 0.002, 0.0, NAN, INF, -INF, None)],
    )
    assert_rows_equal(amounts.agg(money_sum("x"), finite_mean("x")), [(0.003, 0.001)])


def test_half_cents_round_away_from_zero(check):
    cases = {
        1.005: 101.0,
        0.025: 3.0,
        -0.025: -3.0,
        1.0049: 100.0,
        863.0999999999999: 86310.0,
        1e10: 1e12,
    }
    check(to_rounded_cents("x"), DOUBLE, cases)


def test_rounded_percent_is_exact_beyond_double_precision(spark):
    total = 2 * 10**18
    cases = {
        (1, 8): 13,
        (-1, 8): -12,
        (total // 200, total): 1,
        (total // 200 - 1, total): 0,
        (1, 0): None,
    }
    pairs = make_df(spark, build_schema(part=LONG, whole=LONG), list(cases))
    assert_rows_equal(
        pairs.select(rounded_percent("part", "whole")),
        [(value,) for value in cases.values()],
        ordered=True,
    )


def test_date_truncation_rounds_down_before_epoch(check):
    timestamp = parse_timestamp("1969-12-31 23:59:59.999999")
    check(utc_day("x"), TIMESTAMP, {timestamp: date(1969, 12, 31), None: None})
    check(utc_month("x"), TIMESTAMP, {timestamp: date(1969, 12, 1)})
    check(
        utc_floor("x", HOUR),
        TIMESTAMP,
        {timestamp: parse_timestamp("1969-12-31 23:00")},
    )


def test_date_truncation_accepts_date_and_timestamp_ntz(spark):
    df = spark.sql(
        "SELECT DATE '2024-02-29' AS day, TIMESTAMP_NTZ '2024-02-29 23:59:59' AS local"
    )
    assert collect_rows(df.select(utc_month("day"), utc_month("local"))) == [
        (date(2024, 2, 1),) * 2
    ]


def test_in_months_respects_month_boundaries(check):
    cases = {
        "2024-11-30 23:59:59": False,
        "2024-12-01": True,
        "2025-01-31 23:59:59": True,
        "2025-02-01": False,
    }
    cases["9999-12-30"] = True
    check(
        in_months("x", [(2024, 12), (2025, 1), (9999, 12)]),
        TIMESTAMP,
        {parse_timestamp(k): v for k, v in cases.items()},
    )


def test_any_of_handles_thousands_of_conditions(check):
    check(
        any_of(expr(f"x = {n}") for n in range(2_000)), INT, {1_999: True, 2_000: False}
    )


def test_byte_sizes_and_numbers_are_formatted_for_display(check):
    sizes = {
        0: "0 B",
        1000: "1000 B",
        1024: "1 KB",
        1152: "1.13 KB",
        1536: "1.5 KB",
        10_240: "10 KB",
    }
    check(
        format_bytes(col("x")), LONG, {**sizes, 1_048_575: "1024 KB", 2**51: "2048 TB"}
    )
    check(
        format_grouped(col("x")), LONG, {999: "999", 1_234_567: "1\u202f234\u202f567"}
    )


def test_serial_ids_are_padded_but_never_truncated(check):
    check(format_serial_id("P", col("x"), 3), LONG, {7: "P007", 1000: "P1000"})


def test_only_ascii_letters_are_lowercased(check):
    check(
        ascii_lower(col("x")),
        STRING,
        {"Ab@X": "ab@x", "ÉA\N{KELVIN SIGN}": "Éa\N{KELVIN SIGN}"},
    )


def test_csv_lines_are_split_on_unquoted_commas(check):
    long_field = '"' + 'x""' * 50_000 + '"'
    cases = {
        "a,, b ,": ("a", None, " b ", None),
        '"a,b","","say ""hi""",c': ("a,b", None, 'say "hi"', "c"),
        '"open,b': None,
        'a"b': None,
        long_field: ('x"' * 50_000,),
    }
    check(split_csv_line(col("x")), STRING, cases)


def test_parse_text_field_requires_exact_format(check):
    check(
        parse_text_field(col("x"), INT),
        STRING,
        {"-7": -7, " 7": None, "7\n": None, "1.5": None, "2147483648": None},
    )
    check(
        parse_text_field(col("x"), DOUBLE),
        STRING,
        {"1.5": 1.5, "1e3": 1e3, "nan": None, "1e999": None, "1.5d": None},
    )
    timestamps = {
        "2026-01-04T06:18:29.172Z": parse_timestamp("2026-01-04 06:18:29.172"),
        "2026-02-30T00:00:00.000Z": None,
    }
    check(
        parse_text_field(col("x"), TIMESTAMP),
        STRING,
        {**timestamps, "2026-01-04T06:18:29Z": None},
    )


def test_strict_json_requires_single_well_formed_object(check):
    invalid_json = [
        "",
        "null",
        "7",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1}}',
        '{"n":1} x',
        '{"n":1},{"n":2}',
        '{"n":1}]}',
    ]
    invalid_json += [
        "{'n':1}",
        '{"n":1,"x":NaN}',
        '{"n":1,"x":01}',
        '{"n":1,}',
        '{"n":1},"x":2',
        None,
    ]
    check(
        parse_strict_json("x", build_schema(n=INT)),
        STRING,
        {' {"n" : 1}\n': (1,), "{}": (None,), **dict.fromkeys(invalid_json)},
    )


def test_json_type_mismatch_nulls_only_the_affected_field(check):
    schema = build_schema(s=STRING, n=INT, d=DOUBLE, b=BOOLEAN)
    cases = {
        '{"s":"7","n":7,"d":7,"b":true}': ("7", 7, 7.0, True),
        '{"s":7,"n":"7","d":"7","b":"true"}': (None, None, None, None),
        '{"s":"true","n":1.0,"d":1e2}': ("true", None, 100.0, None),
        '{"s":true,"n":1}': (None, 1, None, None),
        '{"s":["a"],"n":2147483648,"d":0.1}': (None, None, 0.1, None),
        '{"S":"a","d":"NaN","n":-1}': (None, -1, None, None),
    }
    check(parse_strict_json("x", schema), STRING, cases)


def test_nested_json_is_type_checked_per_element(check):
    schema = build_schema(items=ArrayType(build_schema(id=STRING)))
    cases = {
        '{"items":[{"id":"a"},{"id":1},5]}': (("a",), (None,), None),
        '{"items":{"id":"a"}}': None,
    }
    check(
        parse_strict_json("x", schema)["items"],
        STRING,
        {**cases, '{"items":[{"id":1}]}': ((None,),)},
    )
