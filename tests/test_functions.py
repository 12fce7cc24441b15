"""Tests for row-level expressions. The malformed timestamps, CSV lines and request bodies are synthetic."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.samples import DST_GAP_TIME, INF, NAN, make_df
from tillscore.functions.csv_records import record_fields, cast_field_sql
from tillscore.functions.json_requests import with_request_features
from tillscore.functions.names import plain_name, select_case_sensitive, snake_case
from tillscore.functions.numbers import fill_non_finite
from tillscore.functions.scores import four_decimals, score_columns
from tillscore.functions.times import elapsed_days, hour_start, parse_time, time_literal


def evaluate(spark, sql_type, inputs, expr_fn) -> list:
    df = make_df(spark, f"x {sql_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expr_fn(F.col("x"))).collect()]


def decode(spark, sql_type, bodies) -> list:
    return [
        row.features
        for row in with_request_features(
            make_df(spark, f"body {sql_type}", zip(bodies))
        ).collect()
    ]


def test_parse_time_parses_valid_timestamps_without_timezone_conversion(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00Z": DST_GAP_TIME,
        "2025-01-01 23:59:59.5": datetime(2025, 1, 1, 23, 59, 59, 500_000),
        "0001-01-01": datetime.min,
        "9999-12-31T23:59:59.999999Z": datetime.max,
    }
    assert evaluate(spark, "string", cases, parse_time) == list(cases.values())


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    inputs = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-1",
        "2025",
        "2025-01-01Z",
        "2025-01-01\n",
        " 2025-01-01",
        "",
        None,
    ]
    inputs += [
        f"2025-01-01{time}"
        for time in (" 24:00:00", " 23:59:60", " 10:00", "t10:00:00", "T10:00:00+03:00")
    ]
    inputs += [
        "2025-01-01 10:00:00.",
        "2025-01-01 10:00:00.1234567",
        "٢025-01-01",
        "now",
    ]
    assert evaluate(spark, "string", inputs, parse_time) == [None] * len(inputs)


def test_elapsed_days_floors_24_hour_periods(spark):
    epsilon = timedelta(microseconds=1)
    cases = {
        timedelta(1): 1,
        timedelta(1) - epsilon: 0,
        -epsilon: -1,
        timedelta(hours=-26): -2,
    }
    cases[timedelta(700_000) - epsilon] = 699_999
    starts = [DST_GAP_TIME - delta for delta in cases]
    actual = evaluate(
        spark,
        "timestamp_ntz",
        starts,
        lambda start: elapsed_days(start, time_literal(DST_GAP_TIME)),
    )
    assert actual == list(cases.values())


def test_hour_start_and_time_literal_ignore_session_timezone(spark):
    assert evaluate(spark, "timestamp_ntz", [DST_GAP_TIME], hour_start) == [
        datetime(2025, 3, 9, 2)
    ]
    tz_aware_time = datetime(2025, 3, 9, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    assert evaluate(spark, "int", [0], lambda _: time_literal(tz_aware_time)) == [
        DST_GAP_TIME
    ]


def test_fill_non_finite_replaces_null_nan_and_infinity(spark):
    values = [1.5, None, NAN, INF, -INF]
    assert evaluate(spark, "double", values, lambda _: fill_non_finite("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, "double", values, lambda _: fill_non_finite("x", -0.1)) == [
        1.5,
        -0.1,
        -0.1,
        -0.1,
        -0.1,
    ]


def test_scores_are_truncated_and_risk_threshold_is_exclusive(spark):
    scores = evaluate(
        spark,
        "double",
        [0.0, 0.29, 0.5, 0.500001, 1.0, None],
        lambda p: F.struct(*score_columns(p)),
    )
    expected = [
        (0, "Low"),
        (28, "Low"),
        (50, "Low"),
        (50, "High"),
        (100, "High"),
        (None, None),
    ]
    assert [score[1:] for score in scores] == expected
    assert evaluate(spark, "double", [0.03125, 0.09375], four_decimals) == [
        0.0312,
        0.0938,
    ]


def test_csv_parsing_follows_rfc_4180(spark):
    long_text = 'x"' * 50_000
    cases = {
        "a,,b ": ["a", None, "b "],
        '"a,b","""",c\\': ["a,b", '"', "c\\"],
        '"NA","",null,NULL,': [None, None, None, "NULL", None],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
    }
    assert evaluate(spark, "string", cases, record_fields) == list(cases.values())


def test_numeric_field_casts_are_strict(spark):
    longs = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        " 7": None,
        "7\n": None,
        "٧": None,
    }
    doubles = {
        "1.": 1.0,
        "-.5E1": -5.0,
        "1e999": None,
        "1d": None,
        "0x1p3": None,
        "Infinity": None,
        ".": None,
    }
    for sql_type, cases in (("BIGINT", longs), ("DOUBLE", doubles)):
        expr = F.expr(cast_field_sql("x", sql_type))
        assert [
            row[0]
            for row in make_df(spark, "x string", zip(cases)).select(expr).collect()
        ] == list(cases.values())


def test_request_values_are_coerced(spark):
    cases = {
        "1": 1.0,
        "true": 1.0,
        "false": 0.0,
        '" +2.5E-1 "': 0.25,
        "1e999": INF,
        "9" * 5_000: INF,
        '"-INF"': -INF,
    }
    cases |= dict.fromkeys(
        [
            "null",
            "[1]",
            '{"v": 1, "v": 2}',
            '"true"',
            '"NaN"',
            '"1d"',
            '"1,250"',
            '"1_0"',
            '""',
        ]
    )
    bodies = ['{"features": {"a": %s}}' % value for value in cases]
    assert decode(spark, "string", bodies) == [
        {"a": expected} for expected in cases.values()
    ]


def test_request_keys_are_unescaped_and_duplicates_keep_last_value(spark):
    cases = {
        r'{"features": {"a": 1, "a": 2, "A ": 3}}': {"a": 2.0, "A ": 3.0},
        ' {"features": 3, "features": {}}\n': {},
        r'{"features": {"\ud800": 1}}': {"?": 1.0},
    }
    assert decode(spark, "string", cases) == list(cases.values())


def test_malformed_request_bodies_decode_to_null(spark):
    bodies = [
        None,
        "",
        "null",
        '[{"features": {}}]',
        "{'features': {}}",
        '{"features": {}} x',
        '{"Features": {}}',
    ]
    bodies += [
        '{"features": {"a": NaN}}',
        '{"features": {"a": 01}}',
        '{"features": {"a": 1,}}',
        "[" * 100_000,
    ]
    bodies += [
        '{"features": {}, "features": 3}',
        '{"features": {}}]',
        '{"features": {}}, "x"',
        '{"features": {}} {}',
    ]
    assert decode(spark, "string", bodies) == [None] * len(bodies)
    assert decode(spark, "binary", [b'{"features": {"\xff": 1}}']) == [None]


def test_columns_are_selected_by_exact_name(spark):
    names = ["web", "Web", "a.b", "a`b", ""]
    df = spark.range(1).select(*map(F.lit, range(5))).toDF(*names)
    selected_df = select_case_sensitive(df, ["", "Web", "a`b"])
    assert (selected_df.columns, tuple(selected_df.first())) == (
        ["", "Web", "a`b"],
        (4, 1, 3),
    )
    assert all(plain_name(plain_name(name)) == plain_name(name) for name in names)
    assert snake_case("TransactionStartTime") == "transaction_start_time"
