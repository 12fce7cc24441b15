"""Builders for small tables of edge-case rows. All data is synthetic, including the corrupted text."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscore.models.registry import ModelVersion
from tillscore.schema import (
    DELIVERIES_SCHEMA,
    EXPORT_LINES_SCHEMA,
    LOOKUPS_SCHEMA,
    REQUESTS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

NAN, INF = math.nan, math.inf
HEADER = ",".join(TRANSACTIONS_SCHEMA.names)
REGISTRY_COLUMNS = """model_version long, stage string, created_at timestamp_ntz, intercept double,
                      weights array<struct<feature: string, weight: double>>"""
REPAYMENT_COLUMNS = """instalment_id long, loan_id long, customer_id long, opened_at timestamp_ntz,
                       due_at timestamp_ntz, amount_due double, paid_at timestamp_ntz"""

# 02:30 on this day does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

_CATEGORIES = [
    "web",
    "Web",
    "web ",
    "a.b",
    "a`b",
    'say "hi", twice',
    "",
    "é",
    "é",
    "～",
    "\U0001f381",
    None,
]
_TIMES = [
    "2025-03-09T02:30:00Z",
    "2024-02-29",
    "2025-02-29",
    "2025-01-01 24:00:00",
    "0001-01-01",
]
_TIMES += [" 2025-01-01", "", None]
_FEATURES = [
    "num__amount_sum",
    "num__flat",
    "num__absent",
    "cat__channel_id_web",
    "cat__channel_id_fax",
    "monetary",
]
_MODEL_WEIGHTS = {
    "recency": 0.01,
    "num__amount_sum": -0.7,
    "cat__channel_id_web": 0.6,
    "num__flat": 1.0,
    "retired": 0.3,
}


def make_df(spark: SparkSession, schema_or_ddl: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_production_version(model, version: int = 1) -> ModelVersion:
    return ModelVersion(version, "Production", model, "registry")


def make_csv_line(**overrides: str) -> str:
    """Build a CSV export line from valid defaults, overriding the given fields with raw text."""
    defaults = "1,2,3,4,5,QZD,901,101,7,tools,web,10.5,10.5,2025-01-01,2,0".split(",")
    return ",".join(
        {**dict(zip(TRANSACTIONS_SCHEMA.names, defaults)), **overrides}.values()
    )


def random_transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate transactions with duplicate IDs, nulls and key skew (one customer has about a third of the rows)."""

    def make_transaction() -> dict:
        start_time = datetime(2024, 11, 1) + timedelta(
            seconds=rng.randrange(86_400 * 200)
        )
        return {
            "transaction_id": rng.randrange(count),
            "customer_id": rng.choice(
                [2**62, 2**62, None, *(rng.randrange(count // 8) for _ in range(3))]
            ),
            "country_code": rng.choice([901, 1004, None]),
            "provider_id": rng.choice([1, 1, 2, None]),
            "product_id": rng.choice([1, rng.randrange(40), None]),
            "product_category": rng.choice(_CATEGORIES),
            "channel_id": rng.choice(["web", "Web", "app", None, None]),
            "amount": rng.choice(
                [*(rng.randrange(-400, 900) / 4 for _ in range(6)), NAN, INF, None]
            ),
            "txn_value": rng.choice(
                [*(rng.randrange(-100, 900) / 4 for _ in range(6)), -1.0, NAN, None]
            ),
            "transaction_start_time": rng.choice(
                [str(start_time), start_time.isoformat() + ".25Z", rng.choice(_TIMES)]
            ),
            "pricing_strategy": rng.choice([2, 10, None]),
            "fraud_result": rng.choice([0, 0, 1, None]),
        }

    return [{**make_transaction(), "account_id": i % 23 or None} for i in range(count)]


def random_deliveries(rng: random.Random, count: int, ids: int) -> list[dict]:
    """Generate deliveries with repeated transaction IDs, tied received_at timestamps and exact duplicates."""
    deliveries = [
        {
            **row,
            "transaction_id": rng.choice([0, rng.randrange(ids), rng.randrange(ids)]),
            "delivery_id": delivery_id,
            "received_at": DST_GAP_TIME + timedelta(minutes=45 * rng.randrange(3)),
        }
        for delivery_id, row in enumerate(random_transactions(rng, count))
    ]
    return deliveries + deliveries[:5]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to the data directory as Parquet and return its path."""
    rng = random.Random(seed)
    features_ddl = ", ".join(f"{name} double" for name in _FEATURES)
    tables = {
        "raw_transactions": (TRANSACTIONS_SCHEMA, random_transactions(rng, 400)),
        "incoming_transactions": (
            DELIVERIES_SCHEMA,
            random_deliveries(rng, 500, ids=450),
        ),
        "export_lines": (EXPORT_LINES_SCHEMA, _make_export_lines()),
        "labeled_features": (
            StructType.fromDDL(
                f"customer_id long, {features_ddl}, frequency long, recency long, is_high_risk long"
            ),
            [_make_customer(rng, customer_id) for customer_id in range(90)],
        ),
        "run_predictions": (
            StructType.fromDDL(
                "run_id long, model_type string, customer_id long, probability double"
            ),
            _make_predictions(rng),
        ),
        "model_versions": (
            StructType.fromDDL(REGISTRY_COLUMNS),
            _make_model_versions(),
        ),
        "prediction_requests": (REQUESTS_SCHEMA, _make_requests(rng)),
        "customer_lookups": (LOOKUPS_SCHEMA, _make_lookups(rng)),
        "repayments": (StructType.fromDDL(REPAYMENT_COLUMNS), _make_repayments(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_export_lines() -> list[tuple]:
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(),
        "",
        HEADER,
        make_csv_line(
            product_category='"a, ""b"""',
            amount="-1E+2",
            txn_value=".5",
            batch_id="+007",
        ),
        make_csv_line(
            product_category='"NA"',
            channel_id=" web ",
            amount="NaN",
            account_id="null",
            batch_id='""',
        ),
        make_csv_line(amount="1e999"),
        make_csv_line(account_id="9223372036854775808", amount="x"),
        make_csv_line(fraud_result="1.0"),
        make_csv_line(product_category='"open'),
        make_csv_line(product_category='5" disk'),
        make_csv_line(product_category="a,b"),
        "1,2,3",
    ]
    return [
        (0, "only_header.csv", 1, HEADER),
        *((n, "mixed.csv", n, line) for n, line in enumerate(lines, 1)),
    ]


def _make_customer(rng: random.Random, customer_id: int) -> tuple:
    amount = rng.choice([rng.gauss(0, 1), rng.gauss(0, 1), 0.25, NAN, -INF, None])
    recency = rng.randrange(1, 300)
    label = rng.choice([*[int(recency > 180)] * 5, 0, 1, 2, None])
    web_indicator = rng.choice([0.0, 1.0, None])
    return (
        customer_id,
        amount,
        0.5,
        NAN,
        web_indicator,
        0.0,
        rng.uniform(0, 9),
        rng.choice([1, 2, 9, None]),
        recency,
        label,
    )


def _make_predictions(rng: random.Random) -> list[tuple]:
    customer_ids = [*range(95), None]
    scores = [
        (rng.choice(customer_ids), rng.choice([0.0, 0.5, 1.0, rng.random(), NAN]))
        for _ in range(150)
    ]
    tied_model_rows = [
        (1, model_type, *score)
        for model_type in ("boosted_trees", "random_forest", "Logistic")
        for score in scores
    ]
    near_equal_score_rows = [
        (2, "logistic", customer_id, 0.5 + customer_id * 1e-13)
        for customer_id in range(90)
    ]
    return [
        *tied_model_rows,
        *near_equal_score_rows,
        *((3, "logistic", 7, 0.25) for _ in range(3)),
        *((4, "b", n, 0.5) for n in range(90)),
    ]


def _make_model_versions() -> list[tuple]:
    weights = [
        *_MODEL_WEIGHTS.items(),
        ("recency", 0.002),
        (None, 5.0),
        ("monetary", NAN),
        ("RECENCY", 0.125),
    ]
    return [
        (1, "Production", DST_GAP_TIME, 0.25, []),
        (3, "Production", DST_GAP_TIME, -2.3, weights),
        (
            2,
            "Staging",
            DST_GAP_TIME,
            -1.0,
            [("recency", 0.007), ("is_high_risk", 9.0), ("customer_id", 9.0)],
        ),
        (4, "production", DST_GAP_TIME, -1.0, [("frequency", 0.3)]),
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    values = [
        True,
        False,
        None,
        "true",
        " 2.5 ",
        "1d",
        "NaN",
        [1],
        {"v": 1},
        "-.5e1",
        3,
    ]
    feature_names = [*_MODEL_WEIGHTS, "monetary", "RECENCY"]
    valid = [
        {name: rng.choice([*values, rng.random()]) for name in feature_names}
        for _ in range(40)
    ]
    invalid = [
        {},
        {**valid[0], "": 1, "âge": 2},
        {**valid[1], "recency": "-Infinity"},
        {"extra": "inf"},
    ]
    bodies = [
        json.dumps({"note": "x", "features": features}) for features in valid + invalid
    ]
    bodies += [
        bodies[0][:-2] + ', "recency": 250}}',
        bodies[1] + "]",
        bodies[2][:-9],
        '{"features": []}',
        "",
        None,
    ]
    rows = [
        (n, DST_GAP_TIME + timedelta(minutes=rng.randrange(-90, 90)), body)
        for n, body in enumerate(bodies)
    ]
    return rows + [rows[0]] * 20 + rows[-3:]


def _make_lookups(rng: random.Random) -> list[tuple]:
    customer_ids = [3, 3, None, 999]
    rows = [
        (
            n,
            DST_GAP_TIME + timedelta(minutes=45 * rng.randrange(3)),
            rng.choice([*customer_ids, rng.randrange(90)]),
        )
        for n in range(60)
    ]
    return rows + rows[:15]


def _make_repayments(rng: random.Random) -> list[tuple]:
    def make_instalment(instalment_id: int) -> tuple:
        opened_at = datetime(2026, 3, 8, 2, 30) + timedelta(days=rng.randrange(100))
        due_at = opened_at + timedelta(days=30 * rng.randrange(1, 4))
        payment_delay = rng.choice(
            [*[timedelta(-2)] * 4, timedelta(90), timedelta(90, -1)]
        )
        customer_id = rng.choice([2**62, rng.randrange(60), rng.randrange(60)])
        values = (
            customer_id,
            opened_at,
            due_at,
            rng.choice([10.25, -3.0, NAN, INF]),
            due_at + payment_delay,
        )
        return (
            instalment_id,
            instalment_id // 3,
            *(value if rng.random() < 0.9 else None for value in values),
        )

    rows = [make_instalment(instalment_id) for instalment_id in range(400)]
    return rows + rows[:30]
