"""Tests for CSV I/O, outputs, versioned tables and scratch storage. The malformed CSV lines are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import DST_GAP_TIME, INF, NAN, make_df
from tillscore.errors import MissingInputError, OutputExistsError, UnusableDataError
from tillscore.functions.names import column_sql, with_sanitised_names
from tillscore.operators.joins import KeySet
from tillscore.session import session_settings
from tillscore.sources import files, outputs, versioned
from tillscore.sources.csv_files import read_csv, write_csv
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import (
    load_table,
    read_table,
    read_transactions,
    write_table,
)
from tillscore.sources.versioned import TOMBSTONE_COLUMN, VersionedTable


def test_csv_round_trips_numbers_and_strings(spark, tmp_path):
    texts = ["007", "", None, ' a,"b" ', "two\nlines\r\n", "back\\slash", "NA", "#1"]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, INF, -INF, None, NAN, 1e22]
    rows = [
        (text, 2**63 - 1 - n, number)
        for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    output_dir = str(tmp_path / "new" / "export")
    write_csv(spark.range(100), output_dir)
    write_csv(
        make_df(spark, "text string, id long, number double", rows).repartition(3),
        output_dir,
    )
    expected = [
        (text, key, None if number is NAN else number) for text, key, number in rows
    ]
    assert_same_rows(read_csv(spark, output_dir), expected, tolerance=0)


def test_csv_headers_preserve_category_levels_verbatim(spark, tmp_path):
    names = ["cat__web", "cat__Web", "cat__web ", 'cat__a, "b"', "cat__a.b\r\nc"]
    write_csv(
        spark.range(1).select(*map(F.lit, range(5))).toDF(*names).coalesce(1),
        str(tmp_path),
    )
    restored = read_csv(spark, str(tmp_path))
    assert (restored.columns, [tuple(row) for row in restored.collect()]) == (
        names,
        [(0, 1, 2, 3, 4)],
    )
    text = next(tmp_path.glob("*.csv")).read_text()
    assert text.startswith('cat__web,cat__Web,cat__web ,"cat__a, ""b""",')
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_can_filter_on_column_names_with_special_characters(spark, tmp_path):
    names = ["a.b", "c`d", 'e, "f" ', "g\r\nh"]
    write_csv(spark.range(3).select(*["id"] * 4).toDF(*names), str(tmp_path))
    restored = with_sanitised_names(read_csv(spark, str(tmp_path)))
    assert_same_rows(
        restored.filter(" AND ".join(f"{column_sql(name)} = 1" for name in names)),
        [(1, 1, 1, 1)],
    )


def test_rejects_csv_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "first.csv").write_text("\ufeffa,b\n1,2\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == {"a": 1, "b": 2}
    (tmp_path / "second.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_external_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('whole,decimal,text,empty\n1,1,1,\nNA,2.5,"x\ny",null\n')
    with pytest.raises(UnusableDataError, match="multi-line"):
        read_table(spark, str(path), "the table")
    df = read_csv(spark, str(path), multi_line=True)
    assert [sql_type for _, sql_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_same_rows(df, [(1, 1.0, "1", None), (None, 2.5, "x\ny", None)])


@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        ('7,"tools,1.5', "7,.tools"),
        ("7,tools", "not 3 well-quoted"),
        ("7,tools,12x", "2 fields of amount"),
    ],
)
def test_read_fails_on_rare_malformed_records(spark, tmp_path, broken, complaint):
    lines = [
        broken if index in (50, 940) else f"{index},tools,1.5" for index in range(1_000)
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["customer_id,product_category,amount", *lines])
    )
    with pytest.raises(UnusableDataError, match=complaint):
        read_transactions(spark, str(tmp_path))


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    df = spark.range(2_000).selectExpr("id", """'a, "b"' AS text""").coalesce(1)
    write_csv(df, str(tmp_path / "own"))
    df.write.csv(str(tmp_path / "foreign"), header=True, escape='"')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        for subdir in ("own", "foreign"):
            restored = read_csv(spark, str(tmp_path / subdir))
            assert restored.select(F.spark_partition_id()).distinct().count() > 5
            assert_same_rows(restored, df)


def test_edge_case_tables_round_trip_through_csv(spark, awkward_dir, tmp_path):
    features = load_table(spark, awkward_dir, "labeled_features")
    write_csv(features, str(tmp_path / "own"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "own")), features.replace(NAN, None), tolerance=0
    )

    transactions = load_table(spark, awkward_dir, "raw_transactions")
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    transactions.write.csv(
        str(tmp_path / "foreign"), header=True, escape='"', **no_trim_options
    )
    expected = [
        [None if str(value) in ("", "nan", "inf") else value for value in row]
        for row in transactions.collect()
    ]
    assert_same_rows(
        read_transactions(spark, str(tmp_path / "foreign")), expected, tolerance=0
    )


def test_read_transactions_accepts_camel_case_headers_and_string_ids(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "CustomerId,Amount,Value,TransactionStartTime,ChannelId\nC_1,10,10,2025-01-01T02:00:00Z,3\n"
    )
    transactions = read_transactions(spark, str(path), ["customer_id", "txn_value"])
    assert tuple(transactions.first()) == (
        "C_1",
        10.0,
        10.0,
        "2025-01-01T02:00:00Z",
        "3",
    )


def test_zoned_timestamps_are_read_in_utc(spark):
    df = spark.range(1).selectExpr(
        "timestamp'2025-03-09 02:30:00Z' AS transaction_start_time"
    )
    assert read_transactions(spark, df).first()[0] == DST_GAP_TIME


def test_errors_identify_the_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the table at .*nowhere"):
        read_table(spark, str(tmp_path / "nowhere"), "the table")
    with pytest.raises(MissingInputError, match="no data files"):
        read_table(spark, str(tmp_path), "the table")
    with pytest.raises(MissingInputError, match="amount, txn_value"):
        read_transactions(spark, spark.range(1), ["id", "amount", "txn_value"])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3).selectExpr("id AS a", "-id AS A"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized.inputFiles()
    )
    assert materialized.columns == ["a", "A"]
    assert_same_rows(materialized, [(0, 0), (1, -1), (2, -2)])


def test_temporary_tables_removes_only_tables_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark) as retain:
        inner_df = materialize(spark.range(3).coalesce(1))
        (file,), retained_df = inner_df.inputFiles(), retain(inner_df)
    assert outer_df.count() == retained_df.count() == 3 and not files.exists(
        spark, file
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        write_table(failing_df, str(tmp_path))
    with pytest.raises(MissingInputError, match="no data files"):
        read_table(spark, str(tmp_path), "the table")
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException, match="disk full"):
        write_table(failing_df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_read_rejects_partially_committed_output(spark, tmp_path, monkeypatch):
    def failing_move(session, source, target, original_move=files.move):
        if "/part-00001" in target:
            raise ConnectionError("cluster lost")
        original_move(session, source, target)

    monkeypatch.setattr(files, "move", failing_move)
    with pytest.raises(ConnectionError):
        write_table(spark.range(0, 10, 1, 2), str(tmp_path))
    with pytest.raises(MissingInputError, match="did not finish"):
        read_table(spark, str(tmp_path), "the table")


def test_run_overwrites_only_its_own_output(spark, tmp_path, monkeypatch):
    own_dir = str(tmp_path / "own")
    external_dir = str(tmp_path / "foreign")
    for row_count in (2_000, 7):
        write_csv(spark.range(row_count), own_dir)
    assert spark.read.csv(own_dir, header=True).count() == 7

    spark.range(2_000).write.csv(external_dir, header=True)
    monkeypatch.setattr(outputs, "_written_here", {})
    for output_dir, row_count in ((own_dir, 7), (external_dir, 2_000)):
        with pytest.raises(OutputExistsError, match="did not write"):
            write_csv(spark.range(3), output_dir)
        assert spark.read.csv(output_dir, header=True).count() == row_count


def test_repeated_upserts_clean_up_old_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id", compact_after=2)
    for batch in range(7):
        table.upsert(spark.range(batch, batch + 2))
    assert (
        len(list(tmp_path.glob("*/by_id"))) == 2 and len(list(tmp_path.glob("0*"))) == 4
    )
    assert_same_rows(table.read(), spark.range(8))


@pytest.mark.parametrize(
    ("compact_after", "rewrite_share"), [(1, 0), (2, 0), (2, INF), (16, 0)]
)
def test_upsert_updates_inserts_and_deletes(
    spark, tmp_path, monkeypatch, compact_after, rewrite_share
):
    monkeypatch.setattr(versioned, "_REWRITE_SHARE", rewrite_share)
    table = VersionedTable(
        spark, str(tmp_path), "key", compact_after, keep_history=True
    )
    table.replace(
        make_df(
            spark,
            "key int, value string",
            [(1, "a"), (1, "again"), (2, "b"), (2, "b"), (None, "guest")],
        )
    )
    table.upsert(make_df(spark, "key int, value string", [(1, "new"), (3, "c")]))
    table.upsert(make_df(spark, "key int, value string", [(1, None), (None, "guests")]))
    table.upsert(
        make_df(
            spark,
            f"key int, value string, {TOMBSTONE_COLUMN} boolean",
            [(3, None, True), (4, "d", False)],
        )
    )

    reopened = VersionedTable(spark, str(tmp_path), "key")
    assert_same_rows(
        reopened.read(), [(1, None), (2, "b"), (2, "b"), (4, "d"), (None, "guests")]
    )
    assert_same_rows(
        reopened.read(1), [(1, "new"), (2, "b"), (2, "b"), (3, "c"), (None, "guest")]
    )
    key_filter = KeySet.of(
        make_df(spark, "key int", [(key,) for key in (None, 1, 3, *range(5, 40))]),
        "key",
    )
    assert_same_rows(reopened.read(among=key_filter), [(1, None), (None, "guests")])
    value_filter = KeySet.of(make_df(spark, "value string", [("a",), ("d",)]), "value")
    assert_same_rows(reopened.read(among=value_filter), [(4, "d")])
    assert_same_rows(
        reopened.changed_rows(1, 3).select("key"), [(1,), (None,), (3,), (4,)]
    )


def test_partial_commit_is_invisible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(2))
    spark.range(50, 60).write.parquet(str(tmp_path / "0000000001-abc"))
    assert (table.version(), table.read().count()) == (0, 2)
    table.upsert(spark.range(1, 3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(spark.range(1), version=1)


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id")
    with pytest.raises(MissingInputError, match=re.escape(str(tmp_path))):
        table.read()
    table.replace(spark.range(1_000))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    }
    table.upsert(spark.range(1))
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
