"""Streaming jobs through crashes and restarts. The broken export line is made up for the test."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import HEADER, make_csv_line
from tillscore.cli import main
from tillscore.models.logistic import LogisticModel
from tillscore.models.registry import PRODUCTION, ModelRegistry
from tillscore.queries import features, ingestion, streams
from tillscore.queries.shared import open_registry
from tillscore.sources import files
from tillscore.sources.tables import load_table
from tillscore.streaming.customers import Rescorer, RfmTracker, StatisticsTracker
from tillscore.streaming.ingest import ExportLoader
from tillscore.streaming.replay import replay_in_batches
from tillscore.streaming.serving import LookupResponder, RequestMonitor

JOBS = {
    ExportLoader: ([], "export_lines", streams.FILE_SUMMARY_SQL),
    StatisticsTracker: ([], "raw_transactions", features.CUSTOMER_STATISTICS_SQL),
    RfmTracker: (["raw_transactions"], "incoming_transactions", streams.MERGED_RFM_SQL),
    Rescorer: (
        ["raw_transactions", "model"],
        "incoming_transactions",
        streams.REFRESHED_SCORES_SQL,
    ),
    RequestMonitor: (["model"], "prediction_requests", streams.HOURLY_REQUESTS_SQL),
    LookupResponder: (
        ["labeled_features", "model"],
        "customer_lookups",
        streams.LATEST_LOOKUP_SCORES_SQL,
    ),
}


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_crashes_beside_a_commit_lose_and_repeat_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    inputs, feed, sql = JOBS[job_class]
    serving = open_registry(spark, awkward_dir).load_serving()
    landing = tmp_path / "landing"
    arguments = [
        serving if name == "model" else load_table(spark, awkward_dir, name)
        for name in inputs
    ]
    write_marker = files.write_json

    def run(marker_writer=write_marker):
        job = job_class(spark, str(tmp_path / "job"), *arguments)
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_json", marker_writer)
            job.start(job.read_feed(str(landing))).awaitTermination()
        return job

    def crash(*_):
        raise ConnectionError("cluster lost")

    rows = pq.read_table(f"{awkward_dir}/{feed}.parquet")
    landing.mkdir()
    for portion, failure in enumerate(
        [None, crash, lambda *marker: crash(write_marker(*marker))]
    ):
        pq.write_table(
            rows.take(list(range(portion, len(rows), 4))),
            landing / f"{portion}.parquet",
        )
        if failure:
            with pytest.raises(StreamingQueryException, match="cluster lost"):
                run(failure)
        else:
            run()
    pq.write_table(rows.take(list(range(3, len(rows), 4))), landing / "3.parquet")
    assert_matches_sql(run().result().drop("model_version"), sql, awkward_dir)


def test_the_loaded_tables_agree_with_the_batch_job(spark, awkward_dir, tmp_path):
    job = ExportLoader(spark, str(tmp_path))
    replay_in_batches(
        lambda: job, load_table(spark, awkward_dir, "export_lines"), portions=2
    )
    assert_matches_sql(job.transactions(), ingestion.ACCEPTED_RECORDS_SQL, awkward_dir)
    assert_matches_sql(job.quarantine(), ingestion.QUARANTINED_LINES_SQL, awkward_dir)


def test_csv_files_are_loaded_once_as_they_land(spark, tmp_path):
    (landing := tmp_path / "landing").mkdir()
    for name, lines in {
        "a.csv": [HEADER, make_csv_line()],
        "b.csv": [HEADER, make_csv_line(), make_csv_line(amount="?")],
    }.items():
        (landing / name).write_text("\n".join(lines))
        assert (
            main(
                [
                    "stream",
                    "exports",
                    "--landing",
                    str(landing),
                    "--output",
                    str(tmp_path / "job"),
                ]
            )
            == 0
        )
    job = ExportLoader(spark, str(tmp_path / "job"))
    assert_same_rows(
        job.result().drop("file_name"), [(2, 1, 1, 0, 10.5), (3, 1, 1, 1, 10.5)]
    )
    assert_same_rows(job.quarantine().select("line_no", "column_name"), [(3, "amount")])


def test_a_response_batch_repeated_after_a_crash_is_not_doubled(
    spark, awkward_dir, tmp_path
):
    load_table(spark, awkward_dir, "prediction_requests").write.parquet(
        landing := str(tmp_path / "landing")
    )
    command = ["stream", "requests", "--landing", landing, "--output", str(tmp_path)]
    assert main(command) == 1
    command += ["--registry", f"{awkward_dir}/model_versions.parquet"]
    assert main(command) == 0
    # A crash between the sink's commit and the checkpoint's leaves the latter without its entry.
    for entry in (tmp_path / "checkpoint" / "commits").iterdir():
        entry.unlink()
    assert main(command) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "responses")),
        streams.TIMESTAMPED_RESPONSES_SQL,
        awkward_dir,
    )


def test_a_promotion_between_two_starts_changes_the_model_only_on_request(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    landing = tmp_path / "landing"
    command = [
        "stream",
        "requests",
        "--landing",
        str(landing),
        "--output",
        str(tmp_path),
        "--registry",
        registry.path,
    ]
    requests = pq.read_table(f"{awkward_dir}/prediction_requests.parquet")
    landing.mkdir()
    for number, options in enumerate([[], [], ["--switch-model"]]):
        registry.set_stage(registry.register(LogisticModel(0.0, {})), PRODUCTION)
        pq.write_table(requests[number : number + 1], landing / f"{number}.parquet")
        assert main([*command, *options]) == 0
    answered = spark.read.parquet(str(tmp_path / "responses")).select(
        "request_id", "model_version"
    )
    assert_same_rows(answered, [(0, 1), (1, 1), (2, 3)])


def test_the_command_line_resumes_from_state_kept_in_rocksdb(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(f"{awkward_dir}/raw_transactions.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, half in {"first": rows[:200], "second": rows[200:]}.items():
        pq.write_table(half, landing / f"{name}.parquet")
        assert (
            main(
                [
                    "stream",
                    "statistics",
                    "--landing",
                    str(landing),
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert_matches_sql(
        StatisticsTracker(spark, str(tmp_path)).result(),
        features.CUSTOMER_STATISTICS_SQL,
        awkward_dir,
    )
