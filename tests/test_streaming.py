"""Test streaming jobs with out-of-order data and mid-batch failures."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from clickloom import cli
from clickloom.catalog import STREAMING_JOBS
from clickloom.functions.dates import DAY, HOUR, MINUTE
from clickloom.schemas import RAW_EVENTS
from clickloom.sources.tables import Output, VersionedTable
from clickloom.streaming.events import keep_distinct_events, stream_flatten_ingest
from clickloom.streaming.feeds import read_landing, replay, run_available_now
from clickloom.streaming.marts import keep_content_mart
from clickloom.streaming.visitors import keep_session_traffic, keep_visits
from tests.comparing import assert_rows
from tests.rows import START, event_facts, fact_row, raw_events, raw_row, write_rows

# Store each row's micro-batch number in a column that the job under test does not read.
DELIVERY_COLUMN = "user_id"


def test_late_event_merges_two_visits_across_midnight(spark):
    midnight = 12 * HOUR
    batch_by_time = {
        midnight - 30 * MINUTE: "1",
        midnight + 30 * MINUTE: "1",
        midnight + HOUR + 1: "1",
        midnight: "2",
    }
    df = raw_events(
        spark,
        *(
            raw_row("u", time, user_id=batch_id)
            for time, batch_id in batch_by_time.items()
        ),
    )
    visits = replay(df, keep_visits, DELIVERY_COLUMN).table("visits").read()
    actual = visits.select(col("first_timestamp") - START - midnight, "row_count")
    assert_rows(actual, (-30 * MINUTE, 3), (HOUR + 1, 1))


def test_late_company_label_retracts_earlier_count(spark):
    view = fact_row("u", 0, user_id="1")
    login = fact_row("u", 1, "login", user_id="2", user_company="Acme")
    mart = (
        replay(event_facts(spark, view, login), keep_content_mart, DELIVERY_COLUMN)
        .table("content_mart")
        .read()
    )
    assert_rows(
        mart.select("user_company", "pageviews", "unique_readers"), ("Acme", 1, 1)
    )


def test_older_event_fills_null_session_fields_without_overwriting(spark):
    newer = {"source": "newer"}
    older = {"source": "older", "medium": "older"}
    df = raw_events(
        spark,
        raw_row("u", DAY, newer, user_id="1"),
        raw_row("u", 0, older, user_id="2"),
    )
    sessions = (
        replay(df, keep_session_traffic, DELIVERY_COLUMN).table("sessions").read()
    )
    assert_rows(
        sessions.select("source.value", "medium.value", "row_count"),
        ("newer", "older", 2),
    )


def test_deduplicates_event_redelivered_a_year_later(spark):
    rows = [
        raw_row(None, time, user_id=str(batch_id))
        for batch_id, time in enumerate([0, 365 * DAY, 0])
    ]
    events = (
        replay(raw_events(spark, *rows), keep_distinct_events, DELIVERY_COLUMN)
        .table("events")
        .read()
    )
    assert_rows(events.select("event_timestamp"), [START], [START + 365 * DAY])


def test_export_partitioned_by_shard_can_be_replayed(spark, tmp_path):
    export = raw_events(
        spark, *(raw_row("u", day * DAY, {"source": "mail"}) for day in range(3))
    )
    export.repartition(2).write.partitionBy("shard_day").parquet(
        str(tmp_path / "raw_events.parquet")
    )
    counts = stream_flatten_ingest(spark, str(tmp_path))
    assert_rows(counts, *((f"2024030{day}", "source", 1, 1, 0, 1) for day in "123"))


def test_cli_ingests_each_file_once_regardless_of_mtime(spark, tmp_path):
    args = cli.parse_args(
        [
            "stream",
            "flat",
            "--landing",
            str(tmp_path / "landing"),
            "--tables",
            str(tmp_path),
        ]
    )
    for name, file_times in (("fresh", None), ("restored from an archive", (0, 0))):
        os.utime(
            write_rows(
                tmp_path / "landing" / f"{name}.parquet", [raw_row(name, 0)], RAW_EVENTS
            ),
            file_times,
        )
        args.action(spark, args)
    visitors = spark.read.parquet(str(tmp_path / "flat")).select("user_pseudo_id")
    assert_rows(visitors, ["fresh"], ["restored from an archive"])


@pytest.mark.parametrize(
    ("table", "late_row", "rows_written"),
    [
        ("identities", raw_row("u7", 9 * DAY, {"user_id": "account"}), 0),
        ("visits", raw_row("u7", -300 * DAY), 1),
        ("visits", raw_row("u0", 1), 100),
        ("sessions", raw_row("u7", -300 * DAY, {"ga_session_id": -86_400}), 1),
    ],
)
def test_small_batch_does_not_rewrite_unaffected_state(
    spark, tmp_path, table, late_row, rows_written
):
    initial_rows = [
        raw_row(
            f"u{i}", day * DAY, {"user_id": "account", "ga_session_id": day * 86_400}
        )
        for i in range(100)
        for day in range(5)
    ]
    output, files = Output(spark, str(tmp_path)), []
    for name, rows in (("first", initial_rows), ("second", [late_row])):
        write_rows(tmp_path / "landing" / f"{name}.parquet", rows, RAW_EVENTS)
        run_available_now(
            STREAMING_JOBS[table][0](
                read_landing(spark, str(tmp_path / "landing"), RAW_EVENTS), output
            )
        )
        files.append(set((tmp_path / table).rglob("*.parquet")))
    assert (
        sum(pq.read_metadata(file).num_rows for file in files[1] - files[0])
        == rows_written
    )


def test_replay_delivers_rows_out_of_order(spark):
    batch_times = []

    def capture_batch_times(stream, output):
        writer = stream.writeStream.option(
            "checkpointLocation", f"{output.root}/checkpoint"
        )
        return writer.foreachBatch(
            lambda batch_df, _: batch_times.append(
                sorted(time for (time,) in batch_df.collect())
            )
        )

    replay(spark.range(30).toDF("event_timestamp"), capture_batch_times)
    assert sorted(sum(batch_times, [])) == list(range(30))
    assert len(batch_times) == 3 and batch_times[-1][0] < batch_times[0][-1]


class FailOnceAfterCommit(Output):
    """Output that commits its first write, then fails before Spark can checkpoint the batch."""

    has_failed = False

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        table = super().table(name, partition_by)
        table.overwrite, table.append = self._then_fail(
            table.overwrite
        ), self._then_fail(table.append)
        return table

    def _then_fail(self, write):
        def write_and_fail(*args) -> None:
            write(*args)
            if not self.has_failed:
                self.has_failed = True
                raise RuntimeError("made-up failure")

        return write_and_fail


@pytest.mark.parametrize(
    ("table", "figure", "expected"),
    [
        ("events", "count(*)", 2),
        ("sessions", "sum(row_count)", 2),
        ("identities", "sum(accounts)", 2),
        ("visits", "sum(row_count)", 2),
        ("page_windows", "sum(pageviews)", 8),
        ("main_mart", "array(sum(event_count), sum(unique_users))", [2, 1]),
        ("content_mart", "array(sum(pageviews), sum(unique_readers))", [2, 1]),
        ("company_dimension", "sum(lifetime_events)", 2),
    ],
)
def test_batch_retry_after_failure_is_idempotent(
    spark, tmp_path, table, figure, expected
):
    streaming_job, schema = STREAMING_JOBS[table]
    for time in (0, 1):
        row = fact_row("u", time, user_company="Acme") | raw_row(
            "u", time, {"page_location": "", "user_id": str(time)}
        )
        write_rows(tmp_path / f"{time}.parquet", [row], schema)
    landing = read_landing(spark, str(tmp_path), schema, files_per_batch=1)
    output = FailOnceAfterCommit(spark)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_available_now(streaming_job(landing, output))
    run_available_now(streaming_job(landing, output))
    assert_rows(output.table(table).read().selectExpr(figure), [expected])
