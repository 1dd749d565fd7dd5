"""Test input discovery, schema validation and scratch storage for intermediate results."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from clickloom.schemas import RAW_EVENTS, SchemaError
from clickloom.session import run_concurrently, tuned
from clickloom.sources.readers import read_validated
from clickloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from clickloom.sources.shards import (
    read_export,
    read_shard,
    resolve_run_day,
    shard_days,
)
from tests.comparing import assert_rows
from tests.rows import raw_row, write_rows

REQUIRED_SCHEMA = "shard_day string, event_date string, event_timestamp long"


@pytest.mark.parametrize(
    ("run_date", "now", "day"),
    [
        ("20240131", datetime(2024, 1, 2), "20240131"),
        ("not a date", datetime(2024, 1, 2), "not a date"),
        (None, datetime(2024, 1, 2, 2, 59), "20231231"),
        ("", datetime(2024, 1, 2, 3), "20240101"),
        (
            None,
            datetime(2024, 1, 2, 3, tzinfo=timezone(timedelta(hours=1))),
            "20231231",
        ),
    ],
)
def test_run_day_is_requested_date_or_yesterday_in_site_timezone(run_date, now, day):
    assert resolve_run_day(run_date, now) == day


@pytest.mark.parametrize(
    ("file", "export"),
    [
        ("{day}.parquet", ""),
        ("shard_day={day}/0.parquet", ""),
        ("events_{day}/0.parquet", "events_{day}"),
        ("events_{day}.parquet", "events_{day}.parquet"),
    ],
)
def test_shards_are_discovered_in_each_layout(spark, tmp_path, file, export):
    schema = StructType(
        [
            field
            for field in RAW_EVENTS
            if field.name != "shard_day" or file == "{day}.parquet"
        ]
    )
    for day in ("20240301", "20240302"):
        write_rows(
            tmp_path / file.format(day=day),
            [raw_row(f"of {day}", 0, shard_day=day)],
            schema,
        )
    export = str(tmp_path / export)
    shard = read_shard(spark, export, "20240302")
    assert_rows(
        shard.select("shard_day", "user_pseudo_id"), ("20240302", "of 20240302")
    )
    assert read_shard(spark, export, "20240303") is None
    assert shard_days(read_export(spark, export)) == ["20240301", "20240302"]
    assert shard_days(read_export(spark, export, skip=["20240301"])) == ["20240302"]


def test_missing_columns_read_as_null_and_extra_columns_are_ignored(spark, tmp_path):
    file_schema = StructType.fromDDL(
        f"{REQUIRED_SCHEMA}, geo struct<city: string, zip: int>, surplus int"
    )
    df = read_validated(
        spark,
        write_rows(tmp_path / "a", [raw_row("u", 0, geo={"city": "c"})], file_schema),
        RAW_EVENTS,
    )
    assert df.columns == RAW_EVENTS.names
    assert_rows(df.select("geo.city", "geo.metro", "event_params"), ("c", None, None))


@pytest.mark.parametrize(
    ("stored", "fault"),
    [
        (
            "shard_day string, event_date int",
            "event_date is int, not string; event_timestamp is missing",
        ),
        (
            f"{REQUIRED_SCHEMA}, event_params array<struct<value: struct<int_value: string>>>",
            "event_params.value.int_value",
        ),
    ],
)
def test_schema_mismatch_raises_error_listing_invalid_fields(
    spark, tmp_path, stored, fault
):
    write_rows(tmp_path / "0.parquet", [], StructType.fromDDL(stored))
    with pytest.raises(SchemaError, match=fault):
        read_validated(spark, str(tmp_path), RAW_EVENTS)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        files = [
            Path(file.removeprefix("file://"))
            for df in scoped_dfs
            for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(outer_df).count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_tuned_preserves_user_config_and_resets_after_outermost_block(spark):
    spark.conf.set("chosen", "by the user")
    with tuned(spark, {"chosen": "tuned", "open": "tuned"}):
        with tuned(spark, {"open": "tuned"}):
            assert spark.conf.get("chosen") == "by the user"
        assert spark.conf.get("open") == "tuned"
    assert (spark.conf.get("chosen"), spark.conf.get("open", None)) == (
        "by the user",
        None,
    )


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
