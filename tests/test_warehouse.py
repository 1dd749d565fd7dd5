"""Test the daily job across multiple days, including reruns, reissued shards and failures."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from clickloom import cli
from clickloom.functions.dates import DAY
from clickloom.plans.builds import raw_to_event_fact
from clickloom.plans.daily import control_totals, daily_totals
from clickloom.plans.loads import load_missing_shards, shard_validation
from clickloom.plans.quarantine import INVALID_DATE, InvalidShardError
from clickloom.plans.warehouse import RunReport, Warehouse
from clickloom.schemas import EVENT_FACTS, RAW_EVENTS
from clickloom.sources.tables import Output
from tests.comparing import assert_rows
from tests.rows import get_file_mtimes, raw_events, raw_row, write_inputs, write_rows

FIRST, SECOND = "20240301", "20240302"
EXPORT_ROWS = [
    raw_row(
        "reader", 0, {"ga_session_id": 1, "source": "mail"}, event_name="session_start"
    ),
    raw_row("reader", 1, {"ga_session_id": 1}),
    raw_row("reader", 1, {"ga_session_id": 1}, shard_day=SECOND),
    raw_row(
        "reader", DAY, {"ga_session_id": 1, "user_id": "account", "company": "Acme"}
    ),
    raw_row("broken clock", DAY, event_date="20241301"),
]


@pytest.fixture
def export(tmp_path):
    return write_rows(tmp_path / "export.parquet", EXPORT_ROWS, RAW_EVENTS)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, root)


def test_daily_loads_accumulate_and_rerun_writes_nothing(warehouse, export, root):
    report = warehouse.run_day(export, now=datetime(2024, 3, 3, 2))
    assert (report.day, set(report.changed)) == (FIRST, set(Warehouse.TABLES))
    warehouse.run_day(export, SECOND)

    fact_df = warehouse.read("fact")
    assert fact_df.columns == EVENT_FACTS.names
    assert_rows(
        fact_df.select("user_id", "traffic_source_source"), *[("account", "mail")] * 3
    )
    assert_rows(
        daily_totals(warehouse),
        (date(2024, 3, 1), 2, 2, 1, 1),
        (date(2024, 3, 2), 1, 1, 0, 1),
    )
    assert_rows(
        warehouse.read("quarantine").select("user_pseudo_id", "reason"),
        ("broken clock", INVALID_DATE),
    )

    mtimes_before = get_file_mtimes(root)
    assert warehouse.run_day(export, SECOND) == RunReport(
        SECOND, shard_found=True, changed=()
    )
    assert get_file_mtimes(root) == mtimes_before


def test_sign_in_rewrites_earlier_fact_partition_but_not_marts(spark, warehouse):
    for row in (raw_row("reader", 0), raw_row("reader", DAY, {"user_id": "account"})):
        warehouse.catch_up(raw_events(spark, row))
    assert_rows(warehouse.read("fact").select("user_id"), ["account"], ["account"])
    assert_rows(
        daily_totals(warehouse),
        (date(2024, 3, 1), 1, 1, 0, 1),
        (date(2024, 3, 2), 1, 1, 0, 1),
    )
    assert warehouse.main_mart.superseded() == warehouse.content_mart.superseded() == []


def test_missing_or_rejected_shard_writes_nothing(warehouse, export, root):
    assert warehouse.run_day(export, "20240303") == RunReport(
        "20240303", shard_found=False
    )
    assert not warehouse.run_day(f"{export}-nowhere", FIRST).shard_found
    with pytest.raises(InvalidShardError, match="20241301"):
        warehouse.run_day(export, SECOND, strict=True)
    assert not Path(root).exists()


def test_reissued_shard_replaces_rows_from_previous_version(spark, warehouse, tmp_path):
    warehouse.catch_up(raw_events(spark, *EXPORT_ROWS))
    warehouse.run_day(
        write_rows(tmp_path / "reissue.parquet", [raw_row("other", DAY)], RAW_EVENTS),
        SECOND,
    )
    assert_rows(
        warehouse.read("fact").select("user_pseudo_id", "user_id"),
        *[("reader", None)] * 2,
        ("other", None),
    )
    expected_totals = {
        "flat": 4,
        "fact": 3,
        "main_mart": 1,
        "content_mart": 2,
        "company_dimension": 0,
    }
    assert_rows(control_totals(warehouse), *expected_totals.items())
    assert warehouse.read("quarantine").isEmpty()


def test_reissued_shard_does_not_rewrite_unrelated_partitions(
    spark, warehouse, root, tmp_path
):
    rows = [raw_row("reader", day * DAY, {"company": "Acme"}) for day in range(2)]
    warehouse.catch_up(
        raw_events(spark, *rows, raw_row("withdrawn", DAY, {"company": "Acme"}))
    )
    first_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(root).items()
        if "=2024-03-01" in str(path)
    }
    warehouse.run_day(
        write_rows(tmp_path / "reissue.parquet", rows[1:], RAW_EVENTS), SECOND
    )
    assert {path.parts[-3] for path in first_day_mtimes} == {
        "fact",
        "main_mart",
        "content_mart",
        "company_days",
    }
    assert first_day_mtimes.items() <= get_file_mtimes(root).items()
    assert_rows(
        warehouse.read("company_dimension").select("user_company", "lifetime_events"),
        ("Acme", 2),
    )


def test_restart_after_failure_runs_only_unfinished_steps(
    spark, warehouse, export, root, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("clickloom.plans.warehouse.content_mart", lambda fact_df: 1 / 0)
        warehouse.run_day(export, FIRST)
    restarted = Warehouse(spark, root)
    assert restarted.run_day(export, FIRST).changed == ("content_mart",)
    assert_rows(daily_totals(restarted), (date(2024, 3, 1), 2, 2, 1, 1))


def test_rebuild_in_same_directory_is_idempotent_and_keeps_quarantine(
    spark, root, tmp_path
):
    inputs = write_inputs(tmp_path / "inputs", raw_events=EXPORT_ROWS)
    assert [raw_to_event_fact(spark, inputs, root).count() for _ in range(2)] == [3, 3]
    parquet_df = spark.read.parquet(f"{root}/fact")
    assert (parquet_df.count(), sorted(parquet_df.columns)) == (
        3,
        sorted(EVENT_FACTS.names),
    )
    output = Output(spark, root)
    assert output.table("fact").read().columns == EVENT_FACTS.names
    assert_rows(
        output.table("quarantine").read().select("event_date", "reason"),
        ("20241301", INVALID_DATE),
    )


def test_published_shard_is_removed_when_later_rejected(spark, root, tmp_path):
    for name, export_rows in (("sound", EXPORT_ROWS[:-1]), ("broken", EXPORT_ROWS)):
        validation_df = shard_validation(
            spark, write_inputs(tmp_path / name, raw_events=export_rows), root
        )
    assert_rows(
        validation_df.select("shard_day", "accepted", "published_rows"),
        (FIRST, True, 2),
        (SECOND, False, 0),
    )


def test_backfill_resumes_from_next_missing_shard(spark, warehouse):
    export_df = raw_events(spark, *EXPORT_ROWS)
    assert [
        load_missing_shards(warehouse.flat, export_df, at_most=1) for _ in range(3)
    ] == [[FIRST], [SECOND], []]


def test_cli_loads_and_queries_warehouse(spark, export, root, tmp_path, capsys):
    def run_cli(*argv: str) -> str:
        args = cli.parse_args([*argv, "--warehouse", root])
        args.action(spark, args)
        return capsys.readouterr().out

    assert json.loads(
        run_cli(
            "daily", "--export", export, "--run-date", FIRST, "--company-key", "source"
        )
    )["shard_found"]
    run_cli(
        "sql",
        "SELECT user_company, lifetime_events FROM company_dimension",
        "--output",
        str(tmp_path / "answer"),
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), ("mail", 1))
    assert run_cli("superseded") == ""


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "daily_run" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in descriptions if f"`{name}`" not in readme] == []
