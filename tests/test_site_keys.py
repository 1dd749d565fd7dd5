"""Test that a site using custom event parameter names for accounts produces the same tables."""

import pytest

from clickloom import cli
from clickloom.plans.environment import run_from_environment
from clickloom.plans.warehouse import RunReport
from clickloom.sources.shards import resolve_run_day
from tests.comparing import assert_rows
from tests.rows import raw_row, write_inputs


@pytest.fixture
def inputs(tmp_path) -> str:
    params = {
        "member": "account",
        "firm": "Acme",
        "user_id": "decoy",
        "company": "decoy",
    }
    return write_inputs(tmp_path / "inputs", raw_events=[raw_row("reader", 0, params)])


def test_jobs_and_streams_read_param_keys_from_flags_or_environment(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setenv("CLICKLOOM_COMPANY_KEY", "firm")
    job_command = ["run", "raw_to_event_fact", "--data", inputs]
    stream_command = [
        "stream",
        "identities",
        "--landing",
        f"{inputs}/raw_events.parquet",
    ]
    for command in (job_command, stream_command):
        args = cli.parse_args(
            [*command, "--tables", str(tmp_path), "--user-id-key", "member"]
        )
        args.action(spark, args)
    assert_rows(
        spark.read.parquet(str(tmp_path / "fact")).select("user_id", "user_company"),
        ("account", "Acme"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "identities")).select("user_id"), ["account"]
    )


def test_empty_run_date_defaults_to_yesterday_and_paths_are_required(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setenv("CLICKLOOM_RUN_DATE", "")
    monkeypatch.setenv("CLICKLOOM_WAREHOUSE", str(tmp_path / "warehouse"))
    with pytest.raises(LookupError, match="CLICKLOOM_EXPORT"):
        run_from_environment(spark)
    monkeypatch.setenv("CLICKLOOM_EXPORT", f"{inputs}/raw_events.parquet")
    assert run_from_environment(spark) == RunReport(
        resolve_run_day(), shard_found=False
    )
