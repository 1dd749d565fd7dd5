"""Daily job entry point for schedulers and containers, configured entirely through environment variables.

    CLICKLOOM_EXPORT       the nested export: a table, or a path with a {day} placeholder
    CLICKLOOM_WAREHOUSE    the root directory of the published tables
    CLICKLOOM_FLAT_TABLE   the name of the flat table in the warehouse; `flat` by default
    CLICKLOOM_RUN_DATE     the shard as YYYYMMDD; yesterday in the site's time zone by default

CLICKLOOM_USER_ID_KEY, CLICKLOOM_COMPANY_KEY, CLICKLOOM_PLAN_KEY and CLICKLOOM_IS_PRO_KEY set the site's
account parameter keys. An empty variable is treated as unset.
"""

import os
from dataclasses import fields

from pyspark.sql import SparkSession

from clickloom.config import AccountKeys
from clickloom.plans.warehouse import FLAT_TABLE, RunReport, Warehouse


def get_env_setting(name: str, default: str | None = None) -> str | None:
    """Return the environment variable CLICKLOOM_<NAME>, or `default` if it is unset or empty."""
    return os.environ.get(f"CLICKLOOM_{name.upper()}") or default


def account_keys_from_environment() -> AccountKeys:
    """Read the account parameter keys from the environment, using the default for any that are unset."""
    return AccountKeys(
        *(
            get_env_setting(f"{field.name}_key", field.default)
            for field in fields(AccountKeys)
        )
    )


def warehouse_from_environment(spark: SparkSession) -> Warehouse:
    """Create a Warehouse configured from environment variables."""
    return Warehouse(
        spark,
        _require_env_setting("warehouse"),
        account_keys_from_environment(),
        get_env_setting("flat_table", FLAT_TABLE),
    )


def run_from_environment(spark: SparkSession) -> RunReport:
    """Load the configured day's shard and publish all tables."""
    return warehouse_from_environment(spark).run_day(
        _require_env_setting("export"), get_env_setting("run_date")
    )


def _require_env_setting(name: str) -> str:
    if value := get_env_setting(name):
        return value
    raise LookupError(f"set CLICKLOOM_{name.upper()}")
