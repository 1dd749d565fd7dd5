"""Check that erasure removes the requested users' personal data without rewriting unaffected partitions."""

import pyarrow.parquet as pq

from clickloom.functions.dates import DAY
from clickloom.operators.flatten import flatten_events
from clickloom.plans.erasure import PersonalDataTables
from tests.comparing import assert_rows
from tests.rows import (
    event_facts,
    fact_row,
    get_file_mtimes,
    raw_events,
    raw_row,
    table_of,
)


def test_erasure_removes_personal_data_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    raw_rows = [
        raw_row("erased laptop", 0, {"user_id": "erased account"}),
        raw_row("erased laptop", 1, {"user_id": "shared"}),
        raw_row(
            None, 2, {"user_id": "erased account", "source": "erased with its event"}
        ),
        raw_row(None, 3),
        raw_row("colleague", DAY, {"user_id": "shared"}),
    ]
    fact_rows = [
        fact_row("erased laptop", 0, user_company="erased company"),
        fact_row(None, 0, user_id="erased account"),
        fact_row("colleague", DAY, user_id="shared"),
        fact_row("erased phone", 2 * DAY),
    ]
    requests = table_of(
        spark,
        "user_pseudo_id string, user_id string",
        ("erased phone", ""),
        (None, "erased account"),
    )
    tables = PersonalDataTables(spark, str(tmp_path))
    tables.store(
        flatten_events(raw_events(spark, *raw_rows)), event_facts(spark, *fact_rows)
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.parent.name.endswith(("=20240302", "-03-02"))
    }

    assert tables.erase(requests) == []
    assert_rows(tables.flat.read().select("user_pseudo_id"), [None], ["colleague"])
    assert_rows(
        tables.fact.read().select("user_pseudo_id", "user_id"),
        (None, None),
        ("colleague", "shared"),
    )
    assert not any(
        "erased" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )
    mtimes_after_erasure = get_file_mtimes(tmp_path)
    assert (
        unaffected_mtimes and unaffected_mtimes.items() <= mtimes_after_erasure.items()
    )
    tables.erase(requests)
    assert get_file_mtimes(tmp_path) == mtimes_after_erasure
