"""Check each job's output against its reference SQL definition."""

import pytest

from clickloom.catalog import discover_jobs
from clickloom.definitions import get_sql_definition
from tests.comparing import assert_matches_sql

DEFINITIONS = {name: get_sql_definition(job) for name, job in discover_jobs().items()}


@pytest.mark.parametrize("job", [name for name, sql in DEFINITIONS.items() if sql])
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_job_matches_sql_definition(job, tables, result, db):
    assert_matches_sql(result, DEFINITIONS[job], db)
    assert result.rows or tables == "empty", "these tables give the job nothing to show"


@pytest.mark.parametrize("job", [name for name, sql in DEFINITIONS.items() if not sql])
@pytest.mark.parametrize("tables", ["empty"])
def test_estimates_and_models_return_no_rows_for_empty_input(result):
    assert result.rows == []
