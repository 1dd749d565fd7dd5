"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from clickloom.config import SKEWED_KEY_ROWS
from clickloom.operators.companies import company_dimension
from clickloom.operators.events import event_params, pivot_events
from clickloom.operators.fact import build_fact
from clickloom.operators.flatten import flatten_events
from clickloom.operators.marts import content_mart, main_mart
from clickloom.plans.builds import content_mart_of_export, main_mart_of_export
from clickloom.plans.loads import load_missing_shards
from clickloom.plans.warehouse import Warehouse
from clickloom.reports.audience import views_by_hour
from clickloom.sources.readers import read_input
from tests.comparing import assert_rows
from tests.rows import raw_events, raw_row


@pytest.fixture
def plan_of(spark, folder_of, capsys):
    """Return a function that captures the physical plan of a transformation of one input table."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(transform, table: str) -> str:
        df: DataFrame = transform(read_input(spark, folder_of("sf0.001"), table))
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("transform", "table", "shuffles"),
    [
        (flatten_events, "raw_events", 0),
        (lambda flat_df: pivot_events(flat_df, event_params()), "flat_events", 1),
        (build_fact, "flat_events", 1),
        (build_fact, "raw_events", 1),
        (main_mart, "event_facts", 2),
        (content_mart, "event_facts", 2),
        (company_dimension, "event_facts", 1),
        (main_mart_of_export, "raw_events", 2),
        (content_mart_of_export, "raw_events", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, transform, table, shuffles
):
    plan = plan_of(transform, table)
    assert plan.count("Exchange") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Join", plan)


def test_build_fact_avoids_explode_and_prunes_unused_columns(plan_of):
    plan = plan_of(build_fact, "raw_events")
    assert "Generate" not in plan
    assert not re.search("privacy_info|user_ltv|batch_page_id", plan)


def test_export_is_pivoted_once_with_skewed_visitor(spark, plan_of, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._spark is spark:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    spark.conf.set(SKEWED_KEY_ROWS.name, "50")
    final_plan = plan_of(build_fact, "raw_events")
    assert "Union" in final_plan
    assert (
        sum(
            len(re.findall("FileScan.*event_params", plan))
            for plan in [*plans, final_plan]
        )
        == 1
    )


def test_event_name_filter_is_pushed_down(plan_of):
    plan = plan_of(views_by_hour, "event_facts")
    assert "EqualTo(event_name,page_view)" in plan
    assert (
        "ReadSchema: struct<event_timestamp:bigint,user_pseudo_id:string,platform:string,event_name:string>"
        in plan
    )


def test_warehouse_excludes_derived_keys_from_shuffles_and_writes_zstd(
    spark, tmp_path, monkeypatch, capsys
):
    raw_df = raw_events(
        spark,
        raw_row("u", 0, {"source": "mail"}),
        raw_row("u", 1, event_date="20240302"),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    original_stage = warehouse.fact.stage
    monkeypatch.setattr(
        warehouse.fact,
        "stage",
        lambda df, *args: df.explain("formatted") or original_stage(df, *args),
    )
    load_missing_shards(warehouse.flat, raw_df)
    warehouse.publish_fact()
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(shuffle_inputs) == 2
    assert not re.search("fact_id|page_sk|page_url_clean", "".join(shuffle_inputs))
    assert {file.suffixes[-2] for file in tmp_path.glob("f*/*/*.parquet")} == {".zstd"}
    assert_rows(warehouse.fact.read(), *build_fact(raw_df).collect())
