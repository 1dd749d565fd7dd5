"""The newsroom dashboard: the content mart joined to its dimensions to resolve keys to names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif

from clickloom.functions.keys import NOT_AVAILABLE
from clickloom.operators.companies import company_dimension
from clickloom.operators.dimensions import (
    geo_lookup,
    stored_page_lookup,
    traffic_lookup,
)
from clickloom.operators.marts import content_mart
from clickloom.operators.skew import Lookup
from clickloom.schemas import COMPANY
from clickloom.session import run_concurrently
from clickloom.sources.readers import read_input
from clickloom.sources.tables import Output


def dashboard_star_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the content mart and its dimensions, then join them into daily views by host, medium, country and plan."""
    facts = read_input(spark, data_dir, "event_facts")
    output = Output(spark, output_dir)
    published = run_concurrently(
        spark,
        lambda: output.publish("content_mart", content_mart(facts), "event_day"),
        partial(output.publish, "page_lookup", stored_page_lookup(facts)),
        partial(output.publish, "traffic_dimension", traffic_lookup(facts)),
        partial(output.publish, "geo_dimension", geo_lookup(facts)),
        partial(output.publish, "company_dimension", company_dimension(facts)),
    )
    return output.publish("dashboard", build_dashboard(*published))


def build_dashboard(
    mart: DataFrame,
    page_dim: DataFrame,
    traffic_dim: DataFrame,
    geo_dim: DataFrame,
    company_dim: DataFrame,
) -> DataFrame:
    """Count page views and distinct companies by day and dimension attributes. The joins never drop or duplicate views.

    A key with several dimension values resolves to the maximum, and a key missing from its dimension resolves to null.
    """
    company = nullif(col(COMPANY), lit(NOT_AVAILABLE))
    dimensions = {
        "page_sk": page_dim.groupBy("page_sk").agg(F.max("hostname").alias("host")),
        "traffic_sk": traffic_dim.groupBy("traffic_sk").agg(
            F.max("medium").alias("medium")
        ),
        "sk_geo": geo_dim.groupBy("sk_geo").agg(F.max("geo_country").alias("country")),
        COMPANY: company_dim.filter(company.isNotNull()).select(
            COMPANY, "current_plan"
        ),
    }
    views = mart.select("event_day", *dimensions, "pageviews")
    for lookup in run_concurrently(
        mart.sparkSession,
        *(partial(Lookup, df, [key]) for key, df in dimensions.items())
    ):
        views = lookup.join(views, "left")
    return views.groupBy("event_day", "host", "medium", "country", "current_plan").agg(
        F.sum("pageviews").alias("pageviews"),
        count_distinct(company).alias("companies"),
    )
