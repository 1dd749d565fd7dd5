"""Page importance, computed as PageRank over visitors' page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.operators.graphs import page_rank
from clickloom.operators.journeys import filter_identified_views, count_page_transitions
from clickloom.schemas import PAGE
from clickloom.session import run_concurrently
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by navigation patterns rather than by view counts alone."""
    return rank_pages(read_input(spark, data_dir, "event_facts"))


def rank_pages(facts: DataFrame) -> DataFrame:
    """Return each viewed page's PageRank and weighted in-degree in the transition graph, excluding self-loops."""
    spark = facts.sparkSession

    def build_edges() -> DataFrame:
        transitions = count_page_transitions(facts).filter(
            col("from_page") != col("to_page")
        )
        return materialize(
            transitions.drop("visitors").toDF("node", "target", "weight"), "links"
        )

    viewed_pages = (
        filter_identified_views(facts).select(col(PAGE).alias("node")).distinct()
    )
    edges, nodes = run_concurrently(
        spark, build_edges, lambda: materialize(viewed_pages, "pages")
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranks = page_rank(nodes, edges).join(in_weights, "node", "left")
    return ranks.fillna({"in_weight": 0}).withColumnRenamed("node", PAGE)
