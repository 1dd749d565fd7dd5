"""Recommend unread pages to each visitor based on page popularity in the sections they read.

Pages are ranked by reader count within each section and site-wide; the `shelf` column identifies the
ranking. A page's score for a visitor is the weighted sum of its reader share in both rankings, where the
section weight is the number of pages the visitor has read in that section. If a visitor has read n pages
of a ranking, its top k unread pages are among the first n + k, and a page outside those in both rankings
cannot make the final top k. The result is therefore exact, the cost is linear in the number of reads, and
no cross join of visitors and pages is needed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from clickloom.functions.urls import url_section
from clickloom.operators.fact import get_date_bounds
from clickloom.operators.journeys import filter_identified_views
from clickloom.operators.pairs import with_global_row_number
from clickloom.operators.skew import Lookup
from clickloom.schemas import FACT_DAY, PAGE, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

TEST_DAYS = 7
# Weight of site-wide popularity, equivalent to this many pages read in a section.
SITE_WEIGHT = 3
_SLOTS_PER_ROW = 1_000


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread pages to each visitor, holding out the last week for evaluation."""
    facts = read_input(spark, data_dir, "event_facts")
    _, last_day = get_date_bounds(facts)
    return recommend_pages(facts.filter(col(FACT_DAY) <= date_sub(last_day, TEST_DAYS)))


def recommend_pages(facts: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to `top_k` unread pages per visitor, with the highest score at position 1."""
    reads = materialize(
        filter_identified_views(facts).select(VISITOR, PAGE).distinct(), "reads"
    )
    reader_counts = _explode_section_and_site(
        reads.groupBy(PAGE).agg(count("*").alias("readers"))
    )
    slots = Lookup(
        with_global_row_number(reader_counts, ["shelf", desc("readers"), PAGE], "slot"),
        ["slot"],
    )
    ranking_stats = slots.rows.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("readers").alias("all_readers"),
    )
    interests = Lookup(ranking_stats, ["shelf"]).join(
        _explode_section_and_site(reads).groupBy(VISITOR, "shelf").count()
    )
    interests = Lookup(interests, [VISITOR, "shelf"])

    top_pages = slots.join(_top_candidate_slots(interests.rows, top_k))
    candidates = top_pages.groupBy(VISITOR, PAGE).agg(F.max("readers").alias("readers"))
    unread = candidates.join(reads, [VISITOR, PAGE], "left_anti").withColumn(
        "shelf", url_section(PAGE)
    )
    weight = coalesce(col("count") / col("all_readers"), lit(0.0)) + SITE_WEIGHT / max(
        reads.count(), 1
    )
    # Spark applies the position limit within each task before shuffling by visitor.
    position = row_number().over(
        Window.partitionBy(VISITOR).orderBy(desc(weight * col("readers")), PAGE)
    )
    ranked = interests.join(unread, "left").select(
        VISITOR, position.alias("position"), PAGE
    )
    return ranked.filter(col("position") <= top_k)


def _top_candidate_slots(interests: DataFrame, top_k: int) -> DataFrame:
    """Return enough top slots of each ranking a visitor has read from to cover `top_k` unread pages."""
    max_slot = least(col("first") + col("count") + (top_k - 1), "last")
    # Crawlers have long slot ranges, so split them into chunks that are exploded in separate tasks.
    chunk_start = explode(sequence("first", max_slot, lit(_SLOTS_PER_ROW))).alias("run")
    chunk_slots = sequence("run", least(col("run") + (_SLOTS_PER_ROW - 1), "deepest"))
    chunks = interests.select(
        VISITOR, max_slot.alias("deepest"), chunk_start
    ).repartition(VISITOR, "run")
    return chunks.select(VISITOR, explode(chunk_slots).alias("slot"))


def _explode_section_and_site(df: DataFrame) -> DataFrame:
    """Emit each row twice, with `shelf` set to the page's section and to null (site-wide)."""
    return df.withColumn("shelf", explode(array(url_section(PAGE), lit(None))))
