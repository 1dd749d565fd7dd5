"""Content reports: top pages, page transitions and page co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from clickloom.functions.measures import PAGE_VIEW, is_event
from clickloom.operators.fact import with_event_day
from clickloom.operators.journeys import filter_identified_views, count_page_transitions
from clickloom.operators.pairs import tiled_pairs
from clickloom.operators.skew import Lookup
from clickloom.schemas import FACT_DAY, PAGE, VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

# Sentinel id for a basket that spans all days. Daily baskets use their epoch day as the id.
_ALL_DAYS = -(2**31)


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten most viewed pages, ignoring query strings."""
    return top_pages(read_input(spark, data_dir, "event_facts"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of next pages viewed after each page."""
    return next_pages(read_input(spark, data_dir, "event_facts"))


def pages_read_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page pairs that at least two visitors each viewed within a single day, for related-article links."""
    return related_pages(read_input(spark, data_dir, "event_facts"))


def top_pages(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` most viewed pages. Distinct readers and page keys are counted for those pages only."""
    page_day_cols = ["event_day", PAGE]
    views = with_event_day(facts).filter(is_event(PAGE_VIEW) & col(PAGE).isNotNull())
    # Spark pushes the rank limit down into each task before shuffling the pages by day.
    rank = row_number().over(
        Window.partitionBy("event_day").orderBy(desc("pageviews"), PAGE)
    )
    ranked = (
        views.groupBy(*page_day_cols)
        .agg(count("*").alias("pageviews"))
        .withColumn("position", rank)
    )
    top_page_views = Lookup(
        ranked.filter(col("position") <= top_n), page_day_cols
    ).join(views)
    return top_page_views.groupBy("event_day", "position", PAGE, "pageviews").agg(
        count_distinct(VISITOR).alias("readers"),
        count_distinct("page_sk").alias("page_keys"),
    )


def next_pages(facts: DataFrame) -> DataFrame:
    """Count transitions between consecutive views, with each one's share of all transitions from its source page."""
    transitions = materialize(count_page_transitions(facts), "links")
    totals = Lookup(
        transitions.groupBy("from_page").agg(F.sum("transitions").alias("departures")),
        ["from_page"],
    )
    return (
        totals.join(transitions)
        .withColumn("share", col("transitions") / col("departures"))
        .drop("departures")
    )


def related_pages(facts: DataFrame) -> DataFrame:
    """Return page pairs with two or more shared readers, and the cosine similarity of their audiences.

    Uses an exact prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006). A page's top reader is the one
    who viewed the most distinct pages. Of any two visitors who share a pair, the less active one cannot
    be the top reader of either page. Each page's top reader is therefore excluded from candidate
    generation, which avoids pairing every page a crawler fetched, and is then checked against each
    candidate. Pages are encoded as numeric ids until the final pairs are known.
    """
    reads = (
        filter_identified_views(facts)
        .groupBy(VISITOR, col(PAGE).alias("page"))
        .agg(collect_set(FACT_DAY).alias("days"))
    )
    reads = materialize(reads, "reads")
    page_counts = Lookup(
        reads.groupBy(VISITOR).agg(count("*").alias("load")), [VISITOR]
    )
    top_reader = F.max(struct("load", VISITOR))[VISITOR]
    audiences = (
        page_counts.join(reads)
        .groupBy("page")
        .agg(count("*").alias("readers"), top_reader.alias("busiest"))
    )
    pages = Lookup(audiences.withColumn("id", monotonically_increasing_id()), ["page"])

    prefix_reads = pages.join(reads).filter(col(VISITOR) != col("busiest"))
    basket = col("basket")
    first_shared_day = array_min(array_intersect("a.days", "b.days"))
    candidates = materialize(
        tiled_pairs(
            _build_baskets(prefix_reads.select(VISITOR, "id", "days")),
            [VISITOR, "basket"],
            "id",
        )
        .filter(
            when(basket == _ALL_DAYS, first_shared_day.isNotNull()).otherwise(
                unix_date(first_shared_day) == basket
            )
        )
        .groupBy(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .agg(count("*").alias("shared_readers")),
        "candidates",
    )
    partial_counts = candidates.unionByName(
        _match_top_readers(candidates, reads, pages)
    )
    pair_counts = partial_counts.groupBy("id_a", "id_b").agg(
        F.sum("shared_readers").alias("shared_readers")
    )
    pairs = _with_page_attributes(
        pair_counts.filter(col("shared_readers") >= 2), pages, "page", "readers"
    )
    page_a = least("a", "b")
    page_b = greatest("a", "b")
    return pairs.select(
        page_a["page"].alias("page_a"),
        page_b["page"].alias("page_b"),
        "shared_readers",
        page_a["readers"].alias("readers_a"),
        page_b["readers"].alias("readers_b"),
        (
            col("shared_readers")
            / sqrt(col("a.readers").cast("double") * col("b.readers"))
        ).alias("cosine"),
    )


def _build_baskets(reads: DataFrame) -> DataFrame:
    """Assign each visitor's pages to daily baskets, or to one basket if repeat views mean that yields fewer pairs."""
    reads = materialize(reads, "reads")
    by_day = reads.withColumn("day", explode("days")).groupBy(VISITOR, "day")
    daily_counts = by_day.agg(
        count("*").alias("pages"),
        count_if(col("day") == array_min("days")).alias("new"),
    )
    strategies = daily_counts.groupBy(VISITOR).agg(
        (F.sum("new") ** 2 < F.sum(col("pages") ** 2)).alias("returns")
    )
    basket_ids = when(col("returns"), array(lit(_ALL_DAYS))).otherwise(
        transform("days", unix_date)
    )
    flagged_reads = Lookup(strategies.filter("returns"), [VISITOR]).join(reads, "left")
    return flagged_reads.select(*reads.columns, explode(basket_ids).alias("basket"))


def _match_top_readers(
    candidates: DataFrame, reads: DataFrame, pages: Lookup
) -> DataFrame:
    """Return one row per candidate pair and top reader of either page who viewed both pages on the same day."""
    top_readers = Lookup(
        pages.rows.select(col("busiest").alias(VISITOR)).distinct(), [VISITOR]
    )
    days_read = Lookup(
        pages.join(top_readers.join(reads, "left_semi")).select("id", VISITOR, "days"),
        ["id", VISITOR],
    )
    readers = explode(array_distinct(array("a.busiest", "b.busiest")))
    probes = _with_page_attributes(candidates, pages, "busiest").select(
        "id_a", "id_b", readers.alias(VISITOR)
    )
    for side in "ab":
        probes = days_read.join(probes, on=[f"id_{side}", VISITOR]).withColumnRenamed(
            "days", f"days_{side}"
        )
    return probes.filter(arrays_overlap("days_a", "days_b")).select(
        "id_a", "id_b", lit(1).alias("shared_readers")
    )


def _with_page_attributes(pairs: DataFrame, pages: Lookup, *columns: str) -> DataFrame:
    """Add the given columns for both pages of each pair as the structs `a` and `b`."""
    for side in "ab":
        pairs = (
            pages.by("id")
            .join(pairs, on=[f"id_{side}"])
            .select(*pairs.columns, struct(*columns).alias(side))
        )
    return pairs
