"""Test that a skewed key holding a third of the rows is spread across tasks without changing results."""

from itertools import accumulate, combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit

from clickloom.config import BROADCAST_BYTES, SKEWED_KEY_BYTES, SKEWED_KEY_ROWS
from clickloom.functions.dates import MINUTE
from clickloom.operators.pairs import TILE_ROWS, tiled_pairs, with_global_row_number
from clickloom.operators.running import with_running_aggregates
from clickloom.operators.skew import (
    SALT_BUCKETS,
    HeavyKeys,
    Lookup,
    transform_per_visitor,
)
from clickloom.reports.content import related_pages
from tests.comparing import assert_rows
from tests.rows import table_of

NUM_ROWS = 9_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return rows one minute apart, every third with a null visitor ID, and pin shuffle partitions to 16."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(SKEWED_KEY_ROWS.name, "500")
    visitor = "if(id % 3 = 0, NULL, string(id % 300)) AS user_pseudo_id"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        visitor, f"id * {MINUTE} AS event_timestamp", "id AS amount"
    )


def collect_and_assert_no_skew(df: DataFrame) -> list:
    """Collect the rows, asserting that no partition holds more than a fifth of them."""
    partitions = df.rdd.glom().collect()
    assert max(map(len, partitions)) <= sum(map(len, partitions)) / 5
    return [row for partition in partitions for row in partition]


def test_running_sum_for_skewed_visitor_is_spread_across_partitions(skewed):
    def compute_running_sum(df: DataFrame, *, heavy: bool) -> DataFrame:
        return with_running_aggregates(
            df, ["user_pseudo_id"], ["event_timestamp"], {"amount": F.sum}, heavy=heavy
        )

    rows = collect_and_assert_no_skew(
        transform_per_visitor(skewed, compute_running_sum)
    )
    assert len(rows) == NUM_ROWS
    for visitor, amounts in (
        (None, range(0, NUM_ROWS, 3)),
        ("7", range(7, NUM_ROWS, 300)),
    ):
        assert sorted(
            row.amount for row in rows if row.user_pseudo_id == visitor
        ) == list(accumulate(amounts))


def test_large_lookup_join_is_spread_across_partitions(skewed, spark):
    spark.conf.set(BROADCAST_BYTES.name, "1000")
    lookup = Lookup(
        skewed.groupBy("user_pseudo_id").agg(count("*").alias("size")),
        ["user_pseudo_id"],
    )
    rows = collect_and_assert_no_skew(lookup.join(skewed.select("user_pseudo_id")))
    assert not lookup.is_small
    assert len(rows) == NUM_ROWS
    assert all(
        row.size == (NUM_ROWS / 3 if row.user_pseudo_id is None else NUM_ROWS / 300)
        for row in rows
    )


def test_salt_buckets_depend_on_key_row_count_not_cluster_size(skewed, spark):
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    buckets_df = (
        HeavyKeys(skewed, ["user_pseudo_id"])
        .mark(skewed)
        .select(isnull("user_pseudo_id"), SALT_BUCKETS)
    )
    assert_rows(buckets_df.distinct(), (True, 6), (False, None))
    assert not HeavyKeys(skewed, ["user_pseudo_id", "event_timestamp"])


def test_lookup_broadcast_threshold_uses_uncompressed_size(spark):
    spark.conf.set(BROADCAST_BYTES.name, "100000")
    assert Lookup(spark.range(100).withColumn("text", lit("x")), ["id"]).is_small
    assert not Lookup(
        spark.range(100).withColumn("text", lit("x" * 2_000)), ["id"]
    ).is_small


@pytest.mark.parametrize("heavy", ["a", None])
def test_skewed_key_marking_is_null_safe(spark, heavy):
    spark.conf.set(SKEWED_KEY_ROWS.name, "2")
    df = table_of(spark, "key string", ["a"], ["b"], [None], [heavy], [heavy])
    marked_df = (
        HeavyKeys(df, ["key"])
        .mark(df.distinct())
        .select("key", isnotnull(SALT_BUCKETS))
    )
    assert_rows(marked_df, *((key, key == heavy) for key in ("a", "b", None)))
    assert not HeavyKeys(df.distinct(), ["key"])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_number_of_skewed_keys_is_not_capped(spark, broadcast_bytes):
    spark.conf.set(SKEWED_KEY_ROWS.name, "2")
    spark.conf.set(SKEWED_KEY_BYTES.name, broadcast_bytes)
    df = spark.range(70_000).select((col("id") % 25_000).alias("key"))
    assert_rows(
        HeavyKeys(df, ["key"]).mark(df).groupBy(SALT_BUCKETS).count(),
        (2, 60_000),
        (None, 10_000),
    )


def test_tiled_pairs_emits_each_pair_once(spark):
    sizes = {"large": TILE_ROWS + 40, "small": 3, "single": 1}
    df = table_of(
        spark,
        "name string, item int",
        *((name, item) for name in sizes for item in range(sizes[name])),
    )
    expected = [
        (name, *pair) for name in sizes for pair in combinations(range(sizes[name]), 2)
    ]
    assert_rows(
        tiled_pairs(df, ["name"], "item").select("name", "a.item", "b.item"), *expected
    )


def test_global_row_number_ranks_across_partitions(skewed):
    rows = collect_and_assert_no_skew(
        with_global_row_number(skewed, [desc("amount")]).repartition("amount")
    )
    assert all(row.rank == NUM_ROWS - row.amount for row in rows)


def test_related_pages_avoids_pair_explosion_for_crawler(spark):
    """Pairing the 100,000 pages the crawler views in one day would produce five billion rows."""
    views = spark.range(-2, 100_000).selectExpr(
        "if(id < 0, 'reader', 'crawler') AS user_pseudo_id",
        "string(abs(id)) AS page_url_clean",
        "'page_view' AS event_name",
        "DATE '2024-03-01' AS event_date_parsed",
    )
    assert_rows(related_pages(views), ("1", "2", 2, 2, 2, 1.0))


def test_related_pages_counts_daily_crawlers_once_per_pair(spark):
    views = spark.range(2 * 300 * 20).selectExpr(
        "string(id % 2) AS user_pseudo_id",
        "string(id div 2 % 300) AS page_url_clean",
        "'page_view' AS event_name",
        "DATE '2024-03-01' + int(id div 600) AS event_date_parsed",
    )
    assert_rows(
        related_pages(views).groupBy("shared_readers", "cosine").count(),
        (2, 1.0, 300 * 299 // 2),
    )
