"""Identity resolution: group visitors that are connected by shared accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    when,
)

from clickloom.config import DEFAULT_ACCOUNT_KEYS, AccountKeys
from clickloom.functions.measures import has_visitor
from clickloom.operators.graphs import connected_components
from clickloom.operators.params import Param, has_any_param
from clickloom.operators.skew import (
    Lookup,
    transform_per_visitor,
    with_group_aggregates,
)
from clickloom.schemas import VISITOR
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize


def identity_graph(
    spark: SparkSession, data_dir: str, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Group visitors transitively by shared accounts, unlike the fact table's single-hop backfill."""
    return resolve_identities(read_input(spark, data_dir, "raw_events"), keys)


def resolve_identities(
    raw_events: DataFrame, keys: AccountKeys = DEFAULT_ACCOUNT_KEYS
) -> DataFrame:
    """Return each visitor with its group's id (the minimum visitor id), visitor count and account count.

    Each visitor is represented by its minimum account id, the anchor. Only visitors with multiple accounts
    then produce edges, so connected components runs on a small fraction of the full graph.
    """
    links = materialize(
        transform_per_visitor(
            materialize(_visitor_account_pairs(raw_events, keys), "links"), _with_anchor
        ),
        "anchored",
    )
    signed_in = links.filter(col("account").isNotNull())
    components = connected_components(
        signed_in.select("anchor", "account").toDF("a", "b")
    )
    members = Lookup(components, ["node"]).join(signed_in, "left", on=["anchor"])
    members = members.withColumn("component", coalesce("component", "anchor"))

    is_anchor = col("account") == col("anchor")
    groups = members.groupBy("component").agg(
        F.min(VISITOR).alias("group_id"),
        count_if(is_anchor).alias("group_visitors"),
        count_distinct("account").alias("group_accounts"),
    )
    resolved = (
        Lookup(groups, ["component"])
        .join(members.filter(is_anchor))
        .select(VISITOR, *groups.columns[1:])
    )
    return resolved.union(
        links.filter(col("anchor").isNull()).select(VISITOR, VISITOR, lit(1), lit(0))
    )


def _visitor_account_pairs(raw_events: DataFrame, keys: AccountKeys) -> DataFrame:
    """Return distinct (visitor, account) pairs. Events without an account id produce a null account."""
    param = Param(keys.user_id, "account")
    user_ids = array("user_id")
    account_ids = when(
        has_any_param(raw_events, [param]), concat(user_ids, param.texts())
    ).otherwise(user_ids)
    pairs = raw_events.filter(has_visitor()).select(
        VISITOR, explode(account_ids).alias("account")
    )
    return pairs.withColumn("account", nullif("account", lit(""))).distinct()


def _with_anchor(links: DataFrame, *, heavy: bool) -> DataFrame:
    return with_group_aggregates(
        links, [VISITOR], {"anchor": F.min("account")}, heavy=heavy
    )
