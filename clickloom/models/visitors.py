"""Visitor scoring and segmentation based on reading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    flatten,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from clickloom.functions.keys import NOT_PRO, PRO
from clickloom.functions.measures import PAGE_VIEW, has_visitor, is_event
from clickloom.models.learning import as_vector, trait, with_probability
from clickloom.operators.fact import get_date_bounds
from clickloom.schemas import FACT_DAY, PAGE, TIMESTAMP, VISITOR
from clickloom.session import run_concurrently
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import materialize

RETURN_WITHIN_DAYS = 14
RECENT_SPANS = (7, 14, 28)
SEGMENTS = 6
# K-means converges to a local optimum, so keep the best of several initialisations.
SEGMENT_STARTS = 6

# Account, company, plan and subscriber flag are deliberately excluded: they are only logged for signed-in users.
BEHAVIOUR_COLUMNS = ("event_name", "hostname", "traffic_source_source", "platform")
# Each feature is weighted by the square root of its share of the visitor's events, rounded up to one of this many levels.
BEHAVIOUR_STEPS = 16


def pro_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor's subscriber propensity, including visitors whose flag was never logged."""
    return subscriber_scores(read_input(spark, data_dir, "event_facts"))


def reader_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which visitors return within two weeks, to identify readers at risk of churn."""
    return return_scores(read_input(spark, data_dir, "event_facts"))


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into six segments by page views, active days and distinct pages."""
    return segment_readers(read_input(spark, data_dir, "event_facts"))


def is_held_out() -> Column:
    """Return whether a visitor is in the holdout set, which is excluded from training and used for evaluation."""
    return substring(VISITOR, -1, 1).isin("0", "1", "2")


def subscriber_scores(facts: DataFrame) -> DataFrame:
    """Return each visitor's score and `label`: true if ever flagged as a subscriber, null if no flag was logged."""
    flag = col("is_pro_user_flag")
    _, last_day = get_date_bounds(facts)
    return _score_visitors(
        facts, last_day, "label", when(flag.isin(PRO, NOT_PRO), flag == PRO)
    )


def return_scores(facts: DataFrame, within_days: int = RETURN_WITHIN_DAYS) -> DataFrame:
    """Score visitors as of `within_days` before the last fact date, and label whether they `returned` afterwards."""
    _, last_day = get_date_bounds(facts)
    cutoff = date_sub(last_day, within_days)
    return _score_visitors(facts, cutoff, "returned", col(FACT_DAY) > cutoff)


def _score_visitors(
    facts: DataFrame, cutoff: Column, label_col: str, label_expr: Column
) -> DataFrame:
    """Train and score on activity up to the cutoff. A visitor is positive if any of their rows matches `label_expr`."""
    facts = facts.filter(has_visitor())
    daily_activity = facts.groupBy(
        VISITOR, datediff(cutoff, FACT_DAY).alias("age")
    ).agg(F.max(label_expr).alias(label_col), count("*").alias("events"))
    age = when(col("age") >= 0, col("age"))
    activity_features = {
        "active_days": count(age),
        "days_away": F.min(age),
        "days_known": F.max(age),
        **{f"days_in_last_{span}": count_if(age < span) for span in RECENT_SPANS},
    }
    visitors = daily_activity.groupBy(VISITOR).agg(
        F.max(label_col).alias(label_col),
        *(aggregate.alias(name) for name, aggregate in activity_features.items()),
        F.sum(when(age.isNotNull(), col("events"))).alias("events"),
    )
    behaviour = _behaviour_features(facts.filter(col(FACT_DAY) <= cutoff))

    def repeat_by_weight(feature: Column) -> Column:
        return array_repeat(
            feature["slot"],
            ceil(BEHAVIOUR_STEPS * sqrt(feature["count"] / col("events"))).cast("int"),
        )

    derived_cols = {
        "held_out": is_held_out(),
        "traits": flatten(transform("habits", repeat_by_weight)),
    }
    visitors = materialize(
        visitors.join(behaviour, VISITOR).withColumns(derived_cols).drop("habits"),
        "visitors",
    )
    numeric_features = [log1p(name) for name in ("events", *activity_features)]
    return with_probability(visitors, numeric_features, label_col).select(
        VISITOR, label_col, "held_out", "score"
    )


def _behaviour_features(facts: DataFrame) -> DataFrame:
    """Count each visitor's events per BEHAVIOUR_COLUMNS value. Feature hashing bounds the list size for crawlers."""
    buckets = array(
        *(pmod(F.hash(trait(name)), lit(2**16)) for name in BEHAVIOUR_COLUMNS)
    )
    counts = (
        facts.select(VISITOR, explode(buckets).alias("slot"))
        .groupBy(VISITOR, "slot")
        .count()
    )
    return counts.groupBy(VISITOR).agg(
        collect_list(struct("slot", "count")).alias("habits")
    )


def segment_readers(facts: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster visitors with k-means on log-scaled views, pages and active days. Segment 0 has the fewest views."""
    is_view = is_event(PAGE_VIEW)
    measures = {
        "pageviews": count_distinct(when(is_view, col(TIMESTAMP))),
        "pages": count_distinct(when(is_view, col(PAGE))),
        "active_days": count_distinct(FACT_DAY),
    }
    readers = (
        facts.filter(has_visitor())
        .groupBy(VISITOR)
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    readers = materialize(readers, "readers")
    features = as_vector([log1p(name) for name in measures])

    # Most visitors share a feature vector with many others, so cluster the distinct vectors, weighted by count.
    points = materialize(
        readers.groupBy(*measures).count().orderBy(*measures), "points"
    ).select(features, "count")
    if points.isEmpty():
        return readers.withColumn("segment", lit(0))
    estimators = [
        KMeans(k=num_segments, weightCol="count", maxIter=100, seed=seed)
        for seed in range(SEGMENT_STARTS)
    ]
    models = run_concurrently(
        facts.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    model = min(models, key=lambda fitted: fitted.summary.trainingCost)

    centers = [center.tolist() for center in model.clusterCenters()]
    segment = lit([sorted(centers).index(center) for center in centers])[
        col("prediction")
    ]
    return model.transform(readers.select("*", features)).select(
        *readers.columns, segment.alias("segment")
    )
