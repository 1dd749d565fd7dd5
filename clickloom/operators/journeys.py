"""Page-to-page transitions in visitor journeys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.functions.dates import MINUTE
from clickloom.functions.measures import PAGE_VIEW, has_visitor, is_event
from clickloom.operators.running import with_previous
from clickloom.operators.skew import transform_per_visitor
from clickloom.schemas import PAGE, TIMESTAMP, VISITOR

# Inactivity timeout: a longer gap ends the visit.
VISIT_GAP = 30 * MINUTE


def filter_identified_views(facts: DataFrame) -> DataFrame:
    """Filter to page views with a known visitor and page."""
    return facts.filter(is_event(PAGE_VIEW) & has_visitor() & col(PAGE).isNotNull())


def count_page_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions and distinct visitors for each pair of pages viewed consecutively within a visit."""
    transitions = transform_per_visitor(
        filter_identified_views(facts).select(VISITOR, TIMESTAMP, PAGE),
        _count_transitions_per_visitor,
    )
    counts = F.sum("count").alias("transitions"), count("*").alias("visitors")
    return transitions.groupBy("from_page", "to_page").agg(*counts)


def _count_transitions_per_visitor(views: DataFrame, *, heavy: bool) -> DataFrame:
    views = with_previous(views.distinct(), [VISITOR], [TIMESTAMP, PAGE], heavy=heavy)
    previous = col("previous")
    transitions = views.filter(col(TIMESTAMP) - previous[TIMESTAMP] <= VISIT_GAP)
    return transitions.groupBy(
        VISITOR, previous[PAGE].alias("from_page"), col(PAGE).alias("to_page")
    ).count()
