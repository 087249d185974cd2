"""Column expressions over feed and field names."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, when

from gridtide.feeds import FIELD_METRICS

FieldMetrics = Mapping[str, Mapping[str, str]]


def build_metric_conditions(
    field_metrics: FieldMetrics = FIELD_METRICS,
) -> dict[str, Column]:
    """Map each metric to a predicate that selects its readings. Both the feed and the field must match."""
    return {
        metric: (col("feed") == feed) & (col("field") == field)
        for feed, fields in field_metrics.items()
        for field, metric in fields.items()
    }


def metric_name(field_metrics: FieldMetrics = FIELD_METRICS) -> Column:
    """Return a reading's metric name, or null for an unknown field."""
    return coalesce(
        *(
            when(condition, metric)
            for metric, condition in build_metric_conditions(field_metrics).items()
        )
    )


def is_valid_reading() -> Column:
    """Check that a reading has a non-null time, field and value."""
    return col("time").isNotNull() & col("field").isNotNull() & col("value").isNotNull()


def list_matching_feeds(
    feeds: Iterable[str], condition: Callable[[str], Column]
) -> Column:
    """Return the feeds that satisfy ``condition`` as a sorted, comma-separated string, empty if none match."""
    return concat_ws(",", *(when(condition(feed), feed) for feed in sorted(feeds)))
