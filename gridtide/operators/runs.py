"""Find runs of consecutive rows with the same label (gaps and islands) per block, then merge them across blocks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when


class Total(NamedTuple):
    """A two-phase aggregate: ``of_rows`` aggregates one segment of a run, and ``of_pieces`` merges the partial results."""

    of_rows: Column
    of_pieces: Callable[[str], Column] = F.sum


def summarise_runs(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str],
    label: str,
    block: Column,
    totals: Mapping[str, Total],
    max_step: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and non-null ``label``.

    ``order`` must be unique within a key and start with a timestamp. With ``max_step``, a run also ends at
    any larger time gap. The result has the keys, the label, the ``totals`` and three structs of the
    ``order`` columns: ``first``, ``last`` and ``following``, which is the row after the run or null.

    ``block`` is a coarser bucketing of ``order``, such as the day. Rows are sorted only within their block, and
    at most two segments per block, those at its boundaries, are shuffled to the task that merges a key's runs.
    """
    sort_key = struct(*order)
    current_label = col(label)

    def flag_run_start(
        previous_label: Column, previous: Column, current: Column
    ) -> Column:
        is_same_run = previous_label == current_label
        if max_step is not None:
            is_same_run &= current[order[0]] - previous[order[0]] <= lit(max_step)
        return when(is_same_run, 0).otherwise(1)

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    segments = (
        df.withColumns({"_block": block, "_here": sort_key})
        .withColumns(
            {
                "_starts": flag_run_start(
                    lag(label).over(block_window),
                    lag("_here").over(block_window),
                    sort_key,
                ),
                "_next": lead("_here").over(block_window),
            }
        )
        .withColumn("_piece", F.sum("_starts").over(block_window))
        .groupBy(*keys, "_block", "_piece", label)
        .agg(
            F.min("_here").alias("first"),
            F.max("_here").alias("last"),
            max_by("_next", "_here").alias("following"),
            *(aggregate.of_rows.alias(name) for name, aggregate in totals.items()),
        )
    )

    # Interior segments are complete runs and stay partitioned by block. Boundary segments share a null merge key.
    is_first_segment = col("_piece") == 1
    merge_key = when(~is_first_segment & col("following").isNotNull(), col("_block"))
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    previous_block_label = when(is_first_segment, lag(label).over(merge_window))
    return (
        segments.withColumn("_lane", merge_key)
        .withColumns(
            {
                "_starts": flag_run_start(
                    previous_block_label, lag("last").over(merge_window), col("first")
                ),
                "following": coalesce("following", lead("first").over(merge_window)),
            }
        )
        .withColumn("_run", F.sum("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_run", label)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("following", "last").alias("following"),
            *(
                aggregate.of_pieces(name).alias(name)
                for name, aggregate in totals.items()
            ),
        )
        .drop("_lane", "_run")
    )
