"""Resample a corpus to target weights over a hierarchy such as domain, language and source."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from gridtide.llm.rows import get_unique_column_name, row_key
from gridtide.llm.scratch import scratch_space
from gridtide.llm.texts import text_or_empty
from gridtide.operators.distribution import join_summary
from gridtide.workspace import materialize

# Each leaf's prefix cutoff is refined using the top 10, then 20, then all 64 bits of the sort key.
_SHIFTS = (54, 44, 0)


class Level(NamedTuple):
    """One level of the hierarchy: a column and the weight of each of its values relative to its siblings."""

    column: str
    weights: Mapping[str, float] = {}
    default: float = 1.0

    def weight_of(self, value: Column) -> Column:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights have to be finite and not negative")
        pairs = chain.from_iterable(
            (lit(name), lit(float(weight))) for name, weight in self.weights.items()
        )
        weight_map = create_map(*pairs).cast("map<string, double>")
        return coalesce(try_element_at(weight_map, value), lit(float(self.default)))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for tokens when no tokenizer is available yet."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the data mixture, with one row per sampled document and zero-based ``epoch``.

    The token budget is ``total_tokens`` if given, otherwise ``share`` times the corpus size, and is split by
    :func:`allocate_token_budgets`. Each leaf spends its budget on full epochs, then on the shortest prefix of one
    more epoch that covers the remainder. Each epoch is ordered by a hash of ``seed``, epoch, id and text, so the
    result does not depend on partitioning. ``tokens`` is a document's size and defaults to its word count. Texts
    are not shuffled as long as the leaves can be broadcast, and no task sorts an entire leaf.

    Null is a separate value at each level and gets the default weight. Null or negative sizes count as 0, and
    leaves with no tokens are dropped. Rows in a leaf with the same id and text tie, so either all or none of
    them are sampled. Empty input produces empty output.
    """
    if not levels or max_epochs < 1 or share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch, and a budget that is not negative"
        )
    path = array(*[col(level.column).cast("string") for level in levels])
    n_tokens = greatest(
        (word_count(text_column) if tokens is None else tokens).cast("long"), lit(0)
    )
    key_columns = [
        to_json(path).alias("leaf"),
        xxhash64(row_key(id_column, text_column)).alias("lot"),
    ]
    sort_key = xxhash64(lit(seed).cast("long"), "whole_epochs", "lot")

    with scratch_space(docs.sparkSession) as scratch:
        doc_sizes = scratch.save(
            docs.select(*key_columns, path.alias("path"), n_tokens.alias("tokens"))
        )
        leaves = scratch.save(
            doc_sizes.groupBy("path")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        if total_tokens is None:
            total_tokens = round(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
        budgets = allocate_token_budgets(leaves, levels, total_tokens, max_epochs)
        plan = scratch.save(
            budgets.selectExpr(
                "to_json(path) AS leaf",
                "budget DIV tokens AS whole_epochs",
                "budget % tokens AS rest",
            )
        )
        last_epoch = join_summary(doc_sizes, plan, ["leaf"], salt="lot").select(
            "leaf", sort_key.alias("order"), "tokens"
        )
        plan = materialize(
            plan.join(_find_prefix_cutoffs(last_epoch, plan), "leaf", "left")
        )

    docs_with_plan = join_summary(
        docs.select(struct("*").alias("doc"), *key_columns), plan, ["leaf"], salt="lot"
    )
    n_epochs = col("whole_epochs") + when(sort_key <= col("last"), 1).otherwise(0)
    epoch_column = get_unique_column_name(docs, "epoch_")
    mixed = docs_with_plan.select(
        "doc.*",
        explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1))).alias(epoch_column),
    )
    return mixed.withColumn("epoch", col(epoch_column)).drop(epoch_column)


def allocate_token_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: int
) -> DataFrame:
    """Add a ``budget`` column to ``leaves`` (path, tokens) by allocating ``total_tokens`` top-down.

    A node can supply ``max_epochs`` times the tokens in its subtree. Siblings split their parent's budget by
    weight. Any shortfall is redistributed among them, and spills over to the parent's siblings only once all are
    exhausted. Branches with weight 0 get no budget and do not count towards supply.
    """
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(col("path")[depth]) > 0)
    sibling_window = Window.partitionBy("parent")
    # Water-filling: siblings run out of tokens in this order as the budget per unit of weight rises.
    saturation_window = sibling_window.orderBy(col("supply") / col("weight"), "path")
    exhausted_supply = F.sum("supply").over(saturation_window) - col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy((col("supply") / col("weight")).desc(), desc("path"))
    )

    budgets = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg((F.sum("tokens") * max_epochs).alias("supply"))
        weight = level.weight_of(get("path", depth))
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(float(total_tokens)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
        nodes = nodes.withColumn(
            "rate", (col("budget") - exhausted_supply) / remaining_weight
        )
        fair_share = F.max("rate").over(sibling_window) * col("weight")
        budgets = nodes.select("path", least("supply", fair_share).alias("budget"))
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _find_prefix_cutoffs(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Find each leaf's ``last`` sort key in the shortest prefix of ``docs`` that covers its nonzero ``rest``."""
    running_total = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("last"))
    cutoffs = plan.filter("rest > 0").select("leaf", "rest")
    in_cutoff_bucket = lit(True)
    for shift in _SHIFTS:
        buckets = join_summary(docs, cutoffs, ["leaf"], salt="order").filter(
            in_cutoff_bucket
        )
        buckets = buckets.groupBy(
            "leaf", "rest", shiftright("order", shift).alias("last")
        )
        buckets = buckets.agg(F.sum("tokens").alias("tokens"))
        buckets = buckets.withColumn(
            "rest", col("rest") - running_total + col("tokens")
        )
        cutoffs = buckets.filter("0 < rest AND rest <= tokens").select(
            "leaf", "rest", "last"
        )
        in_cutoff_bucket = shiftright("order", shift) == col("last")
    return cutoffs.drop("rest")
