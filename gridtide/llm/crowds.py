"""Resolve dense clusters of near duplicates with one comparison per member instead of one per pair.

Each long posting list votes for its most representative set, and a set's *hub* is the one with the most votes
from its lists. The sets verified as close to their hub form its *core*. Jaccard distance satisfies the triangle
inequality, so all sets within half the distance threshold of a hub match each other. Hub selection is a heuristic
that only affects performance: every pair that is not within a single core is still searched and verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    max_by,
    shiftright,
    struct,
    xxhash64,
)

from gridtide.llm.rows import prepare_for_skew_join
from gridtide.llm.scratch import ScratchSpace, get_shuffle_partitions
from gridtide.llm.set_blocks import SimilarityConfig
from gridtide.operators.distribution import join_summary

# Shorter posting lists are cheaper to verify pairwise.
_LONG_POSTING_LIST_SIZE = 64
# Only compare a set with a hub that gets at least about one vote per this many of the set's segments.
_SEGMENTS_PER_VOTE = 3


def count_group_partitions(
    df: DataFrame, group_column: str, block_bytes: int
) -> DataFrame:
    """Return the number of partitions (``parts``) each group needs, based on its total weight."""
    return df.groupBy(group_column).agg(
        least(ceil(F.sum("weight") / block_bytes), count("*")).alias("parts")
    )


def find_dense_clusters(
    indexed: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    core_percent: float,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the sets that have a ``hub``, flagged ``in_core`` if at least ``core_percent`` similar to it.

    A cluster's core and its remaining members each get ``parts`` dedicated blocks, starting at ``first_block``.
    """
    members = scratch.save(_select_hubs(indexed, entries, similarity.bands.percent))
    members = scratch.save(
        _compare_with_hubs(indexed, members, similarity, core_percent, block_bytes)
    )
    members = members.withColumn(
        "first_block", shiftright(xxhash64("hub", "in_core"), 1)
    )
    return scratch.save(
        members.join(
            prepare_for_skew_join(
                count_group_partitions(members, "first_block", block_bytes)
            ),
            "first_block",
        )
    )


def build_core_edges(clusters: DataFrame) -> DataFrame:
    """Return rows (node, root, n_links) that link each core set to its hub and count the core's other documents."""
    core_members = clusters.filter("in_core")
    core_sizes = core_members.groupBy("hub").agg(F.sum("copies").alias("size"))
    link_counts = core_members.join(
        prepare_for_skew_join(core_sizes), "hub"
    ).selectExpr("node", "node AS root", "size - copies AS n_links")
    return link_counts.union(
        core_members.selectExpr("greatest(node, hub)", "least(node, hub)", "0")
    )


def _select_hubs(indexed: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Return rows (node, hub, weight). Each posting list votes for its set with the largest total list length."""
    postings = entries.filter(
        ~col("deleted") & (col("n_whole") >= _LONG_POSTING_LIST_SIZE)
    ).select("node", "signature", "n_whole")
    scored_postings = postings.join(
        postings.groupBy("node").agg(F.sum("n_whole").alias("company")), "node"
    )
    list_hubs = scored_postings.groupBy("signature").agg(
        max_by("node", struct("company", "node")).alias("hub")
    )
    votes = (
        postings.join(prepare_for_skew_join(list_hubs), "signature")
        .groupBy("node", "hub")
        .agg(count("*").alias("votes"))
    )
    votes = votes.join(indexed.select("node", "n_shingles", "weight"), "node")
    candidates = votes.filter(
        _SEGMENTS_PER_VOTE * percent * col("votes")
        >= (100 - percent) * col("n_shingles")
    )
    return candidates.groupBy("node", "weight").agg(
        max_by("hub", struct("votes", "hub")).alias("hub")
    )


def _compare_with_hubs(
    indexed: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    core_percent: float,
    block_bytes: int,
) -> DataFrame:
    """Compare members with their hub, replicating its text to each ``block_bytes`` partition of the cluster."""
    partition_counts = count_group_partitions(members, "hub", block_bytes)
    members = join_summary(members, partition_counts, ["hub"], salt="node")
    members = members.selectExpr(
        "node", "hub", "pmod(xxhash64(node), parts) AS part", "false AS is_hub"
    )
    hubs = partition_counts.selectExpr(
        "hub AS node",
        "hub",
        "explode(sequence(0, parts - 1)) AS part",
        "true AS is_hub",
    )
    combined = members.union(hubs).join(
        indexed.select("node", "copies", "weight", "text"), "node"
    )
    grouped = combined.repartition(
        get_shuffle_partitions(combined), "hub", "part"
    ).groupBy("hub", "part")
    output_schema = "node long, hub long, copies long, weight long, in_core boolean"
    return grouped.applyInArrow(
        lambda partition: similarity.near_hub(partition, core_percent), output_schema
    )
