"""An exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Matching sets differ in at most H tokens. Tokens are partitioned into segments, and each set allocates H + 1
probe units across its segments: one unit finds sets that are identical in that segment, and two also find sets
that differ in it by one token. Every match is then found through at least one segment. The steps are:

1. Deduplicate identical sets, and filter out sets that share too few segments with any other.
2. Build an inverted index of segments and their one-deletion neighbourhoods, and count each posting list.
3. Allocate each set's probe units to the shortest posting lists, which avoids boilerplate. Sets in the core
   of the same dense cluster of near duplicates skip each other; see :mod:`gridtide.llm.crowds`.
4. Partition the index into blocks of similar sets. Each set probes the blocks that its posting lists
   reference, and its candidates are verified there against the actual shingles.
5. Emit link counts and a spanning forest from each block, never individual pairs, and merge the forests.

A segment's posting list is keyed by its signature, and a deletion's by the signature's bitwise complement.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from gridtide.llm.components import find_connected_components
from gridtide.llm.crowds import (
    build_core_edges,
    find_dense_clusters,
    count_group_partitions,
)
from gridtide.llm.rows import (
    select_rows_by_key,
    row_key,
    smallest_key,
    prepare_for_skew_join,
    with_struct_fields,
)
from gridtide.llm.scratch import ScratchSpace, scratch_space, get_shuffle_partitions
from gridtide.llm.segments import SizeBands
from gridtide.llm.set_blocks import SimilarityConfig
from gridtide.llm.shared_keys import find_shared_keys
from gridtide.llm.texts import map_slices, apply_sliced_udf, text_bytes
from gridtide.operators.distribution import join_summary
from gridtide.workspace import materialize

# Fixed overhead added to each set's text size, which bounds the number of tiny sets in a block.
_BYTES_PER_SET = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased;
    a shorter document is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest id in the connected component, and ``n_links`` counts
    a document's direct links, including those to exact duplicates. There are no false negatives. Each task
    verifies blocks of about ``block_bytes`` of text.

    Texts that are null or have no words are never linked. Identical rows are duplicates of each other. A null id
    is used as ``component_id`` only if the component has no other id. Empty input produces empty output.
    """
    similarity = SimilarityConfig(shingle_words, SizeBands(percent))
    components = _assign_components(
        docs, similarity, (100 + percent) / 2, block_bytes, id_column, text_column
    )
    return components.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return exactly one unmodified row, with the smallest id, per component of :func:`find_near_duplicates`.

    Link counts are not needed here, so two sets that both link to the hub of a dense cluster are never compared.
    """
    components = _assign_components(
        docs,
        SimilarityConfig(shingle_words, SizeBands(percent)),
        percent,
        block_bytes,
        id_column,
        text_column,
    )
    return select_rows_by_key(
        docs, row_key(id_column, text_column), components.filter("key = leader")
    )


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    core_percent: float,
    block_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and its component's smallest key (``leader``).

    Sets at least ``core_percent`` similar to the same hub are treated as linked. Components are exact if
    ``core_percent`` is at least the similarity threshold, and ``n_links`` if it is at least halfway from there to 100.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        text_bytes(text_column).alias("text"),
    )
    summary_schema = "digest binary, n_shingles long, least long, needs array<struct<slot: long, equal: long>>"
    with scratch_space(docs.sparkSession) as scratch:
        rows = with_struct_fields(
            texts, apply_sliced_udf(similarity.summarise, summary_schema, col("text"))
        )
        rows = scratch.save(
            rows.withColumn(
                "weight", length("text").cast("long") + _BYTES_PER_SET
            ).drop("text")
        )
        summary_aggs = [
            F.max(name).alias(name)
            for name in ("n_shingles", "least", "needs", "weight")
        ]
        sets = rows.groupBy("digest").agg(
            smallest_key("key").alias("key"), count("*").alias("copies"), *summary_aggs
        )
        sets = scratch.save(
            sets.filter("n_shingles > 0").withColumn(
                "node", monotonically_increasing_id()
            )
        )

        indexed = _in_blocks(
            scratch.save(_filter_candidate_sets(texts, rows, sets, similarity)),
            texts,
            block_bytes,
            scratch,
        )
        entries = _prune_index_entries(indexed, similarity, scratch)
        clusters = find_dense_clusters(
            indexed, entries, similarity, core_percent, block_bytes, scratch
        )
        indexed, entries = _isolate_dense_clusters(indexed, entries, clusters)
        probes = scratch.save(_find_probe_blocks(_select_probe_lists(entries), entries))
        verified_edges = scratch.save(
            _verify_blocks(indexed, probes, similarity, block_bytes).union(
                build_core_edges(clusters)
            )
        )

        roots = find_connected_components(verified_edges.filter("root < node"), scratch)
        link_counts = verified_edges.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        sets = sets.join(roots, "node", "left").join(link_counts, "node", "left")
        n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
        sets = scratch.save(
            sets.select(
                "digest", "key", coalesce("root", "node").alias("root"), n_links
            )
        )
        representatives = sets.groupBy("root").agg(smallest_key("key").alias("leader"))
        components = rows.join(
            sets.drop("key").join(prepare_for_skew_join(representatives), "root"),
            "digest",
            "left",
        )
        representative = coalesce("leader", "key").alias("leader")
        return materialize(
            components.select(
                "key",
                "n_shingles",
                representative,
                zeroifnull("n_links").alias("n_links"),
            )
        )


def _filter_candidate_sets(
    texts: DataFrame, rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that share enough segments with other documents to match in at least one size band."""
    n_shingles, n_rows = rows.agg(zeroifnull(F.sum("n_shingles")), count("*")).first()
    percent = similarity.bands.percent
    n_segments = 2 * n_shingles * (100 - percent) // percent + 4 * n_rows
    shared_segments = find_shared_keys(
        texts.withColumn("owner", xxhash64("key")), similarity.segments, n_segments
    )
    min_overlaps = sets.select("*", xxhash64("key").alias("owner"), inline("needs"))
    candidates = min_overlaps.join(
        shared_segments.groupBy("owner", "slot").count(), ["owner", "slot"]
    ).filter("count >= equal")
    return candidates.select(
        "node", "key", "copies", "n_shingles", "least", "weight"
    ).distinct()


def _in_blocks(
    sets: DataFrame, texts: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each set a ``block`` and join its text. Sets with the same minimum token are co-located in few blocks."""
    n_buckets = 2 * sets.agg(zeroifnull(F.sum("weight"))).first()[0] // block_bytes + 1
    sets = sets.withColumn("cell", pmod("least", lit(n_buckets)))
    sets = sets.join(
        prepare_for_skew_join(count_group_partitions(sets, "cell", block_bytes)), "cell"
    )
    block = col("cell") + n_buckets * pmod(xxhash64("node"), "parts")
    assignments = sets.select(
        to_json("key").alias("row"),
        "node",
        "copies",
        "n_shingles",
        "weight",
        block.alias("block"),
    )
    sets_with_text = join_summary(
        texts.select(to_json("key").alias("row"), "text"),
        assignments,
        ["row"],
        salt=None,
    )
    return scratch.save(sets_with_text.drop("row").distinct())


def _prune_index_entries(
    indexed: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the index entries that can match another, each with the lengths of its signature's two posting lists."""

    def build_entries(deleted: bool) -> DataFrame:
        schema = "node long, block long, segment long, spare long, signature long"
        compute_signatures = partial(similarity.entries, deleted=deleted)
        return map_slices(
            indexed.select("node", "block", "text"), compute_signatures, schema
        ).withColumn("deleted", lit(deleted))

    segment_entries = scratch.save(build_entries(deleted=False))
    # A deletion variant is only ever matched against a full segment.
    signatures = prepare_for_skew_join(segment_entries.select("signature").distinct())
    all_entries = segment_entries.unionByName(
        scratch.save(
            build_entries(deleted=True).join(signatures, "signature", "left_semi")
        )
    )
    count_aggs = count_if(~col("deleted")).alias("n_whole"), count_if("deleted").alias(
        "n_deleted"
    )
    list_lengths = (
        all_entries.groupBy("signature")
        .agg(*count_aggs)
        .filter("n_whole + n_deleted > 1")
    )
    return scratch.save(
        all_entries.join(prepare_for_skew_join(list_lengths), "signature")
    )


def _isolate_dense_clusters(
    indexed: DataFrame, entries: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move dense clusters to dedicated blocks. Each core is indexed as one ``member`` covering ``span`` blocks."""
    cluster_block = col("first_block") + pmod(xxhash64("node"), "parts")
    assignments = clusters.select(
        "node",
        "hub",
        "in_core",
        "first_block",
        "parts",
        cluster_block.alias("own_block"),
    )
    block = coalesce("own_block", "block")
    in_core = col("in_core")
    index_columns = {
        "member": when(in_core, bitwise_not("hub")).otherwise(col("node")),
        "block": when(in_core, col("first_block")).otherwise(block),
        "span": when(in_core, col("parts")).otherwise(1),
    }
    indexed = join_summary(
        indexed, assignments.select("node", "own_block"), ["node"], "left", salt=None
    )
    updated_entries = join_summary(
        entries, assignments, ["node"], "left", salt=None
    ).withColumns(index_columns)
    return indexed.withColumn("block", block).drop("own_block"), updated_entries.select(
        *entries.columns, "member", "span"
    )


def _select_probe_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists (node, member, list) each set probes, skipping its ``spare`` costliest units."""
    deleted = col("deleted")
    probe_entries = (
        entries.filter("spare IS NOT NULL").drop("block", "span").repartition("node")
    )
    segment_costs = probe_entries.groupBy("node", "segment", "spare").agg(
        F.sum(when(~deleted, col("n_whole") - 1)).alias("equal"),
        F.sum(when(deleted, col("n_whole")).otherwise(col("n_deleted"))).alias(
            "one_off"
        ),
    )
    # A segment's second unit requires its first, so it must never cost less than the first.
    unit_costs = segment_costs.selectExpr(
        "*", "stack(2, 1, equal, 2, greatest(equal, one_off)) AS (unit, cost)"
    )
    cost_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cost"), desc("unit"), "segment")
    )
    selected_units = (
        unit_costs.filter("cost > 0")
        .withColumn("turn", cost_rank)
        .filter("turn > spare")
        .select("node", "segment", "unit")
    )

    lookups = probe_entries.join(selected_units, ["node", "segment"]).filter(
        "IF(unit = 1, NOT deleted, n_deleted > 0)"
    )
    return lookups.selectExpr(
        "node", "member", "IF(unit = 2 AND NOT deleted, ~signature, signature) AS list"
    )


def _find_probe_blocks(lookups: DataFrame, entries: DataFrame) -> DataFrame:
    """For each set, return the blocks containing another member of its posting lists, along with those ``lists``."""
    posting_lists = entries.groupBy(
        expr("IF(deleted, ~signature, signature)").alias("list"), "block", "span"
    )
    posting_lists = posting_lists.agg(
        when(F.min("member") == F.max("member"), F.min("member")).alias("only")
    )
    matches = lookups.join(posting_lists, "list").filter("NOT member <=> only")
    probes = matches.groupBy("node", "block", "span").agg(
        collect_list("list").alias("lists")
    )
    return probes.selectExpr(
        "node", "explode(sequence(block, block + span - 1)) AS block", "lists"
    )


def _verify_blocks(
    indexed: DataFrame,
    visits: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return verified rows (node, root, n_links) per block. Hot blocks are replicated to each partition of probes."""
    partition_counts = count_group_partitions(
        visits.join(indexed.select("node", "weight"), "node"), "block", 2 * block_bytes
    )
    probe_sets = visits.join(indexed.drop("block"), "node")
    combined = join_summary(
        indexed.unionByName(probe_sets, allowMissingColumns=True),
        partition_counts,
        ["block"],
        salt="node",
    )
    probe_partition = array(pmod(xxhash64("node", "block"), "parts"))
    partition = explode(
        when(isnull("lists"), sequence(lit(0), col("parts") - 1)).otherwise(
            probe_partition
        )
    )
    combined = combined.select(
        "block", partition.alias("part"), "node", "copies", "text", "lists"
    )
    grouped = combined.repartition(
        get_shuffle_partitions(combined), "block", "part"
    ).groupBy("block", "part")
    return grouped.applyInArrow(
        lambda block: similarity.verify(block), "node long, root long, n_links long"
    )
