"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from gridtide.llm.rows import prepare_for_skew_join
from gridtide.llm.scratch import ScratchSpace


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the minimum node of its component, given edges (node, root) with root < node.

    The minimum node itself has no output row. The number of iterations is logarithmic in the component size,
    and no task collects a node's adjacency list.
    """
    edges = scratch.save(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        edges = edges.join(prepare_for_skew_join(min_roots), "root", "left")
        edges = edges.select("node", coalesce("least", "root").alias("root"))

        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        root_edges = (
            edges.join(prepare_for_skew_join(min_roots), "node")
            .filter("root != least")
            .select("root", "least")
        )
        edges = scratch.save(
            min_roots.union(root_edges).toDF("node", "root").distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
