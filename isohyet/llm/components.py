"""Connected components via the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.joins import lookup_join
from isohyet.workspace import ScratchSpace


def find_connected_components(scratch: ScratchSpace, links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``links`` has the columns ``left_id`` and ``right_id``. The iteration count is logarithmic in
    component size, and no iteration increases the edge count or collects a node's neighbours.
    """
    edges = scratch.hold(
        links.filter("left_id != right_id")
        .selectExpr(
            "greatest(left_id, right_id) AS high", "least(left_id, right_id) AS low"
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.replace(edges, _small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined_df = lookup_join(
        edges.withColumnRenamed("low", "node"), min_neighbours, "node"
    )
    return joined_df.select("high", F.coalesce("least", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup_join(edges, min_neighbours, "high", "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter("is_high = 1 AND n > 1").isEmpty()
