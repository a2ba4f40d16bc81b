"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.operators.joins import join_aggregates
from tapewick.session import checkpointed


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``least``.

    The minimum node itself has no output row. Each iteration shortens all paths by a factor, so
    the number of iterations is logarithmic in the length of the longest path.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("node", "least")
    edges = edges.filter("node <> least")
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("least").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).toDF("least", "lowest")
    return join_aggregates(edges, min_neighbours, "least", "left").select(
        "node", F.coalesce("lowest", "least").alias("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    new_edges = join_aggregates(edges, _get_min_neighbours(edges), "node").select(
        F.explode(F.array("node", "least")), "lowest"
    )
    return new_edges.toDF("node", "least").filter("node <> least").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("least", "node")).alias("is_greater", "end")
    )
    node_flags = endpoints.groupBy("end").agg(
        F.expr("max(is_greater) = 1 AND count(*) > 1 AS in_chain")
    )
    return node_flags.filter("in_chain").isEmpty()
