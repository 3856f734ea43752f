"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in the size of the largest component, and the edge list
never grows.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from ordermill.operators.skew import with_group_aggregates
from ordermill.scratch import materialize, staged


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("high").alias("node"), col("low").alias("neighbour"))
    reverse = struct(col("low").alias("node"), col("high").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["neighbour"], {"least": F.min("neighbour")}
    )
    return edges_with_min.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], ["low"], {"least": F.min("low")}
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        count("*").alias("degree"),
        bool_or(col("neighbour") < col("node")).alias("leaf"),
    )
    return degrees.filter(col("leaf") & (col("degree") > 1)).isEmpty()


def connected_components(raw_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by its minimum node."""
    edges = materialize(
        raw_edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    with ExitStack() as stack:
        while not _is_star_forest(edges):
            edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        members = edges.select(
            explode(array("high", "low")).alias("node"), col("low").alias("component")
        )
        return materialize(members.distinct())
