"""Merkle trees that materialize only every few levels, built with native Spark expressions.

The nodes between two stored levels form aligned subtrees of bounded size. To generate proofs, each
subtree is collected from its stored bottom level, its internal nodes are recomputed, every node
gets its sibling path, and the internal nodes are discarded. Proofs are built top-down: a subtree is
joined with the single proof of its root, so no node's proof is ever sent to more than one task.

A node is a lower-case hex SHA-256 digest. A parent is the digest of its concatenated children.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.operators.scans import range_partition_rows, sum_after, sum_before
from ordermill.scratch import materialize

# Each proof step holds a node's ``left`` and ``right`` siblings, concatenated into one string each.
PROOF = "array<struct<left: string, right: string>>"


def sha256_concat(*cols: Column) -> Column:
    return sha2(concat(*cols), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a ``leaf`` and the siblings in its ``proof``."""
    return aggregate(
        proof, leaf, lambda node, step: sha256_concat(step.left, node, step.right)
    )


def concat_proof_siblings(proof: Column) -> Column:
    """Concatenate all sibling hashes in a proof, from leaf to root and from left to right."""
    return array_join(transform(proof, lambda step: concat(step.left, step.right)), "")


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _concat_nodes(nodes: Column, start: Column, count: Column | int) -> Column:
    return array_join(F.slice(nodes, start + 1, count), "")


@dataclass(frozen=True)
class TreeShape:
    """A tree's branching factor (``arity``) and the interval between stored levels (``stride``)."""

    arity: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1:
            raise ValueError(f"{self} needs an arity of 2 and a stride of 1 at least")

    @property
    def span(self) -> int:
        """The maximum number of stored nodes in a subtree, all of which must fit in one row."""
        return self.arity**self.stride

    @property
    def subtree(self) -> Column:
        """The index of a stored node's subtree, which is the position of that subtree's root."""
        return _div(col("position"), self.span).alias("subtree")


def _group_by_subtree(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per subtree, with its ``stored`` nodes sorted by position."""
    node = struct("position", *level.drop("tree", "width", "position").columns)
    stored_nodes = sort_array(collect_list(node)).alias("stored")
    return level.groupBy("tree", shape.subtree).agg(
        F.max("width").alias("width"), stored_nodes
    )


def _is_root(nodes: Column, shape: TreeShape) -> Column:
    """Check whether a subtree level is the whole tree's root. Any other single node is hashed."""
    return (col("width") <= shape.span) & (size(nodes) == 1)


def _rebuild_subtrees(subtrees: DataFrame, shape: TreeShape) -> DataFrame:
    """Add a column of node hashes for each subtree level, from ``level_0`` up to the root."""

    def compute_parents(nodes: Column) -> Column:
        starts = sequence(lit(0), size(nodes) - 1, lit(shape.arity))
        hashes = transform(
            starts,
            lambda start: sha256_concat(_concat_nodes(nodes, start, shape.arity)),
        )
        return when(_is_root(nodes, shape), nodes).otherwise(hashes)

    subtrees = subtrees.withColumn("level_0", col("stored.node"))
    for height in range(shape.stride):
        subtrees = subtrees.withColumn(
            f"level_{height + 1}", compute_parents(col(f"level_{height}"))
        )
    return subtrees


def _build_subtree_proof(node_index: Column, shape: TreeShape) -> Column:
    """Build the proof from the stored node at ``node_index`` to the root of its rebuilt subtree."""

    def build_step(height: int) -> Column:
        nodes = col(f"level_{height}")
        index = _div(node_index, shape.arity**height).cast("int")
        num_left = index % shape.arity
        siblings = struct(
            _concat_nodes(nodes, index - num_left, num_left).alias("left"),
            _concat_nodes(nodes, index + 1, shape.arity - 1 - num_left).alias("right"),
        )
        return when(~_is_root(nodes, shape), siblings)

    return array_compact(array(*map(build_step, range(shape.stride))))


@dataclass(frozen=True)
class Forest:
    """Merkle trees of any number and size, represented by their stored ``levels``, leaves first.

    Each level has ``tree``, ``position``, ``node``, and the ``width`` of that tree at that level.
    The root of a shorter tree is repeated on the levels above it.
    """

    levels: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def grow(cls, leaves: DataFrame, shape: TreeShape) -> "Forest":
        """Build trees from ``leaves`` with a non-null ``tree``, ordered by ``key`` and ``node``.

        Any other columns of ``leaves`` are preserved on the leaf level.
        """
        leaves_with_id = materialize(
            leaves.withColumn("_row", monotonically_increasing_id())
        )
        indexed = range_partition_rows(
            leaves_with_id, ["tree"], ["key", "node", "_row"]
        ).scan(position=sum_before(lit(1)), _later=sum_after(lit(1)))
        leaf_level = indexed.rows.withColumn("width", expr("position + 1 + _later"))
        levels = [materialize(leaf_level.drop("_row", "_later"))]
        max_width = levels[0].agg(F.max("width")).first()[0] or 0
        while len(levels) == 1 or shape.span ** (len(levels) - 1) < max_width:
            nodes = levels[-1].select("tree", "width", "position", "node")
            next_level = _rebuild_subtrees(
                _group_by_subtree(nodes, shape), shape
            ).select(
                "tree",
                (_div(col("width") - 1, shape.span) + 1).alias("width"),
                col("subtree").alias("position"),
                col(f"level_{shape.stride}")[0].alias("node"),
            )
            levels.append(materialize(next_level))
        return cls(levels, shape)

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "node")

    def proofs(
        self, root_proofs: DataFrame, leaf_filter: Column | None = None
    ) -> DataFrame:
        """Return each leaf with its ``proof``, optionally filtered by ``leaf_filter``.

        Args:
            root_proofs: For each ``tree``, the ``proof`` that continues from its root. Any other
                columns are propagated to the leaves.
        """
        leaves, *internal_levels, _ = self.levels
        if leaf_filter is not None:
            subtree_keys = (
                leaves.filter(leaf_filter).select("tree", self.shape.subtree).distinct()
            )
            leaves = leaves.select("*", self.shape.subtree)
            leaves = leaves.join(
                materialize(subtree_keys), subtree_keys.columns, "left_semi"
            ).drop("subtree")

        def attach_proof(node: Column, index: Column) -> Column:
            return node.withField(
                "proof", concat(_build_subtree_proof(index, self.shape), col("proof"))
            )

        passthrough_cols = root_proofs.drop("proof").columns
        proofs = root_proofs.withColumn("position", lit(0).cast("long"))
        for level in (*reversed(internal_levels), leaves):
            parent_proofs = proofs.select(
                *root_proofs.columns, col("position").alias("subtree")
            )
            subtrees = _group_by_subtree(level, self.shape).join(
                parent_proofs.hint("merge"), ["tree", "subtree"]
            )
            exploded_nodes = inline_outer(transform("stored", attach_proof))
            proofs = _rebuild_subtrees(subtrees, self.shape).select(
                *passthrough_cols, exploded_nodes
            )
        return proofs if leaf_filter is None else proofs.filter(leaf_filter)
