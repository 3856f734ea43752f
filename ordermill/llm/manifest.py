"""A dataset manifest with a single Merkle root over all rows and an inclusion proof for each row.

Rows are the leaves of one Merkle tree per group, such as a language, and the groups' *subroots*
are the leaves of the top-level tree. Given the root, a document can be verified from its proof
alone, and a change in one language does not affect the subroots of the others.

    manifest = build_manifest(docs)
    manifest.write("manifests/v1")
    proof = read_manifest(spark, "manifests/v1").proofs(F.col("key") == 17)
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, struct

from ordermill.llm.merkle import (
    PROOF,
    Forest,
    TreeShape,
    sha256_concat,
    compute_root_from_proof,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(field: str | Column) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha256_concat(*map(encode_field, fields))


@dataclass(frozen=True)
class Manifest:
    """The materialized levels of the per-group Merkle trees and the top-level tree."""

    groups: Forest
    top: Forest

    def root(self) -> str | None:
        """Return the dataset's Merkle root, or None if it has no rows."""
        root_row = self.top.roots.first()
        return root_row and root_row.node

    def subroots(self) -> DataFrame:
        return self.groups.roots.select("tree.group", col("node").alias("subroot"))

    def proofs(self, key_filter: Column | None = None) -> DataFrame:
        """Return ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``note`` for each row.

        Args:
            key_filter: Optional predicate on ``key``. At the lowest level, only subtrees that
                contain a matching row are recomputed.
        """
        root_proof = self.top.roots.selectExpr(
            "tree", "node AS root", f"array()::{PROOF} AS proof"
        )
        subroot_proofs = self.top.proofs(root_proof)
        subroot_proofs = subroot_proofs.selectExpr(
            "key AS tree", "node AS subroot", "root", "proof"
        )
        leaf_proofs = self.groups.proofs(subroot_proofs, key_filter)
        return leaf_proofs.selectExpr(
            "key", "node AS leaf", "subroot", "root", "proof", "note"
        )

    def differences(
        self,
        df: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        key: str = "doc_id",
    ) -> DataFrame:
        """Count rows ``missing`` from ``df`` or ``unlisted`` in the manifest, per differing key."""
        expected_df = self.groups.levels[0].select("key", "node", lit(1).alias("times"))
        actual_df = df.select(key, leaf_digest(fields), lit(-1))
        net_counts = (
            expected_df.union(actual_df)
            .groupBy("key", "node")
            .agg(F.sum("times").alias("times"))
        )
        return (
            net_counts.filter("times != 0")
            .groupBy("key")
            .agg(
                expr("sum(greatest(times, 0)) AS missing"),
                expr("sum(greatest(-times, 0)) AS unlisted"),
            )
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. It is readable once its last table is complete."""
        for name, forest in vars(self).items():
            for index, level in enumerate(forest.levels):
                level.write.parquet(
                    f"{path}/{name}/level_{index * forest.shape.stride}"
                )
        layout = {
            **vars(self.top.shape),
            **{name: len(f.levels) for name, f in vars(self).items()},
        }
        layout_columns = (lit(value).alias(name) for name, value in layout.items())
        self.top.roots.sparkSession.range(1).select(*layout_columns).write.parquet(
            f"{path}/layout"
        )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`."""
    layout = spark.read.parquet(f"{path}/layout").first()
    shape = TreeShape(layout.arity, layout.stride)

    def read_forest(name: str) -> Forest:
        heights = range(0, layout[name] * shape.stride, shape.stride)
        return Forest(
            [spark.read.parquet(f"{path}/{name}/level_{n}") for n in heights], shape
        )

    return Manifest(read_forest("groups"), read_forest("top"))


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    key: str = "doc_id",
    shape: TreeShape = TreeShape(),
    note: Column | None = None,
) -> Manifest:
    """Hash the ``fields`` of every row in one scan and materialize Merkle trees over the digests.

    Leaves are sorted by ``key`` within a group and subroots by ``group``, ascending with nulls
    first. Ties on the key are broken by digest, and each duplicate row gets its own leaf. Texts are
    hashed in full, and null differs from empty. Other columns are ignored. An empty table has no
    root and no proofs. Each task holds at most one slice of a group, regardless of group size.

    Args:
        note: A short metadata value stored with each leaf. It is not hashed.
    """
    leaves = df.select(
        struct(col(group).alias("group")).alias("tree"),
        col(key).alias("key"),
        leaf_digest(fields).alias("node"),
        (lit(None).cast("string") if note is None else note).alias("note"),
    )
    group_trees = Forest.grow(leaves, shape)
    subroots = group_trees.roots.selectExpr("0 AS tree", "tree AS key", "node")
    return Manifest(group_trees, Forest.grow(subroots, shape))


def verify(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Compute ``folded_root`` from ``leaf`` and its proof; set ``verified`` if it equals ``root``."""
    recomputed_df = proofs.withColumn(
        "folded_root", compute_root_from_proof(leaf, col("proof"))
    )
    return recomputed_df.withColumn(
        "verified", col("folded_root").eqNullSafe(col("root"))
    )
