import hashlib
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, expr

from ordermill.llm import queries
from ordermill.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    leaf_digest,
    read_manifest,
    verify,
)
from ordermill.llm.merkle import TreeShape, concat_proof_siblings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.plans import uses_python_workers
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_COLUMNS = ("key", "leaf", "subroot", "root")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the concatenated sibling hashes along each leaf's path to it."""
    siblings, positions = [""] * len(nodes), range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf, (parent, offset) in enumerate(
            divmod(pos, arity) for pos in positions
        ):
            siblings[leaf] += "".join(
                groups[parent][:offset] + groups[parent][offset + 1 :]
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], siblings


def reference_proofs(rows, arity=8):
    """Return each row's id, leaf hash, subroot, root and sibling hashes."""
    leaves = sort_rows((row[2], row[0], reference_leaf_hash(row)) for row in rows)
    groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        reference_merkle_tree([leaf for _, _, leaf in group], arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return sort_rows(
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    )


def make_rows_by_language(*sizes):
    languages = (f"l{index}" for index, size in enumerate(sizes) for _ in range(size))
    return [
        (7 * n % 1009 - 500, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(languages)
    ]


def test_audit_detects_tampered_sample_documents(spark, sample_data):
    rows = list(
        map(itemgetter(*DOCUMENT_FIELDS), read_sample_table(sample_data, "documents"))
    )
    docs_df = queries.read_table(spark, str(sample_data / "sf0.01"), "documents")
    # Simulate tampering by blanking every fourth document.
    tampered_df = docs_df.withColumn(
        "received_text", expr("if(doc_id % 4 = 0, '', text)")
    )
    audit_df = queries.manifest_audit(tampered_df)
    assert not uses_python_workers(audit_df)
    actual = collect_sorted_rows(audit_df)
    assert [row[:5] for row in actual] == [
        (*row[:4], digest(row[4])) for row in reference_proofs(rows)
    ]
    assert all(
        verified == (computed_root == root) == (n % 4 != 0)
        for n, _, _, root, _, computed_root, verified in actual
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(8, 3), TreeShape(8, 1), TreeShape(2, 2)], ids=str
)
def test_proofs_match_reference_across_tree_sizes_and_shapes(
    tables, as_on_large_data, shape
):
    rows = make_rows_by_language(
        1, 2, 4, 5, 8, 9, 16, 17, 64, 65, *(512, 513) * (shape.span > 8)
    )
    manifest = build_manifest(tables.of(rows, SCHEMA), shape=shape)
    proofs_df = verify(manifest.proofs(), col("leaf"))
    actual = collect_sorted_rows(
        proofs_df, *PROOF_COLUMNS, concat_proof_siblings(col("proof")), "verified"
    )
    assert actual == [(*row, True) for row in reference_proofs(rows, shape.arity)]


def test_handles_edge_case_rows(tables):
    rows = [
        (n % 3 or None, None, None, None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [(1, "-", lang, -1, "1:-") for lang in ("", "Z", "a", "é", "ｚ", "😀")]
    proofs_df = build_manifest(
        with_conflicting_columns(tables.of(rows, SCHEMA))
    ).proofs()
    assert collect_sorted_rows(
        proofs_df, *PROOF_COLUMNS, concat_proof_siblings(col("proof"))
    ) == reference_proofs(rows)


def test_handles_single_row_and_empty_input(tables):
    (row,) = make_rows_by_language(1)
    proofs_df = build_manifest(tables.of([row], SCHEMA)).proofs()
    assert collect_sorted_rows(proofs_df, "root", "proof") == [
        (reference_leaf_hash(row), [])
    ]
    empty_manifest = build_manifest(tables.of([], SCHEMA))
    assert empty_manifest.root() is None and empty_manifest.proofs().isEmpty()
    with pytest.raises(ValueError, match="arity"):
        TreeShape(arity=1)


def test_saved_manifest_stores_sparse_levels_and_verifies_copy(spark, tables, tmp_path):
    rows = make_rows_by_language(600, 3)
    build_manifest(tables.of(rows, SCHEMA)).write(str(tmp_path / "manifest"))
    manifest = read_manifest(spark, str(tmp_path / "manifest"))
    expected = reference_proofs(rows)
    assert [level.count() for level in manifest.groups.levels] == [603, 3, 2]
    assert manifest.root() == expected[0][3]
    assert set(collect_as_dict(manifest.subroots(), "group", "subroot").values()) == {
        x[2] for x in expected
    }

    missing, modified, duplicated, *rest = rows
    copy_df = tables.of(
        [(*modified[:4], "other"), duplicated, duplicated, *rest], SCHEMA
    )
    assert collect_sorted_rows(manifest.differences(copy_df)) == [
        (missing[0], 1, 0),
        (modified[0], 1, 1),
        (duplicated[0], 0, 1),
    ]
    proofs_df = manifest.proofs(col("key").isin(modified[0], rest[-1][0]))
    verification_df = verify(
        proofs_df.join(copy_df, col("key") == col("doc_id")), leaf_digest()
    )
    assert collect_as_dict(verification_df, "key", "verified") == {
        modified[0]: False,
        rest[-1][0]: True,
    }
