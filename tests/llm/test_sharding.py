import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from ordermill.llm import queries
from ordermill.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.plans import uses_python_workers
from tests.support import collect_as_dict, collect_sorted_rows


def reference_jump_hash(key, n_shards):
    """Compute jump consistent hash as in the original paper, using arbitrary-precision integers."""
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return {shard: sorted(shard_slots) for shard, shard_slots in slots.items()}


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(tables, shards):
    rng = random.Random(shards)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    seeds_df = tables.of([(seed,) for seed in seeds], "seed long")
    actual = collect_as_dict(
        seeds_df.withColumn("shard", jump_hash(col("seed"), shards)), "seed", "shard"
    )
    assert actual == {seed: reference_jump_hash(seed % 2**64, shards) for seed in seeds}


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_moved_rows(spark.range(17_000), 16, 17, key="id").collect()
    assert {row.new_shard for row in moved_rows} == {16}
    assert 900 < len(moved_rows) < 1100
    assert min(Counter(row.shard for row in moved_rows).values()) > 30


def test_sample_shard_layout_matches_reference(spark, sample_data, as_on_large_data):
    layout_df = queries.shard_layout(spark, str(sample_data / "sf0.01"))
    assert not uses_python_workers(layout_df)
    rows = layout_df.collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table(sample_data, "documents")
    }
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        seed = xxh64_intdigest(str(row.doc_id), 42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(seed, 16),
            reference_jump_hash(seed, 17),
        )
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard(rows).values()
    )


def test_handles_edge_cases_and_conflicting_columns(corpus, without_broadcasts):
    rows = [
        *make_documents(EDGE_CASE_TEXTS),
        *make_documents(EDGE_CASE_TEXTS),
        *[(None, "a", None, None)] * 3,
    ]
    docs_df = with_conflicting_columns(corpus(rows)).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs_df, 4)
    assert set(sharded_df.columns) == {*docs_df.columns, "slot"}
    sharded_rows = sharded_df.collect()
    assert len(sharded_rows) == len(rows) and {
        row["_slice"] for row in sharded_rows
    } == {"_slice"}
    assert (
        len({(row.doc_id, row.shard) for row in sharded_rows})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert all(
        slots == list(range(len(slots)))
        for slots in slots_by_shard(sharded_rows).values()
    )


def test_slots_for_duplicate_ids_are_independent_of_input_order(corpus):
    rows = [(doc_id, str(n), None, None) for n in range(50) for doc_id in (7, None)]
    assert collect_sorted_rows(assign_shards(corpus(rows), 4)) == collect_sorted_rows(
        assign_shards(corpus(rows[::-1]), 4)
    )


def test_handles_empty_input_and_rejects_zero_shards(corpus):
    assert assign_shards(corpus([]), 4).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(corpus([]), 0)


def test_write_shards_preserves_all_rows(spark, corpus, tmp_path):
    docs_df = corpus(make_documents(map(str, range(100))))
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns
    ) == collect_sorted_rows(docs_df)
