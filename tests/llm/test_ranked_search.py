import math
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.ranked_search import PostingShard, search
from ordermill.llm.workers import ARROW_BATCH_BYTES_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, settings, total_of

ITEM_SCHEMA = "item_id long, text string"
TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def extract_terms(text):
    return TERM_PATTERN.findall((text or "").encode().lower())


def reference_ranked_search(docs, items, k):
    """Return the top ``k`` documents for each item by brute-force BM25 scoring."""
    term_freqs = [
        (doc_id, tf)
        for doc_id, text, *_ in docs
        if (tf := Counter(extract_terms(text)))
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    length_norms = [75 + 25 * tf.total() * n_docs // n_terms for _, tf in term_freqs]
    results = []
    for item_id, terms in (
        (item_id, extract_terms(text)) for item_id, text in set(items)
    ):
        scored_docs = [
            (
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
                    for t in terms
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        top_k = sorted(scored_docs, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[
            :k
        ]
        results += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        ]
    return sort_rows(results)


def test_sample_ranking_matches_reference(spark, sample_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_data, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(sample_data, "benchmark")
    ]
    ranked_df = queries.ranked_documents(spark, str(sample_data / "sf0.01"))
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(ranked_df) == reference_ranked_search(docs, items, 20)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


@pytest.mark.parametrize(
    "bounds", [{}, {"block_bytes": 20_000, "shard_postings": 1}], ids=str
)
def test_handles_edge_cases_and_ties_across_block_and_shard_sizes(
    spark, corpus, tables, bounds
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40, seed) for seed in range(150)),
        generate_text(200_000, 1) + " Last",
    ]
    rows = [
        *make_documents(texts),
        *make_documents(texts[:6]),
        *[(None, "tie, one_two", None, None)] * 2,
    ]
    rows += reversed(make_documents(["tie, one_two"] * 40, first_id=1000))
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "two"),
        (None, "TIE tie"),
        (20, "unheard-of"),
    ]
    items += [
        (21, "last àé"),
        *((30 + seed, generate_text(12, seed)) for seed in range(20)),
    ]
    docs_df, items_df = (
        with_conflicting_columns(df)
        for df in (corpus(rows), tables.of(items, ITEM_SCHEMA))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert collect_sorted_rows(
            search(docs_df, items_df, 5, **bounds)
        ) == reference_ranked_search(rows, items, 5)


def test_later_tasks_prune_candidates_below_score_thresholds(spark, corpus, tables):
    rows = make_documents(
        [generate_text(20 + seed % 40, seed) for seed in range(1800)] + ["rare"] * 3
    )
    # These tie with the score threshold in every task, and most of the lowest IDs are in later tasks.
    rows += make_documents(["tie"] * 200, first_id=5000)
    items = [
        *((seed, generate_text(12, seed)) for seed in range(30)),
        (30, "rare"),
        (31, "tie"),
    ]
    docs_df = corpus(rows).repartition(36, "doc_id")
    items_df = tables.of(items, ITEM_SCHEMA)
    n_tasks = 36
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}),
        total_of(spark, "outputRecords") as get_rows_written,
    ):
        ranked_df = search(docs_df, items_df, 5)
    assert collect_sorted_rows(ranked_df) == reference_ranked_search(rows, items, 5)
    assert get_rows_written() < 0.5 * n_tasks * 5 * len(items)


def test_prunes_most_accumulators_and_preserves_exact_top_k():
    rng = np.random.default_rng(1)
    term_probs = np.geomspace(0.005, 0.9, 40)
    impacts = rng.integers(1, 4, (40, 3000)) * (
        rng.random((40, 3000)) < term_probs[:, None]
    )
    terms, docs = np.nonzero(impacts)
    shard = PostingShard(3000, np.bincount(terms), docs, impacts[terms, docs])
    weights = np.ceil(-3 * np.log(term_probs)).astype(np.int64)
    candidate_ratios = []
    for _ in range(300):
        query = np.sort(rng.choice(40, rng.integers(1, 20), replace=False))
        exact_scores = weights[query] @ impacts[query]
        candidates, scores = shard.accumulate(query, weights[query], k=10)
        assert list(scores) == list(exact_scores[candidates])
        assert set(
            np.flatnonzero(exact_scores >= max(np.sort(exact_scores)[-10], 1))
        ) <= set(candidates)
        candidate_ratios.append(len(candidates) / np.count_nonzero(exact_scores))
    assert np.median(candidate_ratios) < 0.05


def test_handles_empty_inputs_and_rejects_zero_k(corpus, tables):
    items_df = tables.of([(1, "a")], ITEM_SCHEMA)
    docs_df = corpus(make_documents(["a"]))
    assert search(corpus([]), items_df).isEmpty()
    assert search(docs_df, tables.of([], ITEM_SCHEMA)).isEmpty()
    assert search(docs_df, tables.of([(1, None)], ITEM_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        search(docs_df, items_df, k=0)
