"""Rank all documents for a set of queries by BM25, term at a time with limited accumulators.

Each corpus partition is indexed locally into document shards. Spark aggregates the shard
statistics, so scores are corpus-wide. Each shard then processes a query's terms, rarest first.
Once the upper bounds of the remaining terms can't reach the k-th partial score, no new accumulators
are created and only existing candidates are updated. This is the "continue" strategy of Moffat and
Zobel, "Self-Indexing Inverted Files for Fast Text Retrieval" (1996), with an exact stopping rule.

A task without a score threshold emits k candidates per query, so about sqrt(n) of the n tasks run
first. Their k-th best score is a lower bound (*floor*) on the k-th best in the corpus, and becomes
the other tasks' initial threshold. This cuts candidates per query from k * n to about 2k * sqrt(n).

Scores are integers, so results don't depend on summation order. Only term counts and each shard's
top documents are shuffled, never texts or postings.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.workers import slice_batches
from ordermill.operators.dedup import top_n_per_key
from ordermill.operators.scans import range_partition_rows, sum_before
from ordermill.scratch import materialize, staged
from ordermill.workers import configure_worker_pythonpath

# Translation table that lowercases ASCII letters and maps term delimiters to spaces.
_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9A-Za-z\x80-\xff]", b" ", bytes(range(256))
).lower()

_IMPACT_SCALE = 10**9
_MERGE_SALTS = 32

# The fractional parts of its multiples are evenly distributed for any number of partitions.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in 64-bit integers, with k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, df: np.ndarray, n_docs: int) -> np.ndarray:
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    def norms(self, lengths: Iterable[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization, used in the :meth:`impacts` denominator."""
        relative_lengths = np.array(
            [self.b_percent * n * n_docs // n_terms for n in lengths], np.int64
        )
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def impacts(self, tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return _IMPACT_SCALE * tf // (1000 * tf + norms)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning the flattened terms and the index of each term's text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    normalized = (
        data[offsets[0] : offsets[-1]].to_pybytes().translate(_NORMALIZATION_TABLE)
    )
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized)]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    non_empty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(non_empty),
        tokens.value_parent_indices().filter(non_empty).to_numpy(),
    )


@dataclass(frozen=True)
class _Block:
    """A block of queries with their shared ``vocabulary`` and per-query term ids and counts."""

    queries: pa.Table
    vocabulary: pa.Array
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, queries: pa.Table) -> "_Block":
        terms, query_indices = _extract_terms(queries["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        offsets = np.searchsorted(query_indices, range(len(queries) + 1))
        query_terms = [
            np.unique(term_ids[slice(*span)], return_counts=True)
            for span in pairwise(offsets)
        ]
        return cls(
            queries.select(["query", "item_id"]), encoded.dictionary, query_terms
        )


def _build_shard_row(doc_ids: list, lengths: list, postings: list) -> pa.RecordBatch:
    """Build one row with a shard's documents and its (doc index, tf) postings, sorted by term."""
    term_ids, doc_indices, tf = np.concatenate(postings, axis=1)
    terms, df = np.unique(term_ids, return_counts=True)
    arrays = {"doc_ids": pa.concat_arrays(doc_ids), "lengths": np.concatenate(lengths)}
    arrays |= {"terms": terms, "df": df}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    pairs = np.column_stack([doc_indices, tf])[np.argsort(term_ids, kind="stable")]
    return pa.record_batch(row | {"postings": [pairs.astype("<u4").tobytes()]})


def _build_index_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array, shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Yield inverted index shards for the ``vocabulary``, skipping documents that have no terms."""
    doc_ids = []
    lengths = []
    postings = []
    n_docs = 0
    size = 0
    for docs in slice_batches(batches):
        terms, doc_indices = _extract_terms(docs["text"])
        non_empty_rows, doc_indices, doc_lengths = np.unique(
            doc_indices, return_inverse=True, return_counts=True
        )
        term_ids = (
            pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        )
        pairs, tf = np.unique(
            (term_ids * len(docs) + doc_indices)[term_ids >= 0], return_counts=True
        )
        doc_ids.append(docs["doc_id"].take(non_empty_rows))
        lengths.append(doc_lengths)
        postings.append([pairs // len(docs), n_docs + pairs % len(docs), tf])
        n_docs = n_docs + len(non_empty_rows)
        size = size + len(non_empty_rows) + len(pairs)
        if size >= shard_postings:
            yield _build_shard_row(doc_ids, lengths, postings)
            doc_ids = []
            lengths = []
            postings = []
            n_docs = 0
            size = 0
    if size:
        yield _build_shard_row(doc_ids, lengths, postings)


def _kth_largest(scores: np.ndarray, k: int, lower_bound: int) -> int:
    """Return the k-th largest score or ``lower_bound``, whichever is greater."""
    above_bound = scores[scores > lower_bound]
    return np.partition(above_bound, -k)[-k] if len(above_bound) >= k else lower_bound


class PostingShard:
    """A shard's inverted index from zero-based term id to ascending doc indices and impacts."""

    def __init__(
        self, n_docs: int, df: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self._n_docs = n_docs
        self._docs = docs
        self._impacts = impacts
        self._starts = np.append(0, np.cumsum(df))
        self._most = np.zeros(len(df), np.int64)
        self._most[df > 0] = np.maximum.reduceat(impacts, self._starts[:-1][df > 0])

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term], self._starts[term + 1])
        return self._docs[span], self._impacts[span]

    def accumulate(
        self, terms: np.ndarray, weights: np.ndarray, k: int, threshold: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate documents left after pruning, and their exact scores.

        The candidates include every top-``k`` document that reaches ``threshold``, and all ties.
        """
        bounds = weights * self._most[terms]
        terms = terms[bounds > 0]
        weights = weights[bounds > 0]
        bounds = bounds[bounds > 0]
        remaining_bounds = np.cumsum(bounds[::-1])[::-1]
        partial_scores = np.zeros(self._n_docs, np.int64)
        i = 0
        while i < len(terms) and remaining_bounds[i] >= threshold:
            docs, impacts = self._postings(terms[i])
            partial_scores[docs] += weights[i] * impacts
            threshold = _kth_largest(partial_scores, k, threshold)
            i = i + 1

        candidates = np.flatnonzero(partial_scores)
        scores = partial_scores[candidates]
        for term, weight, max_remaining in zip(
            terms[i:], weights[i:], remaining_bounds[i:]
        ):
            can_qualify = scores + max_remaining >= threshold
            candidates = candidates[can_qualify]
            scores = scores[can_qualify]
            docs, impacts = self._postings(term)
            positions = np.searchsorted(docs, candidates).clip(max=len(docs) - 1)
            scores += weight * impacts[positions] * (docs[positions] == candidates)
            threshold = _kth_largest(scores, k, threshold)
        return candidates, scores


class _Searcher:
    """Runs a block of queries using term weights computed across all shards."""

    def __init__(self, block: _Block, shards: DataFrame, scoring: Bm25, k: int):
        self.queries = block.queries
        self.scoring = scoring
        self.k = k
        self.vocabulary_size = len(block.vocabulary)
        lengths = shards.select(explode("lengths").alias("length"))
        self.n_docs, self.n_terms = lengths.agg(count("*"), F.sum("length")).first()
        term_stats = (
            shards.select(inline(arrays_zip("terms", "df"))).groupBy("terms").sum("df")
        )
        df = self._by_term(
            *(column.to_numpy() for column in term_stats.toArrow().columns)
        )
        weights = scoring.weights(df, self.n_docs)
        self.weighted = []
        for terms, query_tf in block.terms:
            rarest_first = np.argsort(df[terms], kind="stable")
            self.weighted.append(
                (terms[rarest_first], (weights[terms] * query_tf)[rarest_first])
            )

    def _by_term(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        dense = np.zeros(self.vocabulary_size, np.int64)
        dense[terms] = values
        return dense

    def _opened(self, row: pa.StructScalar) -> PostingShard:
        pairs = np.frombuffer(row["postings"].as_py(), "<u4")
        docs = pairs[::2].astype(np.int64)
        tf = pairs[1::2].astype(np.int64)
        norms = self.scoring.norms(row["lengths"].as_py(), self.n_docs, self.n_terms)
        df = self._by_term(row["terms"].values.to_numpy(), row["df"].values.to_numpy())
        return PostingShard(len(norms), df, docs, self.scoring.impacts(tf, norms[docs]))

    def floors(self, hits: DataFrame) -> np.ndarray:
        """Return each query's k-th best score in ``hits``, or 1 if it has fewer than k hits."""
        top_hits = top_n_per_key(
            hits.select("query", "score"), ["query"], [desc("score")], self.k
        )
        kth_hits = top_hits.filter(col("place") == self.k).toArrow()
        row_indices = pc.index_in(
            self.queries["query"], kth_hits["query"].combine_chunks()
        )
        return kth_hits["score"].take(row_indices).fill_null(1).to_numpy()

    def search(
        self, batches: Iterable[pa.RecordBatch], floors: np.ndarray | int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's top documents that meet the minimum scores in ``floors``.

        Hits from earlier shards in the same task raise the threshold further.
        """
        top_scores = np.full(
            (len(self.weighted), self.k), np.reshape(floors, (-1, 1)), np.int64
        )
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard = self._opened(row)
            doc_ids = row["doc_ids"].values
            results = []
            id_ranks = pc.rank(doc_ids).to_numpy()
            for query, (terms, weights) in enumerate(self.weighted):
                docs, scores = shard.accumulate(
                    terms, weights, self.k, top_scores[query, 0]
                )
                top = np.lexsort((id_ranks[docs], -scores))[: self.k]
                top = top[scores[top] >= top_scores[query, 0]]
                top_scores[query] = np.sort(np.append(top_scores[query], scores[top]))[
                    -self.k :
                ]
                results.append([np.full(len(top), query), docs[top], scores[top]])
            queries, docs, scores = np.concatenate(results, axis=1)
            hits = self.queries.take(queries).append_column(
                "doc_id", doc_ids.take(docs)
            )
            yield from hits.append_column("score", pa.array(scores)).to_batches()


def _search_in_two_phases(
    shards: DataFrame, searcher: _Searcher, hit_schema: str
) -> DataFrame:
    """Materialize all hits, searching the lowest-``turn`` shards first to set score thresholds."""
    n_tasks = shards.select(count_distinct("turn")).first()[0]
    is_first_phase = col("turn") < 1 / math.sqrt(max(n_tasks, 1))
    first_hits = materialize(
        shards.filter(is_first_phase).mapInArrow(searcher.search, hit_schema)
    )
    pruned_search = partial(searcher.search, floors=searcher.floors(first_hits))
    return first_hits.union(
        materialize(
            shards.filter(~is_first_phase).mapInArrow(pruned_search, hit_schema)
        )
    )


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate the queries, assign each a ``query`` id and a ``block``, and materialize them."""
    texts = queries.select(
        "item_id", make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    ordered = range_partition_rows(texts, [], ["item_id", "text"])
    numbered = ordered.scan(query=sum_before(octet_length("text") + 1)).rows
    return materialize(numbered.withColumn("block", floor(col("query") / block_bytes)))


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 2 << 20,
    shard_postings: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII alphanumerics and non-ASCII characters, with only A-Z lowercased.
    Repeated query terms count once per occurrence. Only positive scores are returned, and ties are
    broken by ascending ``doc_id``, nulls last.

    Texts are not truncated. Texts that are null or have no terms never match and are excluded from
    the statistics. Each row of ``docs`` counts as a document, including duplicates. Queries are
    deduplicated, and distinct queries that share an id are ranked separately. Other columns are
    ignored. If either input is empty, the result is empty.

    Args:
        queries: DataFrame with ``item_id`` and ``text`` columns.
        block_bytes: Maximum bytes of query text broadcast at once, excluding the block's last
            query. Each block requires one scan of the corpus.
        shard_postings: Size at which a shard is flushed. Neither limit affects the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = docs.sparkSession
    configure_worker_pythonpath(spark)
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts = texts.withColumn("_bytes", octet_length("text"))
    blocks = _assign_query_blocks(queries, block_bytes)
    doc_id_type = texts.dtypes[0][1]
    item_id_type = dict(blocks.dtypes)["item_id"]
    array_fields = "lengths array<long>, terms array<long>, df array<long>"
    shard_schema = f"doc_ids array<{doc_id_type}>, {array_fields}, postings binary"
    hit_schema = f"query long, item_id {item_id_type}, doc_id {doc_id_type}, score long"

    def search_block(block_id: int) -> DataFrame:
        block = _Block.of(blocks.filter(col("block") == block_id).toArrow())
        build_index = partial(
            _build_index_shards,
            vocabulary=block.vocabulary,
            shard_postings=shard_postings,
        )
        # All shards in a staged file share one `turn`, so Parquet skips the other phase's files.
        phase_key = spark_partition_id() * _GOLDEN_RATIO % 1
        with staged(
            texts.mapInArrow(build_index, shard_schema).withColumn("turn", phase_key)
        ) as shards:
            return _search_in_two_phases(
                shards, _Searcher(block, shards, scoring, k), hit_schema
            )

    block_ids = sorted(row.block for row in blocks.select("block").distinct().collect())
    empty_df = spark.range(0).select(
        inline(lit(None).cast(f"array<struct<{hit_schema}>>"))
    )
    hits = reduce(DataFrame.union, map(search_block, block_ids), empty_df)
    # Every shard can return hits for any query, so merge them with a salted two-stage top-k.
    rank_order = [desc("score"), asc_nulls_last("doc_id")]
    salted = hits.withColumn("salt", pmod(xxhash64("doc_id"), lit(_MERGE_SALTS)))
    top_per_salt = top_n_per_key(salted, ["query", "salt"], rank_order, k)
    ranked = top_n_per_key(top_per_salt, ["query"], rank_order, k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")
