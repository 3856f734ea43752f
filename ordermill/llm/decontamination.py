"""Find benchmark items that have leaked into training documents.

Spark builds a BM25 index of the items, with word bigrams as terms. Every passage of every document
is a query, and block-max WAND retrieves all items that reach their threshold. The threshold is a
lower bound on the score of any leak of the item, so retrieval has no false negatives. Candidates
are verified by their question and answer overlap with a sliding window over the passage (see
``leak_rules``). Passage size is derived from each item's own length, so whether it matches does not
depend on other items. Case, punctuation and spacing are ignored.

Document texts are never shuffled. The index is broadcast in bounded-size shards, one scan each.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.corpus import document_key, exclude_documents
from ordermill.llm.joins import join_on_key
from ordermill.llm.leak_rules import LeakRules
from ordermill.llm.wand import ROUNDING_TOLERANCE, PostingLists, spans
from ordermill.llm.workers import map_columns, map_texts
from ordermill.operators.scans import range_partition_rows, sum_before
from ordermill.operators.skew import with_group_aggregates
from ordermill.scratch import materialize

log = logging.getLogger(__name__)

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary, the flattened token ids of all texts, and each text's offsets."""
    chunks = pc.utf8_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    # Apply the regexes only to distinct whitespace-delimited chunks.
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
    )
    normalised = pc.replace_substring_regex(
        normalised, rf"[{_UNSPACED_SCRIPTS}]\pM*", r" \0 "
    )
    tokens = pc.ascii_split_whitespace(normalised)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    chunk_offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
    token_ids, counts = spans(chunk_offsets, encoded.indices.to_numpy())
    offsets = np.append(0, np.cumsum(counts))[chunks.offsets.to_numpy()]
    return tokens.flatten().filter(is_word), token_ids, offsets


def _iter_word_lists(*columns: pa.Array) -> Iterator[pa.Array]:
    for texts in columns:
        vocabulary, token_ids, offsets = _tokenize_words(texts)
        words = vocabulary.take(token_ids).cast(pa.string())
        yield pa.ListArray.from_arrays(offsets.astype(np.int32), words)


def _items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct item's ``item_id``, ``words`` and ``question_words`` count."""
    columns = {name.lower() for name in benchmark.columns}
    has_qa_columns = {"question", "answer"} <= columns
    source_columns = (
        {"question": "question", "answer": "answer"}
        if has_qa_columns
        else {"question": "text"}
    )
    texts = benchmark.select(
        "item_id",
        *(
            make_valid_utf8(coalesce(source_columns.get(part, lit("")), lit(""))).alias(
                part
            )
            for part in ("question", "answer")
        ),
    )
    row_bytes = octet_length("question") + octet_length("answer")
    schema = "question array<string>, answer array<string>"
    tokenized_df = map_columns(
        texts, ["question", "answer"], row_bytes, _iter_word_lists, schema
    )
    question_length = (
        size("question")
        if has_qa_columns
        else ceil(size("question") * 0.75).cast("int")
    )
    words = concat("question", "answer").alias("words")
    return tokenized_df.select(
        "item_id", words, question_length.alias("question_words")
    ).distinct()


def find_unsearchable_items(
    benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items too short to be detected as leaks."""
    word_counts = _items(benchmark).select("item_id", size("words").alias("n_words"))
    return word_counts.filter(col("n_words") < rules.min_words)


def build_index(benchmark: DataFrame, rules: LeakRules) -> tuple[DataFrame, DataFrame]:
    """Return the materialized items and postings, both with an ``item`` number and a ``shard``.

    A posting has a bigram's ``first`` and ``second`` word, its ``tf`` and its BM25 ``weight`` in
    the item, normalised so that the question's terms sum to 1. Statistics cover all shards.
    """
    items = _items(benchmark).withColumns(
        {"length": size("words"), "tie": xxhash64("*")}
    )
    items = materialize(items)
    is_searchable = col("length") >= rules.min_words
    if n_too_short := items.filter(~is_searchable).count():
        log.warning(
            "%d benchmark items are too short to find; see unsearchable_items",
            n_too_short,
        )
    # Number items by cumulative word offset. Each shard holds items of similar length.
    partitioned = range_partition_rows(
        items.filter(is_searchable), [], ["length", "tie"]
    )
    items = partitioned.scan(item=sum_before(col("length"))).rows
    items = materialize(
        items.withColumn("shard", floor(col("item") / rules.shard_words))
    )
    n_items, mean_terms = items.agg(count("*"), avg(col("length") - 1)).first()

    position = col("place")
    terms = (
        items.withColumn("place", explode(sequence(lit(1), col("length") - 1)))
        .withColumns(
            {"first": get("words", position - 1), "second": get("words", position)}
        )
        .groupBy("shard", "item", "length", "first", "second")
        .agg(
            count("*").alias("tf"),
            bool_or(position < col("question_words")).alias("asked"),
        )
    )
    terms = with_group_aggregates(
        terms, ["first", "second"], ["item"], {"df": count("*")}
    )
    tf = col("tf")
    doc_freq = col("df")
    item_window = Window.partitionBy("item")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    bm25 = (
        idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * (col("length") - 1) / mean_terms))
    )
    normaliser = coalesce(
        F.sum(when(col("asked"), bm25)).over(item_window), F.sum(bm25).over(item_window)
    )
    weight = (bm25 / normaliser).alias("weight")
    return items, materialize(
        terms.select("shard", "item", "first", "second", "tf", weight)
    )


class _PassageIndex:
    """An inverted index of the items that are searched in passages of ``2 * stride`` words.

    A passage starts at every stride, so any window of up to one stride fits fully in a passage.
    """

    def __init__(
        self, stride: int, bigrams: np.ndarray, items: np.ndarray, weights: np.ndarray
    ):
        self.stride = stride
        self.terms, term_ids = np.unique(bigrams, return_inverse=True)
        self.lists = PostingLists(term_ids, items, weights)

    def retrieve(
        self, bigrams: np.ndarray, positions: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage start, item, score) for each item that scores at least 1 in a passage."""
        term_ids = np.searchsorted(self.terms, bigrams).clip(max=len(self.terms) - 1)
        is_indexed = self.terms[term_ids] == bigrams
        term_ids = term_ids[is_indexed]
        positions = positions[is_indexed]
        text_starts = text_starts[is_indexed]
        # Passages overlap, so a term belongs to both the current passage and the previous one.
        current_starts = positions - (positions - text_starts) % self.stride
        previous_starts = np.maximum(current_starts - self.stride, text_starts)
        query_keys = np.unique(
            np.append(current_starts, previous_starts) * len(self.terms)
            + np.tile(term_ids, 2)
        )
        return self.lists.search_all(
            *np.divmod(query_keys, len(self.terms)), 1 - ROUNDING_TOLERANCE
        )


class _IndexShard:
    """An in-memory index shard with integer-encoded words and terms."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items = items.sort_by("item")
        postings = postings.sort_by("item")
        words = items["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        self.rules = rules
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].to_pylist()
        self.item_words = encoded.indices.to_numpy()
        self.item_bounds = words.offsets.to_numpy()
        self.question_words = items["question_words"].to_pylist()

        lengths = items["length"].to_pylist()
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        weights = postings["weight"].to_numpy()
        tf = postings["tf"].to_numpy()
        # A leak matches at least n bigrams, so the n smallest weights give a lower bound on its score.
        weights_by_item = np.split(
            np.repeat(weights / tf, tf), np.cumsum(np.subtract(lengths, 1))
        )
        min_bigrams = map(rules.fewest_pairs, lengths, self.question_words)
        self.thresholds = np.array(
            [np.sort(w)[:n].sum() for w, n in zip(weights_by_item, min_bigrams)]
        )

        bigrams = self._pair(
            self._numbers(postings["first"]), self._numbers(postings["second"])
        )
        scaled_weights = weights / self.thresholds[item_indices]
        strides = np.array([1 << (rules.window(n) - 1).bit_length() for n in lengths])[
            item_indices
        ]
        self.indexes = [
            _PassageIndex(
                stride,
                *(
                    array[strides == stride]
                    for array in (bigrams, item_indices, scaled_weights)
                ),
            )
            for stride in np.unique(strides)
        ]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        indices = pc.index_in(words.cast(self.vocabulary.type), self.vocabulary)
        return indices.fill_null(-1).to_numpy()

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.vocabulary) + second

    def _item(self, item: int) -> list[int]:
        return self.item_words[
            self.item_bounds[item] : self.item_bounds[item + 1]
        ].tolist()

    def _described(
        self, item: int, total_covered: int, question_covered: int, scaled_score: float
    ) -> tuple:
        question_length = self.question_words[item]
        parts = (
            (question_covered, question_length),
            (total_covered - question_covered, len(self._item(item)) - question_length),
        )
        # Round because the last digits of a score depend on the shard's term ordering.
        score = round(scaled_score * self.thresholds[item], 9)
        return (
            self.item_ids[item],
            score,
            *(n / length if length else None for n, length in parts),
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaked items, reporting the window with the most overlap per item."""
        vocabulary, token_ids, offsets = _tokenize_words(texts)
        words = self._numbers(vocabulary)[token_ids]
        positions = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        positions, text_indices = (
            positions[in_bounds := positions + 1 < offsets[text_indices + 1]],
            text_indices[in_bounds],
        )
        bigrams = self._pair(words[positions], words[positions + 1])
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for index in self.indexes:
            for start, item, scaled_score in index.retrieve(
                bigrams, positions, offsets[text_indices]
            ):
                text_idx = np.searchsorted(offsets, start, "right") - 1
                passage = words[
                    start : min(start + 2 * index.stride, offsets[text_idx + 1])
                ].tolist()
                if leak := self.rules.verify(
                    self._item(item), self.question_words[item], passage
                ):
                    best_matches[text_idx][item] = max(
                        (*leak, scaled_score), best_matches[text_idx].get(item, ())
                    )
        return [
            [self._described(item, *best) for item, best in matches.items()]
            for matches in best_matches
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    The columns are ``doc_id``, ``key``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``. An overlap is null where the item lacks that part.

    Texts are searched in full; null and empty texts never match. Every row is searched, including
    duplicates and rows with a shared or null id. Items are deduplicated. Null items and the others
    from :func:`find_unsearchable_items` never match, and their count is logged as a warning. Other
    columns are ignored. If either table is empty, so is the result.

    Args:
        benchmark: ``item_id`` with either ``question`` and ``answer``, or ``text``. A ``text`` is
            treated as a completion task: the last quarter of its words is the answer.
    """
    spark = docs.sparkSession
    items, postings = build_index(benchmark, rules)
    leaks_type = (
        f"array<struct<item_id {benchmark.select('item_id').dtypes[0][1]}, "
        "score double, question_overlap double, answer_overlap double>>"
    )
    texts = docs.select(document_key().alias("key"), "text")

    def search_shard(shard_filter: Column) -> DataFrame:
        tables = (table.filter(shard_filter).toArrow() for table in (items, postings))
        broadcast_shard = spark.sparkContext.broadcast(_IndexShard(*tables, rules))
        leaks_df = map_texts(
            texts,
            lambda batch: [broadcast_shard.value.leaks(batch)],
            f"leaks {leaks_type}",
        )
        materialized_df = materialize(leaks_df.select("key", inline("leaks")))
        broadcast_shard.destroy()
        return materialized_df

    empty_df = texts.limit(0).select("key", inline(lit(None).cast(leaks_type)))
    shard_ids = sorted(row.shard for row in items.select("shard").distinct().collect())
    shard_results = (search_shard(col("shard") == shard_id) for shard_id in shard_ids)
    return reduce(DataFrame.union, shard_results, empty_df).select("key.doc_id", "*")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top leak for each input row.

    The top leak has the highest score, with ties broken by the smallest ``item_id``.
    """
    leak = struct("score", "question_overlap", "answer_overlap", "item_id").alias(
        "leak"
    )
    top_leak = F.min(struct(-col("score"), "item_id", leak)).leak
    leaks = find_leaks(docs, benchmark, rules).groupBy("key")
    leaks = leaks.agg(
        count_distinct(struct("item_id")).alias("n"), top_leak.alias("best")
    )
    doc_keys = docs.select(document_key().alias("own"))
    return join_on_key(doc_keys, col("own"), leaks, "left").select(
        "own.doc_id",
        isnotnull("n").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds an item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rules))
