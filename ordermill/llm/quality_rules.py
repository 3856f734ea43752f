"""Filter out documents whose quality signals are outliers for their language and source.

Metrics are computed once per text, and each signal gets a quantile sketch per language and source.
A group's thresholds are Tukey's fences on a log scale: its quartiles, extended by a multiple of the
interquartile range. No signal has a hard-coded cutoff, and unlike a percentile cutoff, the fences
reject nothing when there are no outliers.

Sampling noise is handled the same way at every sample size. A group's quartiles are shrunk towards
those of its language, and a language's towards those of the corpus, with stronger shrinkage for
smaller groups. A document is an outlier only if it is past a threshold by more than sampling noise.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from ordermill.llm import sketches
from ordermill.llm.corpus import document_key, exclude_documents
from ordermill.llm.joins import join_lookup_table
from ordermill.llm.workers import as_bytes, map_texts
from ordermill.scratch import materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_runs",
    "n_capitals",
    "n_punctuation",
)

_WINDOW_WORDS = 3
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts with an upper threshold, plus a lower one if ``two_sided``."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The add-one smoothed ratio, since 0 in 100 words only implies a rate below about 1%."""
        return try_divide(col(self.count) + 1, self.per)

    def errors_above(self, limit: Column) -> Column:
        """Return the z-score of the count relative to the count expected at rate ``limit``."""
        # The square root of a Poisson count has a standard error of 0.5.
        return 2 * (sqrt(self.count) - sqrt(limit * col(self.per)))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words"),
    QualitySignal("repeated_lines", "n_dup_lines", "n_words"),
    QualitySignal("repeated_runs", "n_dup_runs", "n_words"),
    QualitySignal("capitals", "n_capitals", "word_chars"),
    QualitySignal("punctuation", "n_punctuation", "word_chars"),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the document quality filter.

    Attributes:
        min_words: Together with ``max_repeated_percent``, the baseline check for every group. It
            applies even to a source whose documents are all low quality.
        ranges: Distance from a quartile to its threshold, in interquartile ranges.
        errors: Standard errors by which a count must be past a threshold to be an outlier.
        prior_documents: A group of n documents has weight n / (n + this) relative to its parent.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    signals: Sequence[QualitySignal] = SIGNALS
    ranges: float = 1.5
    errors: float = 2.0
    prior_documents: float = 50


def _count_repeated_ngrams(words: list[bytes]) -> tuple[int, int]:
    """Count the words covered by repeated n-grams, and the n-grams that repeat an earlier one."""
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0, 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int32, len(ngrams)) > 1
    n_covered_words = np.count_nonzero(
        np.convolve(is_repeated, np.ones(_WINDOW_WORDS, bool))
    )
    return n_covered_words, len(ngrams) - len(ngram_counts)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_occurrences(_NON_WORD_BYTES),
        count_occurrences(SYMBOLS),
        len(lines) - len(set(lines)),
        *_count_repeated_ngrams(words),
        count_occurrences(string.ascii_uppercase.encode()),
        count_occurrences(string.punctuation.encode()),
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``lang``, ``source`` and :data:`COUNTS`.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words in any repeated trigram, and ``n_dup_runs`` counts the trigrams that equal an earlier
    one. Only ASCII capitals and punctuation are counted.
    """

    def compute_batch_counts(texts: pa.Array) -> np.ndarray:
        return np.array(list(map(_compute_text_counts, as_bytes(texts))), np.int64).T

    keyed_docs = docs.select(document_key().alias("key"), "lang", "source", "text")
    return map_texts(
        keyed_docs, compute_batch_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal``. Batch results can be unioned."""
    values = create_map(
        *(x for signal in rules.signals for x in (lit(signal.name), signal.value))
    )
    long_df = metrics_df.select(
        "lang", "source", explode(values).alias("signal", "value")
    )
    return sketches.build_sketches(long_df, ["lang", "source", "signal"], col("value"))


def _group_key(
    depth: Column, lang_col: str = "lang", source_col: str = "source"
) -> Column:
    """Build the grouping key: corpus at depth 0, language at 1, language and source at 2."""
    return struct(
        depth.alias("depth"),
        when(depth >= 1, col(lang_col)).alias("lang"),
        when(depth >= 2, col(source_col)).alias("source"),
    )


def _smooth_quartiles(
    child_df: DataFrame, parent_df: DataFrame, prior_documents: float
) -> DataFrame:
    """Shrink each group's quartiles towards its parent's using a weighted mean."""
    parent_key = _group_key(col("group.depth") - 1, "group.lang", "group.source").alias(
        "group"
    )
    priors = parent_df.selectExpr(
        "struct(group, signal) AS parent", "struct(lower, upper) AS prior"
    )
    child_df = child_df.withColumn("parent", struct(parent_key, "signal"))
    joined = join_lookup_table(child_df, priors, "parent", ["group"])
    weight = col("count") / (col("count") + prior_documents)

    def shrink_to_prior(name: str) -> Column:
        return (weight * col(name) + (1 - weight) * col("prior")[name]).alias(name)

    return joined.select(
        "group", "signal", "count", shrink_to_prior("lower"), shrink_to_prior("upper")
    )


def fit_thresholds(
    sketch_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``group`` with its ``bounds``, a map of signal to ``low`` and ``high``."""
    exploded = sketch_df.withColumn("depth", explode(array(*map(lit, range(3)))))
    merged = sketches.merge(
        exploded.withColumn("group", _group_key(col("depth"))), ["group", "signal"]
    )
    probabilities = {"lower": 0.25, "upper": 0.75}
    quartiles = materialize(
        sketches.estimate_quantiles(merged, ["group", "signal"], probabilities)
    )
    corpus, languages, sources = (
        quartiles.filter(col("group.depth") == n) for n in range(3)
    )
    languages = _smooth_quartiles(languages, corpus, rules.prior_documents)
    sources = _smooth_quartiles(sources, languages, rules.prior_documents)
    lower, upper = col("lower"), col("upper")
    fence_factor = (upper / lower) ** rules.ranges
    bounds = struct(
        (lower / fence_factor).alias("low"), (upper * fence_factor).alias("high")
    )
    by_signal = map_from_entries(collect_list(struct("signal", bounds)))
    return (
        corpus.union(languages)
        .union(sources)
        .groupBy("group")
        .agg(by_signal.alias("bounds"))
    )


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the columns ``base_failed``, ``outlying`` (names of outlier signals) and ``kept``.

    A group missing from ``thresholds`` falls back to its parent's thresholds.
    """
    joined = metrics_df
    for depth in (1, 2):
        level_df = thresholds.filter(col("group.depth") == depth)
        level_df = level_df.withColumnRenamed("bounds", f"bounds_{depth}")
        joined = join_lookup_table(
            joined.withColumn("group", _group_key(lit(depth))),
            level_df,
            "group",
            ["key"],
        )
    corpus_bounds = thresholds.filter(col("group.depth") == 0).select("bounds").scalar()
    joined = joined.withColumn(
        "bounds", coalesce("bounds_2", "bounds_1", corpus_bounds)
    )
    bounds = col("bounds")

    def label_outlier(signal: QualitySignal) -> Column:
        z_low, z_high = (
            signal.errors_above(bounds[signal.name][side]) for side in ("low", "high")
        )
        too_low = lit(signal.two_sided) & (z_low < -rules.errors)
        return when(too_low | (z_high > rules.errors), signal.name)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    flagged_df = joined.select(
        *metrics_df.columns,
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        array_compact(array(*map(label_outlier, rules.signals))).alias("outlying"),
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outlying") == 0))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_quality_metrics` columns and the quality flags.

    Metrics cover the full text, and thresholds are fitted on all documents with at least one word.
    A null or empty text has zero counts and fails the baseline check. A null language or source
    forms its own group. A value equal to a threshold passes. Each input row produces one output
    row, regardless of its id or duplicates. Other columns are ignored. Empty input returns no rows.
    """
    metrics_df = materialize(compute_quality_metrics(docs))
    thresholds = materialize(fit_thresholds(sketch_signals(metrics_df, rules), rules))
    return apply_thresholds(metrics_df, thresholds, rules).select("key.doc_id", "*")


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Drop the documents that :func:`evaluate_quality` rejects, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return exclude_documents(docs, evaluate_quality(docs, rules).filter(~col("kept")))
