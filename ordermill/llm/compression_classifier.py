"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's ``saving`` is the number of bytes
the good dictionary saves relative to the bad one, per byte of text. Platt scaling, fitted on
held-out labelled rows, converts the saving into the probability that the text is good.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    exp,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.workers import as_bytes, map_texts
from ordermill.scratch import materialize

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 512
COMPRESSION_LEVEL = 3

# Added to every text's size so that a byte or two cannot dominate the score of a very short text.
_SMOOTHING_BYTES = 64


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data, write_dict_id=False, write_content_size=False
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


@dataclass(frozen=True)
class CompressionClassifier:
    """A picklable, bounded-size model with two dictionaries and Platt scaling coefficients."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def with_saving(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its compression ``saving``."""

        def compute_batch_savings(texts: pa.Array) -> list:
            compress_good = _create_compressor(self.good).compress
            compress_bad = _create_compressor(self.bad).compress

            def compute_saving(text: bytes) -> float:
                saved_bytes = sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in _split_into_blocks(text)
                )
                return saved_bytes / (len(text) + _SMOOTHING_BYTES)

            return [list(map(compute_saving, as_bytes(texts)))]

        return map_texts(df, compute_batch_savings, "saving double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``saving`` and ``score`` (0 to 1), without a shuffle.

        The score depends only on the text, which is not truncated. Null and empty texts are scored
        with a saving of 0. Each input row produces one output row, regardless of its id or
        duplicates. Other columns are ignored, and empty input produces no rows.
        """
        odds_against = exp(-(self.slope * col("saving") + self.intercept))
        savings_df = self.with_saving(docs.select("doc_id", "text"))
        return savings_df.withColumn("score", 1 / (1 + odds_against))


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so use the raw text as the dictionary.
        return b"".join(blocks)


def _fit_platt_scaling(savings: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = (savings.std() if len(savings) else 0) or 1.0
    features = np.column_stack([savings / scale, np.ones(len(savings))])
    ridge, weights = 1e-3, np.zeros(2)
    for _ in range(200):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - targets) + ridge * weights
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
    return float(weights[0] / scale), float(weights[1])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1000,
    dictionary_bytes: int = 110 << 10,
) -> CompressionClassifier:
    """Train and calibrate a classifier on a bounded sample of the labelled documents.

    Rows are sampled by a hash of their id, so training is deterministic. Labels that are null,
    conflict or have no matching document are ignored. Rows are deduplicated by id. A class without
    examples has no dictionary, and with no labels at all every score is 0.5.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
        sample_rows: Maximum number of full documents used to train each dictionary. Calibration
            uses up to twice as many held-out documents, in their original class proportions.
    """
    sample_hash = xxhash64(lit("sample"), "doc_id")
    is_good = col("good")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            bool_and(col("quality") == 1).alias("good"), F.max("quality").alias("best")
        )
        .filter(is_good | (col("best") == 0))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = materialize(
        valid_labels.select(
            "doc_id", is_good, (pmod(sample_hash, 3) == 0).alias("for_curve")
        )
    )
    is_holdout = col("for_curve")

    def sample_labels(condition: Column, count: int) -> DataFrame:
        return valid_labels.filter(condition).orderBy(sample_hash).limit(count)

    selected_labels = sample_labels(is_holdout, 2 * sample_rows)
    selected_labels = selected_labels.union(
        sample_labels(~is_holdout & is_good, sample_rows)
    )
    selected_labels = selected_labels.union(
        sample_labels(~is_holdout & ~is_good, sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(selected_labels), "doc_id"
    )
    sample_df = materialize(
        labelled_docs.groupBy(*valid_labels.columns).agg(F.max("text").alias("text"))
    )

    def train_class_dictionary(label: bool) -> bytes:
        text = make_valid_utf8(text_or_empty()).cast("binary")
        examples = sorted(
            sample_df.filter(~is_holdout & (is_good == label))
            .select(sample_hash, text)
            .collect()
        )
        blocks = [
            block for _, text in examples for block in _split_into_blocks(bytes(text))
        ]
        return _train_dictionary(blocks, dictionary_bytes)

    classifier = CompressionClassifier(
        train_class_dictionary(True), train_class_dictionary(False)
    )
    holdout_rows = sorted(
        classifier.with_saving(
            sample_df.filter(is_holdout).select(is_good, "text")
        ).collect()
    )
    slope, intercept = _fit_platt_scaling(
        np.array([row.saving for row in holdout_rows], float),
        np.array([row.good for row in holdout_rows], bool),
    )
    return replace(classifier, slope=slope, intercept=intercept)
