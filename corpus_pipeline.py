"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, sanitise, pack.

Each stage is a function of ``(spark, docs, folder)`` and consumes the previous stage's full output.
The folder contains the Parquet tables ``documents`` and ``benchmark``. All stages except the last
preserve the columns of ``documents``.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from ordermill.filesystem import ManagedFolder
from ordermill.llm import queries
from ordermill.llm.decontamination import decontaminate
from ordermill.llm.packing import pack_documents
from ordermill.llm.personal_data import redact_personal_data
from ordermill.llm.quality_rules import filter_quality
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.tokens import resolve_tokenizer_path
from ordermill.llm.workers import with_small_batches
from ordermill.scratch import scratch_path, scratch_scope, materialize_at
from ordermill.settings import RECOMMENDED_SPARK_CONF


@with_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped, and long texts are evaluated without truncation. A null
    language or source forms its own group, and values equal to a threshold pass. Duplicate rows
    are all kept or all dropped. Extra columns are preserved, and empty input gives empty output.
    """
    return filter_quality(docs)


@with_small_batches
def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Null and empty texts form one group, and long texts are fingerprinted without truncation. Null
    ids sort last, ties on id are broken by text hash, and duplicate rows are reduced to one. Extra
    columns are preserved, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


@with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Null and empty texts are kept, and long texts are searched without truncation. Each row is
    evaluated on its text regardless of id, so duplicate rows are all kept or all dropped. Extra
    columns are preserved, and empty input gives empty output.
    """
    return decontaminate(docs, queries.read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact identifiers and the terms that disclose them, and update ``n_chars`` if present.

    All rows are kept regardless of id, including duplicates. Null and empty texts are unchanged,
    and long texts are searched without truncation. Overlapping spans are all masked. Extra columns
    are preserved, and empty input gives empty output.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", n_chars)


@with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into sequences, each with its token ids and their checksum.

    A null or empty text yields only the end-of-document token, and a long text spans multiple full
    sequences. Every row is packed, including duplicates and rows with shared or null ids. Extra
    columns are dropped, and empty input gives empty output. The result is materialized, so using
    it doesn't recompute ``docs``.
    """
    sequences = pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.END_OF_DOCUMENT,
        queries.MAX_SEQUENCE_TOKENS,
        queries.BATCH_TOKENS,
    )
    return sequences.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the training sequences.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes only part of one stage. Once the output is written, the stage's
    scratch tables and the previous output are deleted. Each stage documents its edge cases: the
    first drops null and empty texts, the second resolves duplicates and ties, and none truncates.
    """
    *filter_stages, (_, pack_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in filter_stages:
        stage_dir = ManagedFolder(spark, scratch_path(spark, name))
        with scratch_scope(spark):
            docs = materialize_at(stage(spark, docs, sf_dir), f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    sequences = pack_stage(spark, docs, sf_dir)
    previous_dir.remove()
    return sequences


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, divided by their length"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config(map=RECOMMENDED_SPARK_CONF)
        .getOrCreate()
    )
    run(spark, args.folder).write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
