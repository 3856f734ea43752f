"""Named queries over a corpus folder, each a function of ``(spark, folder)``.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``). Each query applies
one operator to all documents with production settings, and returns digests instead of texts and
token ids. Queries that need any other table take DataFrames instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from ordermill.errors import missing_input_reported
from ordermill.llm import (
    manifest,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
)
from ordermill.llm.compression_classifier import fit_classifier
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.decontamination import flag_leaks
from ordermill.llm.exact_dedup import find_exact_duplicates
from ordermill.llm.merkle import concat_proof_siblings
from ordermill.llm.preferences import format_preferences
from ordermill.llm.ranked_search import search
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.tokens import resolve_tokenizer_path
from ordermill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ordermill.llm.workers import with_small_batches
from ordermill.scratch import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MAX_SEQUENCE_TOKENS = 4096
BATCH_TOKENS = 1 << 19

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

SHARDS = 16

SEARCH_RESULTS = 20

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    with missing_input_reported(f"{folder}/{name}.parquet") as path:
        return spark.read.parquet(path)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans (identifiers or terms revealing one) as ``kind:start:end``."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    identifier_kinds = [kind.name for kind in personal_data.IDENTIFIERS]
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        size(filter_spans(personal_data.TERM)).cast("long").alias("n_terms"),
    )


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render and mask the turns of each preference pair's prompt and two completions."""
    formatted = format_preferences(
        chosen, rejected, resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return formatted.select("*", "order.turn", "order.role").drop("order")


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page using :data:`URL_RULES`, falling back to the URL blocklist."""
    return classify_urls(pages, blocklist, URL_RULES)


@with_small_batches
def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source's thresholds."""
    return quality_rules.evaluate_quality(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outlying", ",").alias("outlying"),
    )


@with_small_batches
def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination and report each document's best-matching item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark)


@with_small_batches
def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    docs = read_table(spark, folder, "documents")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        simhash.as_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


@with_small_batches
def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into token sequences, each with a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    sequences = packing.decompose_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, MAX_SEQUENCE_TOKENS
    )
    digests = sequences.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.bucket_by_length(digests, BATCH_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = fit_classifier(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "saving",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, folder, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(materialize(digests), SHARDS).select(
        *digests.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


@with_small_batches
def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25 over the whole corpus."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search(docs, benchmark, SEARCH_RESULTS)


def manifest_audit(docs: DataFrame) -> DataFrame:
    """Report each document's Merkle proof and verify ``received_text`` against manifest ``text``."""
    fields = [
        "received_text" if name == "text" else name for name in manifest.DOCUMENT_FIELDS
    ]
    text_differs = ~col("received_text").eqNullSafe(col("text"))
    doc_manifest = manifest.build_manifest(
        docs, note=when(text_differs, manifest.leaf_digest(fields))
    )
    return manifest.verify(doc_manifest.proofs(), coalesce("note", "leaf")).select(
        col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        sha2(concat_proof_siblings(col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("key")
