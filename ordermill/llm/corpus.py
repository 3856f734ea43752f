"""Shared helpers for corpus DataFrames, which have ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, count, lit, struct, xxhash64

from ordermill.llm.joins import join_on_key
from ordermill.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return the key for joining results back to documents, so results need not carry the text.

    The text hash distinguishes rows with duplicate or null ids.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose :func:`document_key` matches a ``key`` in ``exclusions``."""
    return join_on_key(docs, document_key(), exclusions.select("key"), "left_anti")


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one document per group, using the ``key`` and ``kept`` columns of ``members``."""
    key_stats = members.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    retained_duplicate_keys = duplicate_keys.filter("kept").select("key")
    if retained_duplicate_keys.isEmpty():
        return unique_docs
    # Rows with identical id and text share a key, so only these need a shuffle to deduplicate.
    duplicate_docs = join_on_key(
        docs, document_key(), retained_duplicate_keys, "left_semi"
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))
