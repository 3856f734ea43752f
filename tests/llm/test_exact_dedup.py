import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lower, spark_partition_id

from ordermill.llm import queries
from ordermill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, total_of

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        digest = hashlib.sha256(
            re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        ).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return sort_rows(
        (member[-1], min(members)[-1], len(members), rank == 0, digest)
        for digest, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_sample_data_matches_reference(spark, sample_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_data, "documents")
    ]
    actual = collect_sorted_rows(
        queries.duplicate_texts(spark, str(sample_data / "sf0.01")), *COLUMNS
    )
    assert actual == reference_exact_dedup(docs) and not all(
        is_kept for _, _, _, is_kept, _ in actual
    )


def test_handles_edge_cases_and_ties(corpus, without_broadcasts):
    long_text = generate_text(200_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\tb",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        long_text,
        long_text + ".",
    ]
    rows = [
        *make_documents(texts),
        *make_documents(texts[:5]),
        *make_documents([long_text + " "], first_id=100),
    ]
    rows += [
        (None, text, None, None) for text in ("a b", "alone", "alone", "T w o words")
    ]
    docs_df = with_conflicting_columns(corpus(rows))
    expected = reference_exact_dedup(rows)
    assert collect_sorted_rows(find_exact_duplicates(docs_df), *COLUMNS) == expected
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [
        row[0]
        for row in reference_exact_dedup(
            collect_sorted_rows(deduped_df, "doc_id", "text")
        )
    ] == [doc_id for doc_id, _, _, is_kept, _ in expected if is_kept]


@pytest.mark.parametrize(
    ("filter_bytes", "low", "high"), [(1 << 20, 0, 300), (1, 30_000, 36_000)]
)
def test_shuffles_only_candidate_duplicates(
    spark, as_on_large_data, filter_bytes, low, high
):
    # A third of the rows share one text, and 2,000 duplicate pairs span distant partitions.
    text_expr = (
        "CASE WHEN id < 20000 THEN 0 WHEN id >= 58000 THEN id - 38000 ELSE id END"
    )
    docs_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id AS doc_id", f"string({text_expr}) text"
    )
    with total_of(spark, "shuffleWriteRecords") as shuffled_records:
        result = find_exact_duplicates(docs_df, filter_bytes=filter_bytes)
        result = (
            result.withColumn("task", spark_partition_id())
            .drop("key")
            .toArrow()
            .to_pandas()
        )
    assert result.group_size.value_counts().to_dict() == {
        20_000: 20_000,
        2: 4000,
        1: 36_000,
    }
    assert result.kept.sum() == 1 + 2000 + 36_000
    false_positives = (result.possibly_repeated & (result.group_size == 1)).sum()
    assert low <= false_positives <= high
    # A row in a small group costs three shuffle records: the row, its group and the group's result.
    assert shuffled_records() < 20_000 + 3 * (4000 + false_positives) + 500
    assert result[result.group_size > 2].task.value_counts().max() < 8000


def test_supports_custom_normalization(corpus):
    docs_df = corpus(make_documents(["a b", "A B", "ab"]))
    assert collect_sorted_rows(drop_exact_duplicates(docs_df, lower), "doc_id") == [
        (0,),
        (2,),
    ]


def test_handles_empty_input(corpus):
    assert (
        drop_exact_duplicates(corpus([])).isEmpty()
        and find_exact_duplicates(corpus([])).isEmpty()
    )
