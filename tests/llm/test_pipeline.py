"""Corpus pipeline tests. The documents, benchmark item and email address are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm.tokens import resolve_tokenizer_path
from ordermill.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, write_parquet

BENCHMARK_ITEM = generate_text(30, 999)


def write_corpus(corpus_dir, rows):
    rows_with_length = [(*row, len(row[1] or "")) for row in rows]
    write_parquet(
        corpus_dir / "documents.parquet", rows_with_length, f"{SCHEMA}, n_chars long"
    )
    write_parquet(
        corpus_dir / "benchmark.parquet",
        [(1, BENCHMARK_ITEM)],
        "item_id long, text string",
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [
        generate_text(9000 if seed == 0 else 80, seed) for seed in range(120)
    ]
    dirty_texts = {
        200: " ".join(f"{word}$$$" for word in generate_text(80, 200).split()),
        201: clean_texts[1],
        202: clean_texts[0] + " end",
        203: f"{generate_text(60, 203)} {BENCHMARK_ITEM} {generate_text(60, 204)}",
        204: f"{generate_text(60, 205)} write to someone@example.org",
    }
    rows = [
        *make_documents(clean_texts),
        *make_documents(clean_texts[:3]),
        *make_documents(dirty_texts.values(), None, None, first_id=200),
        *make_documents(EDGE_CASE_TEXTS, first_id=300),
        (None, generate_text(80, 400), "en", "web"),
    ]
    corpus_dir = write_corpus(tmp_path, rows)
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage[0] == [
        None,
        0,
        0,
        1,
        1,
        2,
        2,
        *range(3, 120),
        201,
        202,
        203,
        204,
    ]
    assert doc_ids_by_stage[1] == [None, *range(120), 203, 204]
    assert doc_ids_by_stage[2] == doc_ids_by_stage[3] == [None, *range(120), 204]

    expected_texts = {**dict(enumerate(clean_texts)), None: rows[-1][1]}
    expected_texts[204] = dirty_texts[204].replace("someone@example.org", "[EMAIL]")
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    token_ids = {doc_id: [] for doc_id in expected_texts}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .orderBy("start")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


EDGE_CASE_CORPUS = [
    *EDGE_CASE_TEXTS,
    generate_text(100_000, 1),
    generate_text(80, 2),
    generate_text(80, 3),
]
EDGE_CASE_ROWS = [
    *make_documents(EDGE_CASE_CORPUS[:-1], None, None),
    (len(EDGE_CASE_CORPUS) - 2, EDGE_CASE_CORPUS[-1], None, None),
] * 2
EDGE_CASE_ROWS += [(None, generate_text(80, 4), None, None)]

# Expected output of each filtering stage for the edge-case rows. The first three texts have no words.
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [row for row in EDGE_CASE_ROWS if row[1] not in EDGE_CASE_TEXTS],
    "near_dedup": [
        row for row in set(EDGE_CASE_ROWS) if row[1] not in EDGE_CASE_TEXTS[1:3]
    ],
    "decontamination": EDGE_CASE_ROWS,
    "personal_data": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(
    spark, corpus, tmp_path, without_broadcasts, name
):
    docs_df = with_conflicting_columns(corpus(EDGE_CASE_ROWS))
    original_conf = spark.conf.getAll
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path, [])
    )
    assert spark.conf.getAll == original_conf
    if name in EXPECTED_ROWS_BY_STAGE:
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(result_df, *docs_df.columns[:4]) == sort_rows(
            EXPECTED_ROWS_BY_STAGE[name]
        )
    else:
        assert collect_sorted_rows(
            result_df.filter("start = 0"), "doc_id"
        ) == collect_sorted_rows(docs_df, "doc_id")


def test_run_cleans_up_intermediate_text_after_packing(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, make_documents(generate_text(80, seed) for seed in range(20))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, corpus_dir).filter("start = 0").count() == 20
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    stored_columns = {name for file in new_files for name in pq.read_schema(file).names}
    assert "ids" in stored_columns and not stored_columns & {"text", "key", "terms"}
