"""Check token counts, IDs and packed sequences against the tokenizers library run on full texts."""

import random
import string
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermill.llm import packing, queries
from ordermill.llm.packing import pack_documents
from ordermill.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_words,
)
from ordermill.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.plans import get_executed_plan
from tests.support import sort_rows, collect_sorted_rows, total_of

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\u0301'<.1aZΣİé漢😀",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>"),
]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def assert_matches_reference_tokenizer(path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices("aaaeéß..!-  \n", k=rng.randrange(60))) for _ in range(3000)
    ]
    texts += [
        f"{c}{c} A{c}\n{c}Σ{rng.choice(string.punctuation)}."
        for c in map(chr, range(0x600))
    ]
    expected = reference_token_ids(path, texts)
    encoder = Encoder(path)
    counter = TokenCounter(path)
    for start in (0, 7):
        token_ids, offsets = encoder.encode(pa.array(texts)[start:])
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected[start:]
        assert counter.count(pa.array(texts)[start:]).tolist() == list(
            map(len, expected[start:])
        )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_word_splitting_preserves_token_ids(name):
    encoder = Encoder(resolve_tokenizer_path(name))
    assert encoder.pairs is not None
    assert_matches_reference_tokenizer(resolve_tokenizer_path(name))
    for blank_texts in ([], [""], [" "]):
        token_ids, offsets = encoder.encode(pa.array(blank_texts, pa.string()))
        assert len(offsets) == len(blank_texts) + 1 and offsets[-1] == len(token_ids)


def test_falls_back_to_full_text_when_tokens_can_span_words(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    assert_matches_reference_tokenizer(str(tmp_path / "other.json"))


def test_single_token_words_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_words(tokenizer) == set(vocabulary) - {"abc"}


def test_sample_token_counts_match_reference(spark, sample_data):
    docs = read_sample_table(sample_data, "documents")
    reference_ids = reference_token_ids(
        resolve_tokenizer_path(BYTE_LEVEL), [doc["text"] for doc in docs]
    )
    counts_df = queries.token_counts(spark, str(sample_data / "sf0.01"))
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        (doc["doc_id"], len(doc["text"].encode()), len(token_ids), len(token_ids) > 512)
        for doc, token_ids in zip(docs, reference_ids)
    ]


def test_edge_case_token_counts_match_reference(corpus):
    rows = [
        *make_documents([*EDGE_CASE_TEXTS, generate_text(400_000, 1)]),
        *[(None, "a b", None, None)] * 2,
    ]
    path = resolve_tokenizer_path(BYTE_LEVEL)
    texts = [row[1] or "" for row in rows]
    assert collect_sorted_rows(
        count_tokens(with_conflicting_columns(corpus(rows)), path)
    ) == sort_rows(
        (row[0], len(text.encode()), len(token_ids))
        for row, text, token_ids in zip(rows, texts, reference_token_ids(path, texts))
    )
    assert count_tokens(corpus([]), path).isEmpty()


def test_sample_packing_matches_reference(spark, sample_data):
    docs = read_sample_table(sample_data, "documents")
    reference_ids = reference_token_ids(
        resolve_tokenizer_path(WORD_LEVEL), [doc["text"] for doc in docs]
    )
    expected = []
    for doc, token_ids in zip(docs, reference_ids):
        token_ids, start = [*token_ids, 2], 0
        while start < len(token_ids):
            length = min(4096, 1 << (len(token_ids) - start).bit_length() - 1)
            checksum = zlib.crc32(
                struct.pack(f"<{length}I", *token_ids[start : start + length])
            )
            expected.append((doc["doc_id"], start, length, checksum, len(token_ids), 0))
            start += length
    pieces = queries.packed_pieces(spark, str(sample_data / "sf0.01")).collect()
    assert sorted((*piece[:5], piece.offset) for piece in pieces) == expected
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))


def test_packing_round_trips_edge_cases_and_fills_batches(corpus, without_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n_words for n_words in (62, 63, 64, 127)),
        generate_text(20_000, 2),
    ]
    path = resolve_tokenizer_path(WORD_LEVEL)
    docs_df = with_conflicting_columns(
        corpus([*make_documents(texts), *[(None, "a b", None, None)] * 2])
    )
    pieces = pack_documents(docs_df, path, 2, max_length=64, batch_tokens=256).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert len(tokens_by_doc.pop(None)) == 6
    expected = reference_token_ids(path, [text or "" for text in texts])
    assert tokens_by_doc == {
        doc_id: [*token_ids, 2] for doc_id, token_ids in enumerate(expected)
    }

    pieces.sort(key=lambda piece: piece.sequence_id)
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))
    assert [piece.length for piece in pieces] == sorted(
        (p.length for p in pieces), reverse=True
    )
    batch_sizes = Counter((piece.length, piece.batch) for piece in pieces)
    assert all(
        n * length == 256
        for (length, batch), n in batch_sizes.items()
        if (length, batch + 1) in batch_sizes
    )


def test_packing_avoids_token_id_shuffle_and_samples_batches_across_input(
    spark, corpus, monkeypatch
):
    # All rows share a doc_id, so they can only be identified by their position in the input.
    docs_df = corpus(
        [(1, generate_text(100 + seed, seed), None, None) for seed in range(300)]
    )

    def pack_and_collect():
        return pack_documents(
            docs_df, resolve_tokenizer_path(WORD_LEVEL), 2, 64, 1024
        ).collect()

    with total_of(spark, "shuffleWriteBytes") as get_shuffle_bytes:
        pieces = pack_and_collect()
    assert get_shuffle_bytes() < sum(len(piece.ids) for piece in pieces) / 50
    doc_lengths = [
        piece.doc_tokens for piece in pieces if (piece.length, piece.batch) == (64, 0)
    ]
    assert len(set(doc_lengths)) > 12 and max(doc_lengths) > 2 * min(doc_lengths)
    monkeypatch.setattr(packing, "BROADCAST_TASKS", 0)
    assert sorted(pack_and_collect()) == sorted(pieces)


def test_packing_handles_empty_input_and_rejects_invalid_max_length(corpus):
    path = resolve_tokenizer_path(WORD_LEVEL)
    assert pack_documents(corpus([]), path, 2).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(corpus([]), path, 2, max_length=1000)
