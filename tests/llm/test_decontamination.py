"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.decontamination import (
    LeakRules,
    build_index,
    decontaminate,
    find_leaks,
    flag_leaks,
    find_unsearchable_items,
)
from ordermill.llm.wand import PostingLists
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def embed_passage(passage, prefix_words=200, seed=0):
    return f"{generate_text(prefix_words, 1000 + seed)} {passage} {generate_text(150, 2000 + seed)}"


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    term_mask = rng.random((60, 400)) < np.linspace(0.02, 0.6, 60)[:, None]
    weights = rng.pareto(3, (60, 400)) * term_mask
    terms, items = np.nonzero(weights)
    postings = PostingLists(terms, items, weights[terms, items], block_size)
    for _ in range(200):
        query = rng.choice(60, rng.integers(0, 25), replace=False).tolist()
        threshold, scores = rng.uniform(0.5, 9), weights[query].sum(axis=0)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(postings.search(query, threshold)) == pytest.approx(expected)
        batch_results = postings.search_all(
            np.zeros(len(query), int), np.array(query, int), threshold
        )
        assert {item: score for _, item, score in batch_results} == pytest.approx(
            expected
        )


def test_weights_are_bm25_normalized_by_question_score(tables):
    texts = ["a b c d", "A, b! a b x y z w", "q"]
    _, postings = build_index(
        tables.of(enumerate(texts), ITEM_SCHEMA), LeakRules(min_words=4)
    )
    item_tokens = [
        text.lower().replace(",", "").replace("!", "").split() for text in texts[:2]
    ]
    bigram_counts = [Counter(zip(tokens, tokens[1:])) for tokens in item_tokens]
    expected = {}
    for item, counts, tokens, question_len in zip(
        (0, 4), bigram_counts, item_tokens, (3, 6)
    ):
        scores = {}
        for term, tf in counts.items():
            doc_freq = sum(term in other for other in bigram_counts)
            length_norm = 0.25 + 0.75 * (len(tokens) - 1) / 5
            scores[term] = (
                math.log(1 + (2.5 - doc_freq) / (doc_freq + 0.5))
                * tf
                * 2.2
                / (tf + 1.2 * length_norm)
            )
        question_score = sum(
            scores[term] for term in set(zip(tokens, tokens[1:question_len]))
        )
        expected |= {
            (item, *term): score / question_score for term, score in scores.items()
        }
    actual = {
        (row.item, row.first, row.second): row.weight for row in postings.collect()
    }
    assert actual == pytest.approx(expected)


def test_sample_data_matches_substring_search(spark, sample_data):
    items = [
        " ".join(item["text"].split())
        for item in read_sample_table(sample_data, "benchmark")
    ]
    docs = read_sample_table(sample_data, "documents")
    texts = {doc["doc_id"]: " ".join(doc["text"].split()) for doc in docs}
    flags_df = queries.benchmark_leaks(spark, str(sample_data / "sf0.01"))
    counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated", "n_items") == [
        (doc_id, count > 0, count) for doc_id, count in counts.items()
    ]
    assert any(counts.values())


@pytest.mark.parametrize("shard_words", [1_000_000, 60])
def test_verifies_question_and_answer_overlap(corpus, tables, shard_words):
    question = generate_text(40, 1).split()
    answer = generate_text(10, 2).split()
    items = [
        ("long", " ".join(question), " ".join(answer)),
        ("short", "Which of these is the largest moon?", "Ganymede"),
        ("open", generate_text(20, 3), None),
        *((f"other {seed}", generate_text(20, seed), "yes") for seed in (4, 5)),
    ]
    edited = [*question[:20], "changed", *question[21:]]
    shuffled_chunks = [question[start : start + 4] for start in range(0, 40, 4)]
    random.Random(1).shuffle(shuffled_chunks)
    passages = [
        (" -- ".join(question + answer).upper(), "long"),
        (" ".join(edited + answer), "long"),
        (" ".join(question), "long"),
        (" ".join(question[:26] + answer), "long"),
        (" ".join(question[:26]), None),
        (" ".join(answer), None),
        (" gap ".join(map(" ".join, shuffled_chunks)) + " " + " ".join(answer), None),
        ("which of these is the largest moon: ganymede.", "short"),
        ("Which of these is the largest moon? Nobody knows.", None),
        (generate_text(20, 3), "open"),
    ]
    docs_df = corpus(
        make_documents(
            embed_passage(text, seed=n) for n, (text, _) in enumerate(passages)
        )
    )
    benchmark_df = tables.of(items, "item_id string, question string, answer string")
    leaks_df = find_leaks(docs_df, benchmark_df, LeakRules(shard_words=shard_words))
    expected = [(doc_id, item) for doc_id, (_, item) in enumerate(passages) if item]
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected
    overlaps = collect_sorted_rows(
        leaks_df, "doc_id", "question_overlap", "answer_overlap"
    )
    assert overlaps[:4] == [(0, 1, 1), (1, 39 / 40, 1), (2, 1, 0), (3, 26 / 40, 1)]


def test_detects_truncated_items_and_edited_short_items(corpus, tables):
    items = [generate_text(size, size).split() for size in (59, 15, 16)]
    leaked = [(0, items[0][:35]), (0, items[0][-36:]), (0, items[0][10:40])]
    for item in (1, 2):
        words = items[item]
        leaked += [
            (item, [*words[:pos], "changed", *words[pos + 1 :]])
            for pos in range(len(words))
        ]
    passages = [*(words for _, words in leaked), items[0][:25], items[1][:8]]
    docs_df = corpus(
        make_documents(
            embed_passage(" ".join(words), seed=n) for n, words in enumerate(passages)
        )
    )
    leaks_df = find_leaks(
        docs_df, tables.of(enumerate(map(" ".join, items)), ITEM_SCHEMA)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (n, item) for n, (item, _) in enumerate(leaked)
    ]


def words_by_hand(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def reference_is_contaminated(item, text):
    """Return whether any text window meets a leak rule, without indexing, scoring or chunking."""
    question_len = math.ceil(0.75 * len(item))
    window_size = max(32, 2 * len(item))

    def find_shared_ngrams(part, size):
        size = min(size, len(part))
        item_ngrams, text_ngrams = (
            [words[n : n + size] for n in range(len(words))] for words in (part, text)
        )
        offsets = (
            (pos, n)
            for pos, ngram in enumerate(text_ngrams)
            if ngram in item_ngrams
            for n in range(len(item_ngrams))
        )
        return [
            (pos, n, size)
            for pos, n in offsets
            if text_ngrams[pos] == item_ngrams[n] and len(item_ngrams[n]) == size
        ]

    parts = [(item[:question_len], 5), (item[question_len:], 5), (item, 5), (item, 30)]
    matches_by_part = [find_shared_ngrams(*part) for part in parts]
    for start in range(len(text) if any(matches_by_part) and len(item) >= 8 else 0):
        in_window = (
            [m for m in matches if start <= m[0] <= start + window_size - m[2]]
            for matches in matches_by_part
        )
        question_hits, answer_hits, item_hits, verbatim_hits = (
            len({n + step for _, n, size in matches for step in range(size)})
            for matches in in_window
        )
        if (
            (
                2 * question_hits >= question_len
                and 2 * answer_hits >= len(item) - question_len
                and question_hits + answer_hits >= 8
            )
            or (10 * question_hits >= 8 * question_len and question_hits >= 13)
            or (10 * item_hits >= 6 * len(item) and item_hits >= 10)
            or verbatim_hits
        ):
            return True
    return False


def fragment_words(words, rng):
    """Return a random subset of chunks from ``words``, interleaved with filler words."""
    keep_prob = rng.uniform(0.55, 1)
    chunk_limit = rng.choice([9, 15, 40])
    gap_limit = rng.choice([2, 2, 20])
    chunks, start = [], 0
    while start < len(words):
        size = rng.randrange(4, chunk_limit)
        chunks += [words[start : start + size]] * (rng.random() < keep_prob)
        chunks.append(generate_text(rng.randrange(gap_limit), rng.random()).split())
        start += size
    return " ".join(word for chunk in chunks for word in chunk)


CHINESE_TEXT = "下列哪一颗卫星是太阳系中最大的？答案是木卫三。"
CODE_SNIPPET = "def area(a, b, c): return f(a, b, c) * g(a + b, c - 1)"


@pytest.fixture(scope="module")
def borderline():
    """Return benchmark items, texts with varying overlap, and the expected (doc, item) leaks."""
    rng = random.Random(5)
    items = [
        generate_text(200, 1),
        CHINESE_TEXT,
        CODE_SNIPPET,
        "of the",
        generate_text(1000, 2),
        "ba ba de " * 9,
    ]
    items += [generate_text(size, size) for size in (8, 9, 12, 16, 17, 30, 32, 33, 60)]
    # These items share half of their words, so the shared terms get a low IDF weight.
    items += [
        f"{generate_text(20, 7)} {generate_text(20, 100 + seed)}" for seed in range(4)
    ]
    excerpt = " ".join(items[0].split()[70:125])
    passages = [
        excerpt,
        CHINESE_TEXT,
        CODE_SNIPPET.replace(", ", ","),
        "one of the few",
    ]
    short_items = [words for words in map(words_by_hand, items) if len(words) <= 200]
    passages += [fragment_words(rng.choice(short_items), rng) for _ in range(400)]
    texts = [
        f"{generate_text(rng.randrange(70), -n)} {text} end"
        for n, text in enumerate(passages, 9999)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(map(words_by_hand, texts))
        for item_id, item in enumerate(map(words_by_hand, items))
        if reference_is_contaminated(item, text)
    ]
    return items, texts, expected


@pytest.mark.parametrize("shard_words", [1_000_000, 150])
def test_leaks_match_brute_force_reference(corpus, tables, borderline, shard_words):
    items, texts, expected = borderline
    assert expected[:3] == [(0, 0), (1, 1), (2, 2)] and expected[3][0] > 3
    assert 100 < len(dict(expected)) < 320
    benchmark_df = tables.of(enumerate(items), ITEM_SCHEMA)
    rules = LeakRules(shard_words=shard_words)
    leaks_df = find_leaks(corpus(make_documents(texts)), benchmark_df, rules)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected


def test_breaks_ties_by_smallest_id_and_reports_short_items(corpus, tables, caplog):
    item = generate_text(30, 1)
    benchmark_df = tables.of(
        [(7, item), (3, item), (5, item), (1, "of the"), (2, None)], ITEM_SCHEMA
    )
    flags_df = flag_leaks(corpus(make_documents([f"one of the {item}"])), benchmark_df)
    assert collect_sorted_rows(flags_df, "n_items", "item_id") == [(3, 3)]
    assert "2 benchmark items are too short" in caplog.text
    assert collect_sorted_rows(find_unsearchable_items(benchmark_df)) == [
        (1, 2),
        (2, 0),
    ]


def test_detects_item_at_any_offset(corpus, tables):
    item = generate_text(40, 1)
    texts = [
        item,
        generate_text(200_000, 2) + " " + item,
        *(embed_passage(item, n, n) for n in range(85)),
    ]
    halves = [" ".join(item.split()[:18]), " ".join(item.split()[18:])]
    flags_df = flag_leaks(
        corpus(make_documents(texts + halves)), tables.of([(1, item)], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(flags_df.filter("NOT contaminated"), "doc_id") == [
        (87,),
        (88,),
    ]


def test_handles_edge_cases_in_corpus_and_benchmark(corpus, tables, without_broadcasts):
    item = generate_text(30, 1)
    benchmark_rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "!! ??"),
    ]
    clean_rows = [*make_documents(EDGE_CASE_TEXTS), *[(None, "fine", None, None)] * 2]
    leaked_rows = [
        (0, embed_passage(item), None, None),
        *[(None, item, None, None)] * 2,
    ]
    docs_df = with_conflicting_columns(corpus(clean_rows + leaked_rows))
    decontaminated_df = decontaminate(
        docs_df, with_conflicting_columns(tables.of(benchmark_rows, ITEM_SCHEMA))
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        decontaminated_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(clean_rows)


def test_handles_empty_input(corpus, tables):
    assert flag_leaks(
        corpus([]), tables.of([(1, generate_text(30, 1))], ITEM_SCHEMA)
    ).isEmpty()
    flags_df = flag_leaks(corpus(make_documents(["a b"])), tables.of([], ITEM_SCHEMA))
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated", "n_items") == [
        (0, False, 0)
    ]
