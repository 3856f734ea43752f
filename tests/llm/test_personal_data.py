"""Tests for PII redaction. All addresses, numbers, names and diagnoses are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ordermill.llm import queries
from ordermill.llm.personal_data import (
    PrivacyRules,
    find_disclosing_terms,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.plans import uses_python_workers
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows, total_of

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(value):
    doubled = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(doubled) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_identifiers(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_identifier_spans(spans):
    return [(span.kind, span.start, span.end) for span in spans if span.kind != "term"]


def test_sample_data_matches_reference(spark, sample_data):
    spans_df = queries.personal_data_spans(spark, str(sample_data / "sf0.01"))
    assert not uses_python_workers(spans_df)
    rows_by_id = {row.doc_id: row for row in spans_df.collect()}
    for doc in read_sample_table(sample_data, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_identifiers(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_fuzzed_and_long_texts_match_reference_patterns(corpus):
    rng = random.Random(1)
    fragments = [
        *"+.@-_ ()a0😀\n",
        "1.2",
        "255",
        "256",
        "007",
        "x.y",
        "a@b.c",
        "+15550100199",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 40 + "1.2.3.4",
    ]
    texts += ["7 " * 30_000]
    texts += ["a@b" + ".c" * 30_000, "😀 " + "at 10.0.0.1 or q@r.st, " * 10_000]
    spans_by_id = collect_as_dict(
        find_personal_data(corpus(make_documents(texts))), "doc_id", "spans"
    )
    for doc_id, text in enumerate(texts):
        assert get_identifier_spans(spans_by_id[doc_id]) == reference_identifiers(text)


def test_redacts_identifiers_and_handles_edge_cases(corpus):
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        ("😀 a@b.org, 10.0.0.1 or +1 (555) 010-0199.", "😀 [EMAIL], [IP] or [PHONE]."),
        (
            f"{CARD_NUMBER}; 4111 1111 1111 1112; 1.2.3.256",
            "[CARD]; 4111 1111 1111 1112; 1.2.3.256",
        ),
        (f"x10.0.0.1@b.org {CARD_NUMBER}@c.org!", "[EMAIL] [CARD][EMAIL]!"),
        ("é" * 1020 + " q@r.st " + "ü" * 3000, "é" * 1020 + " [EMAIL] " + "ü" * 3000),
        ("w" * 200_000 + " @", "w" * 200_000 + " @"),
    ]
    rows = [
        (n % 3 or None, original, None, None) for n, (original, _) in enumerate(cases)
    ]
    docs_df = with_conflicting_columns(corpus(rows * 2))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "_spans") == sort_rows(
        [(n % 3 or None, expected, "_spans") for n, (_, expected) in enumerate(cases)]
        * 2
    )


def make_clinical_corpus():
    """Build four notes on a patient, a remark that re-identifies them, and unrelated documents."""
    notes = [
        f"{generate_text(30, n)} note: Zorbitis of Quillfeather, mail pat@example.org {generate_text(30, 50 + n)}"
        for n in range(4)
    ]
    duplicates = ["A singular word beside copy@example.org here"] * 5
    background = [
        f"note: mail of {generate_text(20, n)} illness" + " rash" * (n < 2)
        for n in range(190)
    ]
    return make_documents([*notes, "Ask QUILLFEATHER.", *duplicates, *background])


def test_disclosure_is_pmi_normalized_by_information_content(corpus):
    terms_df = find_disclosing_terms(
        corpus(make_clinical_corpus()), PrivacyRules(max_disclosure=0.01)
    )
    disclosure = collect_as_dict(terms_df, "term", "disclosure")
    information_content = math.log(200 / 4)
    assert disclosure["zorbitis"] == pytest.approx(1)
    assert disclosure["quillfeather"] == pytest.approx(
        math.log(4 / 5 / (4 / 200)) / information_content
    )
    assert "singular" not in disclosure and "note" not in disclosure


def test_generalizes_or_redacts_disclosing_terms(corpus, tables, without_broadcasts):
    hypernyms = [
        ("Zorbitis", name) for name in ("rash", "illness", "note", "unseen", None)
    ]
    taxonomy_df = tables.of(hypernyms, "term string, broader string")
    rows = make_clinical_corpus()
    texts = collect_as_dict(
        redact_personal_data(corpus(rows), broader_terms=taxonomy_df), "doc_id", "text"
    )
    assert all(
        " note: illness of [REDACTED], mail [EMAIL] " in texts[n] for n in range(4)
    )
    assert (
        texts[4] == "Ask [REDACTED]."
        and texts[5] == "A singular word beside [EMAIL] here"
    )
    assert all(texts[doc_id] == text for doc_id, text, _, _ in rows[10:])


def make_near_duplicates(passage, count, seed):
    """Return copies of a passage, each with one word replaced outside the middle three."""
    words, rng = passage.split(), random.Random(seed)
    positions = [pos for pos in range(len(words)) if abs(pos - len(words) // 2) > 1]
    edits = ((rng.choice(positions), generate_text(1, seed + n)) for n in range(count))
    return [" ".join([*words[:pos], word, *words[pos + 1 :]]) for pos, word in edits]


def test_near_duplicates_count_as_one_context(corpus, without_broadcasts):
    def make_passage(term, address, seed):
        return f"{generate_text(12, seed)} {term} {address} here {generate_text(12, seed + 1)}"

    texts = ["Wimbrel and Quillfeather, in a clean document."]
    texts += make_near_duplicates(
        make_passage("Wimbrel", "one@example.org", 1000), 400, seed=0
    )
    for seed, num_copies in [(2000, 300), (3000, 3), (4000, 1)]:
        texts += make_near_duplicates(
            make_passage("Quillfeather", "three@example.org", seed), num_copies, seed
        )
    docs_df = corpus(
        make_documents([*texts, *(generate_text(20, n) for n in range(500))])
    )
    assert collect_as_dict(redact_personal_data(docs_df), "doc_id", "text")[0] == (
        "Wimbrel and [REDACTED], in a clean document."
    )


def test_cooccurrence_ignores_distance_from_identifier(corpus):
    letters = [
        f"Quillfeather {generate_text(300, n)} pat@example.org" for n in range(4)
    ]
    # Drafts of one letter that differ only around the address are not independent contexts.
    drafts = [
        f"Wimbrel {generate_text(300, 9)} {generate_text(25, 10 + n)} one@example.org"
        for n in range(5)
    ]
    texts = [*letters, letters[0], "Ask Quillfeather.", *drafts]
    docs_df = corpus(
        make_documents([*texts, *(generate_text(200, n) for n in range(100, 489))])
    )
    disclosure = collect_as_dict(find_disclosing_terms(docs_df), "term", "disclosure")
    assert disclosure["quillfeather"] == pytest.approx(
        1 + math.log(5 / 6) / math.log(400 / 5)
    )
    assert "wimbrel" not in disclosure


def test_distinct_documents_with_same_signature_are_separate_contexts(corpus):
    signature = (
        "Best regards, Ada Vexley, Head of Oncology, Mirthwick Clinic, ada@example.org"
    )
    letters = [
        f"{generate_text(60, n)} Thank you for your time. {signature}"
        for n in range(40)
    ]
    background = [
        f"Best regards, head of {generate_text(60, n)}" for n in range(100, 400)
    ]
    redacted_df = redact_personal_data(corpus(make_documents([*letters, *background])))
    actual = collect_as_dict(redacted_df, "doc_id", "text")
    expected_suffix = "regards, [REDACTED] [REDACTED], Head of [REDACTED], [REDACTED] [REDACTED], [EMAIL]"
    assert all(actual[n].endswith(expected_suffix) for n in range(40))
    assert [actual[40 + n] for n in range(300)] == background


def test_term_in_one_near_duplicate_per_cluster_counts_for_each_cluster(corpus):
    texts = []
    for seed in (1000, 2000, 3000):
        copies = make_near_duplicates(
            f"{generate_text(20, seed)} pat@example.org {generate_text(20, seed + 1)}",
            30,
            seed,
        )
        texts += [*copies, copies[0].replace("pat@", "Quillfeather pat@")]
    docs_df = corpus(
        make_documents([*texts, *(generate_text(20, n) for n in range(300))])
    )
    assert collect_as_dict(find_disclosing_terms(docs_df), "term", "disclosure")[
        "quillfeather"
    ] == pytest.approx(1)


def reference_origins(texts):
    """Map each text to the rank, in Spark hash order, of the text introducing most of its trigrams."""
    first_seen, origins = {}, {}
    for rank, text in enumerate(
        sorted(texts, key=lambda text: xxh64_intdigest(text, 42) ^ 2**63)
    ):
        terms = re.findall(r"\w+", text.lower())
        trigrams = set(zip(terms, terms[1:], terms[2:]))
        votes = Counter(first_seen.setdefault(trigram, rank) for trigram in trigrams)
        origins[text] = min(votes, key=lambda origin: (-votes[origin], origin))
    return origins


def reference_disclosure(texts, rules):
    """Return disclosing terms and their scores by checking every (entity, term) pair."""
    terms = {text: set(re.findall(r"\w+", text.lower())) for text in texts}
    entities = {
        text: {text[start:end].lower() for _, start, end in reference_identifiers(text)}
        for text in texts
    }
    doc_freqs = Counter(term for text in texts for term in terms[text])
    max_scores = {}
    for entity in set().union(*entities.values()):
        entity_texts = [text for text in texts if entity in entities[text]]
        origins, prior = reference_origins(set(entity_texts)), len(entity_texts) / len(
            texts
        )
        for term, doc_freq in doc_freqs.items():
            cooccurrences = [
                origins[text] for text in entity_texts if term in terms[text]
            ]
            if len(set(cooccurrences)) >= rules.min_contexts:
                score = math.log(len(cooccurrences) / doc_freq / prior) / -math.log(
                    prior
                )
                max_scores[term] = max(score, max_scores.get(term, score))
    return {
        term: score
        for term, score in max_scores.items()
        if score >= rules.max_disclosure
    }


@pytest.mark.parametrize(
    "rules", [PrivacyRules(), PrivacyRules([], 0.55, 2)], ids=["usual", "low"]
)
def test_disclosing_terms_match_brute_force_reference(corpus, rules):
    rng = random.Random(4)

    def make_mention(person):
        quasi_identifiers = [
            f"clue{person}x{n}" for n in range(4) if rng.random() < 0.7
        ]
        alias_emails = [f"twin{person}@example.org"] * (person % 3 == 0)
        return " ".join(
            [
                *quasi_identifiers,
                *[f"p{person}@example.org", *alias_emails] * (rng.random() < 0.75),
            ]
        )

    people_per_doc = (
        rng.choices(range(40), range(1, 41), k=rng.randrange(3)) for _ in range(400)
    )
    texts = [
        " ".join([generate_text(25, n), *map(make_mention, people)])
        for n, people in enumerate(people_per_doc)
    ]
    texts += [
        *texts[:30],
        *(f"{text} {suffix}" for text in texts[20:60] for suffix in "ab"),
    ]
    expected = reference_disclosure(texts, rules)
    actual = collect_as_dict(
        find_disclosing_terms(corpus(make_documents(texts)), rules),
        "term",
        "disclosure",
    )
    assert len(expected) > 50 and actual == pytest.approx(expected)


def test_io_scales_linearly_with_address_list_size(spark, corpus):
    def measure_write_amplification(num_addresses):
        staff_list = " ".join(
            f"name{n} at mail{n}@example.org" for n in range(num_addresses)
        )
        address_lists = [
            staff_list.replace(" at ", f" {word} ") for word in ("desk", "room", "team")
        ]
        docs_df = corpus(
            make_documents(
                [
                    *address_lists,
                    *(f"example org {generate_text(20, n)}" for n in range(50)),
                ]
            )
        )
        with total_of(spark, "shuffleWriteBytes", "outputBytes") as bytes_written:
            assert find_disclosing_terms(docs_df).count() == 2 * num_addresses
        return bytes_written() / sum(map(len, address_lists))

    assert (
        measure_write_amplification(5000) < 1.1 * measure_write_amplification(500) < 60
    )


def test_redacts_configured_names(corpus):
    texts = [
        f"{generate_text(9, n)} ADA Vexley of Mirthwick {generate_text(9, n + 9)}"
        for n in range(3)
    ]
    texts += [
        "ada vexleyson",
        *(f"of {generate_text(9, n)} ada" for n in range(100, 140)),
    ]
    redacted_df = redact_personal_data(
        corpus(make_documents(texts)), PrivacyRules(["Ada Vexley"])
    )
    actual = collect_as_dict(redacted_df, "doc_id", "text")
    assert " [NAME] of [REDACTED] " in actual[0] and actual[3] == texts[3]


def test_handles_empty_input(corpus):
    assert find_personal_data(corpus([])).isEmpty()
