import random
import re
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ordermill.llm import queries, sketches
from ordermill.llm.quality_rules import (
    QualityRules,
    apply_thresholds,
    filter_quality,
    fit_thresholds,
    evaluate_quality,
    compute_quality_metrics,
    sketch_signals,
)
from ordermill.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        i + n
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_verdicts(rows):
    """Return whether each row passes using exact quartiles, or None if sketch error could flip it."""
    metrics = pd.DataFrame(
        [reference_base_metrics(text) for _, text, _, _ in rows], columns=BASE_COLUMNS
    )
    metrics["lang"], metrics["source"] = (
        list(map(repr, column)) for column in list(zip(*rows))[2:]
    )
    for name in ("ascii_uppercase", "punctuation"):
        metrics[name] = [
            sum(map((row[1] or "").count, getattr(string, name))) for row in rows
        ]
    trigrams_per_row = (
        list(zip(w, w[1:], w[2:]))
        for w in (WORD_PATTERN.findall(row[1] or "") for row in rows)
    )
    metrics["n_dup_runs"] = [
        len(trigrams) - len(set(trigrams)) for trigrams in trigrams_per_row
    ]
    non_empty = metrics[metrics.n_words > 0]
    signals = [(name, "n_words") for name in (*BASE_COLUMNS[1:4], "n_dup_runs")]
    signals += [("ascii_uppercase", "word_chars"), ("punctuation", "word_chars")]

    def smoothed_quantile(rates, probability):
        smoothed = np.quantile(rates, probability, method="inverted_cdf")
        for groups in (
            rates.groupby(non_empty.lang),
            rates.groupby([non_empty.lang, non_empty.source]),
        ):
            group_quantile = groups.transform(
                lambda group: np.quantile(group, probability, method="inverted_cdf")
            )
            group_size = groups.transform("size")
            smoothed = (group_size * group_quantile + 50 * smoothed) / (group_size + 50)
        return smoothed

    def passes_thresholds(tolerance):
        passes = ~non_empty.base_failed
        for name, denominator in signals:
            rates = (non_empty[name] + 1) / non_empty[denominator]
            log_q1 = np.log(smoothed_quantile(rates, 0.25))
            log_q3 = np.log(smoothed_quantile(rates, 0.75))
            margin = 1.5 * (log_q3 - log_q1) + tolerance
            passes &= np.sqrt(non_empty[name]) - 1 <= np.sqrt(
                np.exp(log_q3 + margin) * non_empty[denominator]
            )
            if name == "word_chars":
                passes &= np.sqrt(non_empty[name]) + 1 >= np.sqrt(
                    np.exp(log_q1 - margin) * non_empty[denominator]
                )
        return passes.reindex(metrics.index, fill_value=False)

    # A threshold weights one quartile by 2.5 and the other by 1.5, so sketch error grows up to 4x.
    max_error = -4 * np.log(1 - sketches.RELATIVE_ERROR)
    return [
        strict if strict == lenient else None
        for strict, lenient in zip(
            passes_thresholds(-max_error), passes_thresholds(max_error)
        )
    ]


def with_symbols(seed):
    """Generate text with a symbol rate that is normal only for source code."""
    words = generate_text(90, seed).split()
    return " ".join(f"{word} |" if n % 3 else word for n, word in enumerate(words))


def test_sample_metrics_match_reference_and_verdicts_match_labels(spark, sample_data):
    verdicts_df = queries.quality_verdicts(spark, str(sample_data / "sf0.01"))
    verdicts = {row.doc_id: row for row in verdicts_df.collect()}
    for doc in read_sample_table(sample_data, "documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_base_metrics(doc["text"])
    docs = [
        tuple(doc.values())[:4] for doc in read_sample_table(sample_data, "documents")
    ]
    expected = reference_verdicts(docs)
    assert all(
        should_keep in (None, verdicts[doc[0]].kept)
        for doc, should_keep in zip(docs, expected)
    )
    assert expected.count(None) < len(docs) / 100
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labels = read_sample_table(sample_data, "labels")
    labels = [(verdicts[row["doc_id"]], row["quality"]) for row in labels]
    assert (
        np.mean([row.kept == label for row, label in labels if not row.base_failed])
        > 0.99
    )


def test_edge_case_metrics_match_reference(corpus):
    repetitive_text = " ".join(["a b c"] * 2 + [f"x{n} a b c" for n in range(8)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a\r\na\n\n \n \na\n#<",
        generate_text(200_000, 1).replace("\n", ""),
    ]
    texts += [
        " ".join(map(str, range(n_words))) + " " + repetitive_text
        for n_words in (11, 12, 21, 22)
    ]
    rows = [*make_documents(texts), *[(None, "a", None, None)] * 2]
    verdicts_df = evaluate_quality(with_conflicting_columns(corpus(rows)))
    assert collect_sorted_rows(
        verdicts_df, "doc_id", *BASE_COLUMNS, "kept"
    ) == sort_rows(
        (row[0], *reference_base_metrics(row[1]), should_keep)
        for row, should_keep in zip(rows, reference_verdicts(rows))
    )


def test_thresholds_are_fitted_per_group_with_fallback(corpus, without_broadcasts):
    rows = [
        *make_documents((generate_text(90, seed) for seed in range(200)), "en", "web"),
        *make_documents(map(with_symbols, range(30)), "en", "code", first_id=200),
        *make_documents(map(with_symbols, range(30)), None, None, first_id=300),
        *make_documents([generate_text(90, 0)] * 100, "en", "mirror", first_id=400),
        (1000, with_symbols(1000), "en", "web"),
        (1001, with_symbols(1001), "en", "tiny"),
        (1002, with_symbols(1002), None, "tiny"),
        (1003, with_symbols(1003), "xx", "tiny"),
        (1004, generate_text(90, 1004), "en", "mirror"),
        (1005, generate_text(90, 1005).upper(), "en", "code"),
    ]
    verdicts_df = evaluate_quality(corpus(rows), QualityRules(prior_documents=3))
    outlier_signals = collect_as_dict(
        verdicts_df.where(~col("kept")), "doc_id", "outlying"
    )
    assert set(outlier_signals) == {1000, 1001, 1003, 1005}
    assert "symbols" in outlier_signals[1000] and "capitals" in outlier_signals[1005]


def test_thresholds_scale_with_group_spread_and_vary_smoothly_with_size(corpus):
    def make_group(source, symbol_counts):
        return make_documents(
            (generate_text(100, 0) + "#" * count for count in symbol_counts),
            "en",
            source,
        )

    rows = make_group("plain", [0] * 3000)
    rows += make_group("narrow", [38, 39, 41, 42] * 100) + make_group(
        "wide", [20, 30, 60, 80] * 100
    )
    rows += (
        make_group("hundred", [80] * 100)
        + make_group("one less", [80] * 99)
        + make_group("few", [80] * 5)
    )
    sketches_df = materialize(sketch_signals(compute_quality_metrics(corpus(rows))))

    def collect_upper_bounds(thresholds_df):
        return collect_as_dict(
            thresholds_df.where("group.depth = 2"),
            "group.source",
            "bounds.symbols.high",
        )

    unsmoothed = collect_upper_bounds(
        fit_thresholds(sketches_df, QualityRules(prior_documents=0))
    )
    assert unsmoothed["narrow"] == pytest.approx(0.42 * (42 / 39) ** 1.5, rel=0.04)
    assert unsmoothed["wide"] == pytest.approx(0.61 * (61 / 21) ** 1.5, rel=0.04)
    smoothed = collect_upper_bounds(
        thresholds_df := materialize(fit_thresholds(sketches_df))
    )
    assert smoothed["one less"] == pytest.approx(smoothed["hundred"], rel=0.02)
    assert smoothed["few"] != pytest.approx(smoothed["hundred"], rel=0.5)

    unseen_df = compute_quality_metrics(
        corpus(
            [
                (1, generate_text(100, 0).upper(), "en", "new"),
                (2, generate_text(100, 0), "xx", ""),
            ]
        )
    )
    assert collect_as_dict(
        apply_thresholds(unseen_df, thresholds_df), "key.doc_id", "kept"
    ) == {1: False, 2: True}


def test_filter_preserves_columns_and_evaluates_rows_by_text(corpus):
    valid_text = generate_text(90, 1)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
    ]
    docs_df = with_conflicting_columns(corpus([(*row, None, None) for row in rows]))
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]
    assert filter_quality(corpus([])).isEmpty()


def test_merged_sketches_match_single_sketch_and_meet_error_bound(tables):
    rng = random.Random(1)
    values = [0.0] * 500 + [rng.lognormvariate(0, 3) for _ in range(4500)]
    values_df = tables.of(
        [(0, n % 7, x) for n, x in enumerate(values)], "one int, part int, x double"
    )
    merged_df = sketches.merge(
        sketches.build_sketches(values_df, ["one", "part"], col("x")), ["one"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        sketches.build_sketches(values_df, ["one"], col("x"))
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged_df, ["one"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=sketches.RELATIVE_ERROR, abs=1e-8
        )
