"""N-gram overlap rules for detecting leaked benchmark items, and the minimum overlap they imply."""

import math
from dataclasses import dataclass

import numpy as np

_MIN_WINDOW_WORDS = 32


def _min_words_for_fraction(fraction: float, words: int) -> int:
    """Return ``fraction`` of ``words`` rounded up, allowing for floating-point error."""
    return math.ceil(fraction * words - 1e-9)


class _NgramMatches:
    """The positions in a passage of word n-grams shared with part of an item."""

    def __init__(self, part: list[int], passage: list[int], ngram_size: int):
        self.size = min(ngram_size, len(part))
        ngram_ids = {}
        part_ngrams, passage_ngrams = (
            zip(*(words[n:] for n in range(self.size))) for words in (part, passage)
        )
        self._own = np.array(
            [ngram_ids.setdefault(ngram, len(ngram_ids)) for ngram in part_ngrams], int
        )
        self._found = np.array(
            [ngram_ids.get(ngram, -1) for ngram in passage_ngrams], int
        )
        self.starts = np.flatnonzero(self._found >= 0)

    def covered(self, start: int, end: int) -> int:
        """Count the part's words covered by n-grams that occur in ``passage[start:end]``."""
        if not len(self.starts):
            return 0
        is_matched = np.isin(self._own, self._found[start : end - self.size + 1])
        return np.count_nonzero(np.convolve(is_matched, np.ones(self.size, bool)))


@dataclass(frozen=True)
class LeakRules:
    """Leak thresholds. A document leaks an item if any window twice the item's length meets a rule.

    Attributes:
        run_words: N-gram size used to measure overlap. A shorter part must match in full.
        min_overlap: Flag a leak if this fraction of both the question and the answer overlaps,
            totalling at least ``min_words`` words.
        min_words: Minimum match length. Shorter items are indistinguishable from ordinary text.
        question_overlap: Flag a leak even without the answer if this fraction of the question
            overlaps, totalling at least ``question_words`` words.
        item_overlap: Flag a leak if this fraction of the item's words overlaps, in any part of the
            item, totalling at least ``item_words`` words.
        verbatim_words: Flag a leak if this many consecutive words match.
        shard_words: Maximum number of words per index shard, excluding its last item. Does not
            affect results.
    """

    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    question_overlap: float = 0.8
    question_words: int = 13
    item_overlap: float = 0.6
    item_words: int = 10
    verbatim_words: int = 30
    shard_words: int = 1_000_000

    def __post_init__(self):
        word_thresholds = (
            self.min_words,
            self.question_words,
            self.item_words,
            self.verbatim_words,
        )
        if self.run_words < 2 or min(word_thresholds) < 3:
            raise ValueError("runs must have two words at least, and a leak three")

    def window(self, item_length: int) -> int:
        """Return the sliding window size, in words, for an item of the given length."""
        return max(_MIN_WINDOW_WORDS, 2 * item_length)

    def _alone(self, question_length: int) -> int:
        return max(
            _min_words_for_fraction(self.question_overlap, question_length),
            self.question_words,
        )

    def _anywhere(self, item_length: int) -> int:
        return max(
            _min_words_for_fraction(self.item_overlap, item_length), self.item_words
        )

    def fewest_pairs(self, item_length: int, question_length: int) -> int:
        """Return a lower bound on the number of the item's bigrams that any leak contains."""

        def min_bigrams(covered: int, part_length: int) -> int:
            return (
                covered - covered // min(self.run_words, part_length)
                if covered <= part_length
                else item_length
            )

        part_lengths = filter(None, (question_length, item_length - question_length))
        both_parts_bound = sum(
            min_bigrams(_min_words_for_fraction(self.min_overlap, n), n)
            for n in part_lengths
        )
        other_bounds = min_bigrams(
            self._alone(question_length), question_length
        ), min_bigrams(self._anywhere(item_length), item_length)
        return max(1, min(both_parts_bound, *other_bounds, self.verbatim_words - 1))

    def verify(
        self, item: list[int], question_length: int, passage: list[int]
    ) -> tuple[int, int] | None:
        """Return the (total, question) matched word counts of the best leaking window, or None."""
        parts = (item[:question_length], item[question_length:], item)
        matches = [_NgramMatches(part, passage, self.run_words) for part in parts]
        matches.append(_NgramMatches(item, passage, self.verbatim_words))
        # Only check windows that start at a match and contain one that the previous window did not.
        width = self.window(len(item))
        starts = np.unique(np.concatenate([m.starts for m in matches]))
        ends = np.sort(np.concatenate([m.starts + m.size for m in matches]))
        cumulative_matches = np.searchsorted(ends, starts + width, "right")
        leaks = []
        for start in starts[np.diff(cumulative_matches, prepend=0) > 0]:
            question_covered, answer_covered, item_covered, verbatim_covered = (
                m.covered(start, start + width) for m in matches
            )
            both_parts_match = (
                question_covered + answer_covered >= self.min_words
                and all(
                    covered >= _min_words_for_fraction(self.min_overlap, len(part))
                    for covered, part in zip((question_covered, answer_covered), parts)
                )
            )
            question_or_item_matches = question_covered >= self._alone(
                question_length
            ) or item_covered >= self._anywhere(len(item))
            if both_parts_match or question_or_item_matches or verbatim_covered:
                leaks.append((question_covered + answer_covered, question_covered))
        return max(leaks, default=None)
