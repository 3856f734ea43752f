"""Vectorized byte-level BPE for batches of simple words.

The ``tokenizers`` library spends far longer on per-word setup than on merging, and a corpus has
millions of distinct words. Most are simple: a space followed by letters and punctuation. Those are
pre-tokenized and merged here, using lookup tables derived from the tokenizer. All other words fall
back to the library.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Code points below this limit cover Latin, Greek and Cyrillic, whose letters never combine.
_CODE_POINTS = 0x530
_MAX_WORD_LENGTH = 40

# ASCII punctuation except the apostrophe, which can share a pre-token with letters.
_PUNCTUATION = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
_OTHER, _LETTER, _MARK, _SPACE, _NEWLINE = range(5)

# The characters that represent the 256 byte values in a vocabulary.
ALPHABET = sorted(pre_tokenizers.ByteLevel.alphabet())
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(ALPHABET)}


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize ``text`` and split it into the pre-tokens that the model merges independently."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        if pre_tokenizer
        else [normalized]
    )


def as_piece(pre_token: str) -> bytes:
    """Encode a pre-token in the byte representation used by :class:`BpeTables`."""
    return bytes(map(_CHAR_TO_BYTE.__getitem__, pre_token))


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(
    offsets: np.ndarray, data: np.ndarray, arrow_type=pa.large_binary()
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


class BpeTables:
    """Lookup tables built from a byte-level BPE tokenizer and its JSON ``model``.

    The tokenizer must not merge across word boundaries.
    """

    def __init__(self, tokenizer: Tokenizer, model: dict):
        categories = {
            letter: _LETTER
            for letter in map(chr, range(_CODE_POINTS))
            if letter.isalpha()
        }
        categories = {
            c: category
            for c, category in categories.items()
            if len(pre_tokenize(tokenizer, f"a{c}a")) == 1
        }
        categories |= dict.fromkeys(_PUNCTUATION, _MARK) | {" ": _SPACE, "\n": _NEWLINE}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._kind = np.full(_CODE_POINTS + 1, _OTHER, np.int8)
        self._spelling = np.full((_CODE_POINTS + 1, 2), -1, np.int16)
        for char in categories.keys() - {token.content[0] for token in added_tokens}:
            if len(piece := as_piece("".join(pre_tokenize(tokenizer, char)))) <= 2:
                self._kind[ord(char)] = categories[char]
                self._spelling[ord(char), : len(piece)] = list(piece)

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[char] for char in ALPHABET], np.int32)
        self._last = np.array(
            [vocab[char + word_suffix] for char in ALPHABET], np.int32
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )

    @staticmethod
    def can_run(model: dict) -> bool:
        """Return whether ``model`` is plain BPE with full byte coverage and no duplicate merges."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            return False
        suffixes = ("", model["end_of_word_suffix"] or "")
        has_all_bytes = all(
            char + suffix in model["vocab"] for char in ALPHABET for suffix in suffixes
        )
        return has_all_bytes and len(set(map(tuple, model["merges"]))) == len(
            model["merges"]
        )

    def cut(self, words: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return a mask of the simple words, their pre-tokens, and each pre-token's word index."""
        lengths = pc.utf8_length(words).to_numpy()
        utf32_bytes = (
            get_offsets_and_bytes(words)[1].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.minimum(np.frombuffer(utf32_bytes, "<u4"), _CODE_POINTS)
        categories = self._kind[code_points]
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        is_word_start = np.diff(word_idx, prepend=-1) != 0
        is_simple = lengths <= _MAX_WORD_LENGTH
        is_simple[
            word_idx[(categories == _OTHER) | ((categories >= _SPACE) & ~is_word_start)]
        ] = False

        # A pre-token is a run of characters in one category, plus an optional leading space.
        prev_categories = np.roll(categories, 1)
        is_piece_start = is_word_start | (
            (categories != prev_categories) & (prev_categories != _SPACE)
        )
        char_bytes = self._spelling.take(
            np.where(is_simple[word_idx], code_points, _CODE_POINTS), axis=0
        ).ravel()
        byte_idx = np.flatnonzero(char_bytes >= 0)
        char_idx = byte_idx >> 1
        piece_offsets = np.flatnonzero(
            np.diff(np.cumsum(is_piece_start, dtype=np.int32)[char_idx], prepend=0)
        )
        pieces = from_bytes(
            np.append(piece_offsets, len(byte_idx)),
            char_bytes[byte_idx].astype(np.uint8),
        )
        return is_simple, pieces, word_idx[char_idx[piece_offsets]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or the maximum uint32 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per pre-token.

        Pre-tokens of equal length form a matrix, with each row padded by -1 at both ends. At each
        step, a row merges its leftmost lowest-rank pair and moves to the next shorter group. A row
        with no mergeable pair is done.
        """
        offsets, data = get_offsets_and_bytes(pieces)
        tokens = self._inner[data]
        lengths = np.diff(offsets)
        tokens[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        counts = np.zeros_like(lengths)
        max_length = lengths.max(initial=0)
        piece_idx = np.empty(0, np.int64)
        ids = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_piece_idx = np.flatnonzero(lengths == width)
            positions = np.arange(width + 2)
            new_ids = np.full((len(new_piece_idx), width + 2), -1, np.int32)
            new_ids[:, 1:-1] = tokens[offsets[new_piece_idx, None] + positions[:width]]
            piece_idx = np.append(piece_idx, new_piece_idx)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            is_done = min_ranks >= len(self._merged)
            tokens[offsets[piece_idx[is_done], None] + positions[:width]] = ids[
                is_done, 1:-1
            ]
            counts[piece_idx[is_done]] = width

            keep_mask = (positions != merge_pos[:, None]) & ~is_done[:, None]
            ids = ids[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            piece_idx = piece_idx[~is_done]
            merge_pos = merge_pos[~is_done]
            merged_ids = self._merged[min_ranks[~is_done]]
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks(merged_ids, ids[rows, merge_pos + 1])
        return (
            tokens[np.arange(len(tokens)) < np.repeat(offsets[:-1] + counts, lengths)],
            counts,
        )
