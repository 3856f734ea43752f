"""Tokenize at corpus scale, with results identical to the ``tokenizers`` library.

Nearly all words in a corpus are duplicates, so texts are split into words with vectorized
operations and each distinct word in a batch is tokenized once. This only applies when the tokenizer
config guarantees that no token can span a split point. Otherwise, each text is treated as one word.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.llm.byte_pairs import BpeTables, from_bytes, get_offsets_and_bytes

# The split pattern of word-level BPE vocabularies. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled.

    Executors don't need access to the file.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _matches_settings(step: dict, **settings) -> bool:
    return all(step.get(name) == value for name, value in settings.items())


def _preserves_word_boundaries(config: dict) -> bool:
    """Check whether splitting before the last whitespace of a run leaves the tokens unchanged."""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    character_steps = [
        step for step in normalizers if step["type"] in ("NFC", "Lowercase")
    ]
    whitespace_steps = [
        step
        for step in normalizers
        if _matches_settings(step, pattern={"Regex": r"\s+"}, content=" ")
    ]
    added_tokens_supported = all(
        _matches_settings(token, lstrip=False, rstrip=False, single_word=False)
        and token["content"].split() == [token["content"]]
        and not (token["normalized"] and normalizers)
        for token in config["added_tokens"]
    )
    if not added_tokens_supported or not pre_tokenizers:
        return False
    *leading_steps, last_step = pre_tokenizers
    if not _matches_settings(last_step, type="ByteLevel", add_prefix_space=False):
        return False
    if not leading_steps:
        return last_step["use_regex"] and normalizers == character_steps
    split_settings = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers_supported = len(normalizers) == len(character_steps) + len(
        whitespace_steps
    )
    return (
        normalizers_supported
        and len(leading_steps) == 1
        and _matches_settings(leading_steps[0], **split_settings)
    )


class WordTokenizer:
    """A tokenizer with the lookup tables for word-by-word tokenization. Meant to be broadcast."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        config = json.loads(self.tokenizer.to_str())
        self._starts_word = np.zeros(256, bool)
        self.pairs = None
        if _preserves_word_boundaries(config):
            self._starts_word[ord(" ") + 1 :] = True
            added_lead_bytes = [
                token["content"].encode()[0] for token in config["added_tokens"]
            ]
            self._starts_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False
            if BpeTables.can_run(config["model"]):
                self.pairs = BpeTables(self.tokenizer, config["model"])

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded words.

        Returns the distinct words (each with its leading whitespace), the dictionary index of each
        word occurrence, and each text's offsets into those indices.
        """
        offsets, data = get_offsets_and_bytes(texts)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            whitespace_offsets[self._starts_word[data[whitespace_offsets + 1]]]
        ] = True
        # Don't split at a text's last byte: the byte after it belongs to another text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_bytes(boundaries, data, pa.large_string()).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class Encoder(WordTokenizer):
    """Encodes texts as token ids without adding special tokens."""

    def _by_library(self, words: pa.Array) -> pa.Array:
        # Spark allocates only one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        packed = [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
        return pa.array(packed, pa.large_binary())

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if self.pairs is None:
            return self._by_library(words)
        is_vectorized, pieces, word_indices = self.pairs.cut(words)
        ids, counts = self.pairs.merge(pieces)
        ends = np.cumsum(np.bincount(word_indices, counts, len(words)).astype(np.int64))
        merged = from_bytes(4 * np.append(0, ends), ids.astype("<u4"))
        combined = pa.concat_arrays(
            [merged, self._by_library(words.filter(~is_vectorized))]
        )
        return combined.take(
            np.where(
                is_vectorized,
                np.arange(len(words)),
                len(words) + np.cumsum(~is_vectorized) - 1,
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        words, word_indices, text_offsets = self.words(texts)
        byte_offsets, data = get_offsets_and_bytes(
            self._packed_ids(words).take(word_indices)
        )
        return data.view("<u4"), byte_offsets[text_offsets] // 4
