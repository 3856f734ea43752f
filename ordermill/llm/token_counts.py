"""Count tokens without materializing them, using a fast path for single-token words.

A tokenizer splits text into pre-tokens and merges each independently. Before the job starts, every
vocabulary entry is tokenized once to find those that encode to a single token. Vocabulary
membership alone is not enough: the merges may produce an entry's parts but never the whole entry.
A pre-token in this verified set counts as 1, and only the remaining pre-tokens are merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from ordermill.llm.byte_pairs import ALPHABET, as_piece, pre_tokenize
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.tokens import WordTokenizer
from ordermill.llm.workers import map_texts


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer's model is verified to encode as a single token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {entry.removesuffix(suffix) for entry in vocabulary}
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter(WordTokenizer):
    """Counts the tokens in each text of a batch."""

    def __init__(self, path: str):
        super().__init__(path)
        self._whole = find_single_token_words(self.tokenizer)
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if self.pairs:
            byte_level_words = filter(set(ALPHABET).issuperset, self._whole)
            self._whole_pieces = pa.array(
                map(as_piece, byte_level_words), pa.large_binary()
            )

    def _count_one(self, word: str) -> int:
        tokenizer = self.tokenizer
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        if any(
            added_token in word or added_token in normalized
            for added_token in self._added
        ):
            return len(tokenizer.encode(word, add_special_tokens=False))
        pieces = pre_tokenize(tokenizer, word)
        tokenize = tokenizer.model.tokenize
        return sum(
            1 if piece in self._whole else len(tokenize(piece)) for piece in pieces
        )

    def _count_each(self, words: pa.Array) -> np.ndarray:
        is_vectorized = np.zeros(len(words), bool)
        counts = np.zeros(len(words), np.int64)
        if self.pairs:
            is_vectorized, pieces, word_indices = self.pairs.cut(words)
            needs_merge = ~pc.is_in(pieces, self._whole_pieces).to_numpy(
                zero_copy_only=False
            )
            tokens_per_piece = np.ones(len(pieces))
            _, tokens_per_piece[needs_merge] = self.pairs.merge(
                pieces.filter(needs_merge)
            )
            counts[:] = np.bincount(word_indices, tokens_per_piece, len(words))
        counts[~is_vectorized] = list(
            map(self._count_one, words.filter(~is_vectorized).to_pylist())
        )
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        words, word_indices, text_offsets = self.words(texts)
        return np.diff(
            np.append(0, np.cumsum(self._count_each(words)[word_indices]))[text_offsets]
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document, without a shuffle.

    Counts match the ``tokenizers`` library on the full, untruncated text, without BOS or EOS
    tokens. A special token that appears literally in a text counts as one token. Null or empty text
    has zero bytes and zero tokens. Each input row produces one output row, regardless of its id or
    of duplicates. Other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer_path: Path to a JSON tokenizer file in the ``tokenizers`` format.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    docs_with_size = docs.select("doc_id", n_bytes, "text")
    return map_texts(
        docs_with_size, lambda texts: [counter.value.count(texts)], "n_tokens long"
    )
