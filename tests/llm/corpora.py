"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from itertools import product

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_salt",
    "_bytes",
    "_spans",
    "_slice",
    "spans",
    "kept",
    "fingerprint",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÀÉ straße İstanbul ΟΔΟΣ 😀😀 e\u0301 漢字かな\u00a0no-break\u2003em\x85next\x1cline \x00nul",
    "it's  they'll 'twas   12345 a1b2 \n\n\n  trailing  ",
    "a <|endoftext|> b  <|endoftext|>\u00a0 <|startoftext|>c\n<d",
    "x" * 30_000,
]


def generate_text(words, seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORDS) + "\n" * (rng.random() < 0.05) for _ in range(words)
    )


def make_documents(texts, lang="en", source="web", first_id=0):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def with_conflicting_columns(df):
    """Add conflicting column names to ``df``, plus a map column that can't be hashed or compared."""
    extra_columns = (
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name")
    )
    return df.selectExpr("*", *extra_columns, "map('a', 1) AS attributes")


def read_sample_table(sample_data, name, scale="sf0.01"):
    return pq.read_table(sample_data / scale / f"{name}.parquet").to_pylist()
