"""Classify URLs against a few rules and a blocklist of any size, using only Spark expressions.

A blocked Bloom filter of the blocklist is broadcast and rules out most pages without a shuffle.
Only its possible hits are shuffled, into an exact hash join that removes the false positives. The
filter follows Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007): a URL sets
one bit in each word of a single block, so a probe takes one lookup.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from ordermill.llm.joins import join_on_key, choose_shuffle_strategy
from ordermill.operators import bloom
from ordermill.operators.skew import salted_join
from ordermill.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"utm_\w+|ref|fbclid|gclid|msclkid"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host, after the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default ports, the fragment, tracking parameters, and
    redundant slashes and dots. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/\.?(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(
            rf"(?i)^(?:(?:{TRACKING_PARAMETERS})(?:=|\z)|\z)"
        ),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _probe_blocklist(
    df: DataFrame, blocked_urls: DataFrame, bits_per_url: int, filter_bytes: int
) -> DataFrame:
    """Add ``possible_hit`` from a Bloom filter probe. It is never false for a blocklisted URL."""
    num_blocks = max(
        1,
        min(blocked_urls.count() * bits_per_url, 8 * filter_bytes)
        // (64 * len(bloom.WORDS)),
    )
    bloom_filter = bloom.build_filter(
        blocked_urls, "canonical_url", num_blocks * bloom.VALUES_PER_BLOCK - 1
    )
    probed = bloom.probe_filter(
        df, "canonical_url", broadcast(materialize(bloom_filter)), "hit"
    )
    is_possible_hit = col("canonical_url").isNotNull() & col("hit")
    return probed.select(*df.columns, is_possible_hit.alias("possible_hit"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules win ties."""
    best_match = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(rule.fits(col("host"), col("path")), rule_struct).otherwise(
            best_match
        )
    return best_match


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each page's ``verdict`` from the longest matching rule, falling back to the blocklist.

    The output also has ``page_id``, ``url``, ``host``, ``path``, ``canonical_url``, the matching
    ``rule`` if any, ``possible_hit`` from the Bloom filter, and ``listed`` from the exact join.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed; such URLs are
    ignored in the blocklist. Duplicate pages each get a row, while blocklist entries are
    deduplicated. Other columns are ignored. Empty ``pages`` returns no rows, and with an empty
    blocklist only the rules apply.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns.
        blocklist: DataFrame with a ``url`` column, which need not be canonicalized.
        bits_per_url: Bloom filter bits per URL. At 16, the false positive rate is about 0.1%.
        filter_bytes: Maximum size of the Bloom filter, the only data that is broadcast. A blocklist
            that needs more sends more pages to the join, but the verdicts don't change.
    """
    url = col("url")
    blocked_urls = blocklist.select(canonicalize_url(url).alias("canonical_url"))
    blocked_urls = materialize(blocked_urls.distinct()).dropna()
    parsed = pages.select(
        "page_id", "url", canonicalize_url(url).alias("canonical_url")
    )
    probed = _probe_blocklist(parsed, blocked_urls, bits_per_url, filter_bytes)
    candidates = materialize(probed.filter("possible_hit"))
    verified = salted_join(
        candidates,
        blocked_urls.withColumn("listed", lit(True)),
        "canonical_url",
        ["page_id", "url"],
        strategy=choose_shuffle_strategy(candidates),
    )
    classified = (
        probed.filter(~col("possible_hit"))
        .unionByName(verified, allowMissingColumns=True)
        .fillna({"listed": False})
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("fitting", _match_longest_rule(rules))
    )
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return classified.select(
        "page_id",
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", blocklist_verdict).alias("verdict"),
        "url",
        "canonical_url",
        "possible_hit",
        "listed",
    )


def filter_allowed_pages(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Drop the ``pages`` that :func:`classify_urls` blocks, preserving all columns."""
    join_key = struct("page_id", xxhash64("url").alias("url_hash"))
    blocked = classify_urls(pages, blocklist, rules).filter(col("verdict") == BLOCK)
    return join_on_key(
        pages, join_key, blocked.select(join_key.alias("key")), "left_anti"
    )
