"""Redact personal data (PII), and the terms that would disclose it, with native Spark expressions.

Email addresses, IP addresses, card numbers, phone numbers and any caller-supplied names are
protected entities. Masking an entity isn't enough if a remaining term occurs almost exclusively in
the documents that mention it. Following Sánchez and Batet, "C-sanitized: A Privacy Model
for Document Redaction and Sanitization" (2016), a term's disclosure score for an entity is

    PMI(entity; term) / IC(entity) = 1 + log p(entity | term) / -log p(entity)

which is the fraction of the entity's information content that the term carries: 0 if they are
independent, and 1 if the term never occurs without it. An entity is generalised to its type. A term
that reaches the disclosure threshold is generalised to the most specific broader term that doesn't,
or redacted if there is none.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    mode,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ordermill.llm.corpus import document_key, text_or_empty
from ordermill.llm.joins import (
    prepare_build_side,
    join_on_key,
    join_lookup_table,
    bloom_prefilter,
    unique_column_name,
)
from ordermill.llm.spans import matches, replace_spans, map_with_previous_max_end
from ordermill.operators.skew import with_group_aggregates
from ordermill.scratch import materialize

TERM, NAME = "term", "name"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_CHARACTER = r"\p{L}\p{M}\p{N}"
_PHRASE_TERMS = 3
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class EntityType:
    """An entity type: its regex, a match validator, and a normalizer used to compare matches."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The possessive quantifiers and lookbehinds don't affect what matches. They prevent a long run of
# letters or digits from taking quadratic time or overflowing the regex engine's stack.
IDENTIFIERS = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lower),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)


@dataclass(frozen=True)
class PrivacyRules:
    """Configuration of the protected entities and disclosure thresholds.

    Attributes:
        names: Case-insensitive words or phrases to protect in addition to the built-in identifiers.
        max_disclosure: The disclosure score at or above which a term must be replaced.
        min_contexts: The minimum number of distinct documents in which a term must co-occur with an
            entity, at any distance. Any rare word can co-occur once by chance, and exact or near
            duplicates of a document add no evidence.
    """

    names: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_contexts: int = 3

    @property
    def kinds(self) -> tuple[EntityType, ...]:
        names = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        pattern = f"(?iu)(?<![{_TERM_CHARACTER}])(?:{names})(?![{_TERM_CHARACTER}])"
        return (
            (*IDENTIFIERS, EntityType(NAME, pattern, isnotnull, lower))
            if names
            else IDENTIFIERS
        )

    def may_hold_entity(self, text: Column) -> Column:
        """Return a cheap prefilter that lets most texts skip the full entity patterns."""
        name_patterns = (
            entity_type.pattern
            for entity_type in self.kinds
            if entity_type.name == NAME
        )
        return text.rlike("|".join(["[0-9@]", *name_patterns]))


def _map_entities(
    text: Column, rules: PrivacyRules, func: Callable[..., Column]
) -> Column:
    """Return an array of ``func(match, entity_type, rank)`` for each entity in ``text``."""

    def map_matches(rank: int, entity_type: EntityType) -> Column:
        valid = F.filter(
            matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match.value),
        )
        return transform(valid, lambda match: func(match, entity_type, rank))

    return concat(
        *(
            map_matches(rank, entity_type)
            for rank, entity_type in enumerate(rules.kinds)
        )
    )


def _extract_terms(text: Column) -> Column:
    """Split a text into lower-case terms. The first and last may be empty."""
    return split(lower(text), f"[^{_TERM_CHARACTER}]+")


def _explode_distinct_terms() -> Column:
    """Explode a document into one row per distinct ``term``."""
    return explode(array_distinct(_extract_terms(col("text")))).alias("term")


def _find_docs_with_entities(docs: DataFrame, rules: PrivacyRules) -> DataFrame:
    """Return the ``row`` id, ``text`` and ``entities`` of each document that contains an entity."""
    text = col("text")

    def build_entity_key(match: Column, entity_type: EntityType, _: int) -> Column:
        return concat(lit(f"{entity_type.name}:"), entity_type.identity(match.value))

    entities = array_distinct(_map_entities(text, rules, build_entity_key))
    candidates = docs.filter(rules.may_hold_entity(text))
    candidates = candidates.select(monotonically_increasing_id().alias("row"), text)
    # A row filter on the array would be pushed below the projection and run the patterns twice.
    non_empty = F.filter(array(entities), lambda entity_keys: size(entity_keys) > 0)
    return candidates.select("row", "text", explode(non_empty).alias("entities"))


def _build_entity_contexts(entity_docs: DataFrame, rules: PrivacyRules) -> DataFrame:
    """Return the distinct texts of each ``entity`` that occurs in at least ``min_contexts`` texts.

    Entities that occur in the same set of texts, such as those in a staff list, are disclosed by
    the same terms. They are merged into one, keyed by two hashes of that set. ``seen`` is a text's
    hash, ``row`` its representative row and ``copies`` its number of occurrences. ``with_entity``
    is the entity's document frequency.
    """
    mentions = materialize(
        entity_docs.select("row", xxhash64("text").alias("seen"), "entities")
        .withColumn("named", explode("entities"))
        .groupBy("named", "seen")
        .agg(F.min("row").alias("row"), count("*").alias("copies"))
    )
    text_set_hash = struct(*(bit_xor(xxhash64(lit(seed), "seen")) for seed in (0, 1)))
    entities = mentions.groupBy("named").agg(
        text_set_hash.alias("entity"),
        F.sum("copies").alias("with_entity"),
        count("*").alias("n"),
    )
    frequent_entities = entities.filter(col("n") >= rules.min_contexts)
    representatives = frequent_entities.groupBy("entity", "with_entity").agg(
        F.min("named").alias("named")
    )
    return join_lookup_table(
        mentions, representatives, "named", ["seen"], "inner"
    ).drop("named")


def _group_similar_contexts(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign a cluster id, ``origin``, to each text of an ``entity``. Near duplicates share an id.

    Each shingle is attributed to the first of the entity's texts that contains it, in hash order.
    A text's origin is the text to which the most of its shingles are attributed: itself if it is
    original, even with shared boilerplate such as a signature, and otherwise the text it nearly
    duplicates. No pairwise comparison is needed.
    """
    starts = sequence(lit(1), greatest(size("terms") - _PHRASE_TERMS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("terms", start, _PHRASE_TERMS))
    )
    shingles = texts.join(
        prepare_build_side(contexts.select("row", "entity", "seen")), "row"
    ).select("entity", "seen", explode(array_distinct(hashes)).alias("phrase"))
    attributed = with_group_aggregates(
        shingles, ["entity", "phrase"], ["seen"], {"first": F.min("seen")}
    )
    cluster_id = mode("first", deterministic=True).alias("origin")
    return attributed.groupBy("entity", "seen").agg(cluster_id)


def _disclosure_score(
    cooccurrence_count: Column, term_doc_freq: Column, information_content: Column
) -> Column:
    return 1 + try_divide(log(cooccurrence_count / term_doc_freq), information_content)


def find_disclosing_terms(
    docs: DataFrame,
    rules: PrivacyRules = PrivacyRules(),
    broader_terms: DataFrame | None = None,
) -> DataFrame:
    """Return each ``term`` to redact, with its maximum ``disclosure`` and its ``replacement``.

    Probabilities are fractions of all documents, and a term co-occurs with an entity if both appear
    anywhere in the same document. An entity that appears in every document carries no information,
    so no term discloses it.

    Args:
        broader_terms: A taxonomy of single words in ``term`` and ``broader``, with one row per
            ancestor of a term. A broader term is safe if it is so common in the corpus that it
            wouldn't disclose the entity even if it appeared in all of the entity's documents.
    """
    if broader_terms is None:
        broader_terms = docs.sparkSession.sql(
            "SELECT '' AS term, '' AS broader WHERE false"
        )
    taxonomy = broader_terms.select(
        *(lower(name).alias(name) for name in ("term", "broader"))
    )
    entity_docs = materialize(_find_docs_with_entities(docs, rules))
    contexts = materialize(_build_entity_contexts(entity_docs, rules))
    # A term above max_doc_freq can't reach the threshold even if it is in all of an entity's
    # documents. Count frequencies first, so more common terms are never paired with the entity.
    information_content = log(docs.count() / col("with_entity"))
    max_doc_freq = ceil(
        col("with_entity") * exp((1 - rules.max_disclosure) * information_content)
    )
    freq_limits = contexts.groupBy("row").agg(F.max(max_doc_freq).alias("commonest"))
    terms = array_remove(_extract_terms(col("text")), "").alias("terms")
    texts = materialize(
        entity_docs.join(prepare_build_side(freq_limits), "row").select(
            "row", "commonest", terms
        )
    )
    postings = texts.select(
        "row", "commonest", explode(array_distinct("terms")).alias("term")
    )

    may_disclose = count("*").between(rules.min_contexts, F.max("commonest"))
    candidate_terms = (
        postings.groupBy("term").agg(may_disclose.alias("wanted")).filter("wanted")
    )
    vocabulary = materialize(
        candidate_terms.select("term").union(taxonomy.select("broader")).distinct()
    )
    doc_freqs = materialize(
        bloom_prefilter(docs.select(_explode_distinct_terms()), vocabulary, "term")
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .join(vocabulary, "term")
    )
    rare_postings = join_lookup_table(
        postings, doc_freqs, "term", ["row"], "inner"
    ).filter("with_term <= commonest")
    rare_postings = materialize(rare_postings.drop("commonest"))

    def find_cooccurrences(entity_contexts: DataFrame) -> DataFrame:
        return entity_contexts.join(rare_postings, "row").filter(
            col("with_term") <= max_doc_freq
        )

    disclosure = _disclosure_score(
        F.sum("copies"), col("with_term"), information_content
    ).alias("disclosure")
    candidates = materialize(
        find_cooccurrences(contexts)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(disclosure, count("*").alias("n"))
        .filter(
            (col("n") >= rules.min_contexts)
            & (col("disclosure") >= rules.max_disclosure)
        )
    )
    # Distinct texts may still be near duplicates, which matters only for the candidate entities.
    candidate_contexts = join_lookup_table(
        contexts, candidates.select("entity").distinct(), "entity", ["seen"], "inner"
    )
    confirmed = (
        find_cooccurrences(
            candidate_contexts.join(
                _group_similar_contexts(candidate_contexts, texts), ["entity", "seen"]
            )
        )
        .groupBy("entity", "term")
        .agg(count_distinct("origin").alias("n"))
        .filter(col("n") >= rules.min_contexts)
    )
    # Among a term's entities, the one with the most documents is the worst case for a broader term.
    disclosing_terms = materialize(
        candidates.join(confirmed, ["entity", "term"], "left_semi")
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.max("with_entity").alias("with_entity"),
        )
    )
    generalisations = join_lookup_table(
        disclosing_terms.join(taxonomy, "term"),
        doc_freqs.withColumnRenamed("term", "broader"),
        "broader",
        ["term"],
        "inner",
    )
    worst_case_score = _disclosure_score(
        least("with_entity", "with_term"), col("with_term"), information_content
    )
    replacements = generalisations.filter(
        worst_case_score < rules.max_disclosure
    ).groupBy("term")
    replacements = replacements.agg(
        F.min(struct("with_term", "broader")).broader.alias("broader")
    )
    return disclosing_terms.join(replacements, "term", "left").select(
        "term",
        "disclosure",
        coalesce("broader", lit(REDACTION_PLACEHOLDER)).alias("replacement"),
    )


def _build_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return struct(
        match.start.alias("start"),
        lit(rank).alias("rank"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _spans(text: Column, replacements: Column, rules: PrivacyRules) -> Column:
    """Find the spans of entities, and of terms outside them that are keys of ``replacements``."""
    empty_spans = array().cast(_SPANS_TYPE)
    entity_spans = _map_entities(
        text,
        rules,
        lambda match, entity_type, rank: _build_span(
            match, rank, entity_type.name, lit(f"[{entity_type.name.upper()}]")
        ),
    )
    term_spans = transform(
        matches(text, f"[{_TERM_CHARACTER}]+"),
        lambda match: _build_span(
            match, len(rules.kinds), TERM, replacements[lower(match.value)]
        ),
    )
    spans = concat(
        when(rules.may_hold_entity(text), entity_spans).otherwise(empty_spans),
        when(
            replacements.isNotNull(),
            F.filter(term_spans, lambda span: span.replacement.isNotNull()),
        ).otherwise(empty_spans),
    )
    return array_compact(
        map_with_previous_max_end(
            sort_array(spans),
            lambda span, prev_max_end: when(
                (span.kind != TERM) | (span.end > prev_max_end), span
            ),
        )
    )


def _with_spans(
    docs: DataFrame,
    spans_col: str,
    rules: PrivacyRules,
    broader_terms: DataFrame | None,
) -> DataFrame:
    postings = docs.select(document_key().alias("key"), "text").select(
        "key", _explode_distinct_terms()
    )
    disclosing_terms = find_disclosing_terms(docs, rules, broader_terms).select(
        "term", "replacement"
    )
    entries = collect_set(struct("term", "replacement"))
    doc_replacements = join_lookup_table(
        postings, disclosing_terms, "term", ["key"], "inner"
    ).groupBy("key")
    doc_replacements = doc_replacements.agg(map_from_entries(entries).alias(spans_col))
    joined = join_on_key(docs, document_key(), doc_replacements, "left")
    return joined.withColumn(spans_col, _spans(text_or_empty(), col(spans_col), rules))


def find_personal_data(
    docs: DataFrame,
    rules: PrivacyRules = PrivacyRules(),
    broader_terms: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start and then by rank.

    A span has its ``start`` and exclusive ``end`` in code points, its type as ``kind``, that type's
    ``rank`` and its ``replacement``. Entities are the leftmost matches of each type that pass
    validation; substrings of an invalid match are not retried. Entities of different types may
    overlap.

    Texts are searched in full; null and empty texts have no spans. Each input row yields one output
    row and counts as one document, regardless of its id or any duplicates. Other columns are
    ignored, and empty input yields no rows.
    """
    return _with_spans(
        docs.select("doc_id", "text"), "spans", rules, broader_terms
    ).drop("text")


def redact_personal_data(
    docs: DataFrame,
    rules: PrivacyRules = PrivacyRules(),
    broader_terms: DataFrame | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data`, keeping all rows and columns.

    Texts without spans, including nulls, are left unchanged.
    """
    spans_col = unique_column_name(docs, "_spans")
    annotated = _with_spans(docs, spans_col, rules, broader_terms)
    return annotated.withColumn(
        "text", replace_spans(col("text"), col(spans_col))
    ).drop(spans_col)
