"""Format pairs of conversations for preference training.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns of each form its completion, whose loss mask marks the tokens to train on.

The divergence point is found by comparing turn hashes, and each turn is rendered independently. The
result therefore has one row per turn, and no task has to hold a whole conversation. Use
:func:`group_turns_by_pair` to aggregate the turns into one row per pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.joins import join_lookup_table
from ordermill.llm.tokens import Encoder
from ordermill.llm.workers import map_columns
from ordermill.operators.scans import range_partition_rows, sum_before
from ordermill.scratch import materialize

PROMPT = "prompt"
SIDES = ("chosen", "rejected")
_PAIR_COLUMNS = ("usable", "prompt_turns", "chosen_turns", "rejected_turns")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text and ``end_of_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header_and_body(self, role: Column, text: Column) -> Column:
        header = concat(lit(self.before_role), role, lit(self.after_role))
        return array(header, concat(text, lit(self.end_of_turn)))


def _extract_turns(conversations: DataFrame, side: str) -> DataFrame:
    text = make_valid_utf8(text_or_empty())
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        col("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        xxhash64(text).alias("text_hash"),
    )
    turns = conversations.select(struct("conv_id"), lit(side), sort_key, text)
    return turns.toDF("pair", "side", "order", "text")


def _find_completion_starts(turns: DataFrame, trained_role: str) -> DataFrame:
    """Return each pair's turn counts and the ``order`` at which each side's completion starts."""
    distinct_turns = turns.groupBy("pair", "side", "order").agg(
        (count("*") > 1).alias("repeats")
    )
    indexed = range_partition_rows(distinct_turns, ["pair", "side"], ["order"]).scan(
        place=sum_before(lit(1))
    )
    aligned_turns = indexed.rows.groupBy("pair", "place").agg(
        *(F.max(when(col("side") == side, col("order"))).alias(side) for side in SIDES),
        bool_or("repeats").alias("repeats"),
    )
    turns_match = expr(
        "chosen.role <=> rejected.role AND chosen.text_hash <=> rejected.text_hash"
    )
    first_mismatch = F.min(when(~turns_match, struct("place", *SIDES)))
    prefix_length = coalesce(first_mismatch.place, count("*"))

    def has_trainable_turn(side: str) -> Column:
        last_index = F.max(
            when(col(side).role == trained_role, col("place")).otherwise(-1)
        )
        return last_index >= prefix_length

    return aligned_turns.groupBy("pair").agg(
        (has_trainable_turn("chosen") & has_trainable_turn("rejected")).alias("usable"),
        prefix_length.alias("prompt_turns"),
        *((count(side) - prefix_length).alias(f"{side}_turns") for side in SIDES),
        *(first_mismatch[side].alias(side) for side in SIDES),
        bool_or("repeats").alias("repeats"),
    )


def split_prompt_and_completions(
    chosen: DataFrame, rejected: DataFrame, trained_role: str
) -> DataFrame:
    """Return distinct turns with their ``section`` and pair stats. Prompt turns appear once."""
    turns = _extract_turns(chosen, "chosen").union(_extract_turns(rejected, "rejected"))
    completion_starts = materialize(_find_completion_starts(turns, trained_role))
    is_completion = expr("order >= if(side = 'chosen', chosen, rejected)")
    section = when(is_completion, col("side")).when(col("side") == "chosen", PROMPT)
    labeled = join_lookup_table(turns, completion_starts, "pair", ["order"]).withColumn(
        "section", section
    )
    labeled = labeled.filter("section IS NOT NULL").select(
        "pair.conv_id", *_PAIR_COLUMNS, "section", "order", "text", "repeats"
    )
    if not completion_starts.filter("repeats").isEmpty():
        labeled = labeled.filter("NOT repeats").union(
            labeled.filter("repeats").distinct()
        )
    return labeled.drop("repeats")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render and tokenize preference pairs, returning one row per turn.

    Each row has the turn's ``section`` (``prompt``, ``chosen`` or ``rejected``), its rendered
    ``text``, its token ``ids``, and a loss ``mask`` that is true for the text and end-of-turn
    tokens of the trained role's turns in a completion. Masks are derived from the turn structure,
    never from template markers that appear in a text. Sorted by ``order``, the prompt followed by a
    completion reproduces that conversation exactly, in both text and ids.

    ``usable`` and the three turn counts describe the whole pair, regardless of its length. A pair
    is usable if both completions have a turn to train on, which excludes pairs with identical
    conversations or a missing side.

    Turns are equal if their role and text match. They are ordered by turn number, nulls last, with
    ties broken by role and text hash. Rows are deduplicated, and texts are never truncated. A null
    text is treated as empty, a null role as ``unknown``, and a null ``conv_id`` as a regular id.
    Other columns are ignored, and empty inputs yield no rows.

    Args:
        chosen: Turns with ``conv_id``, ``turn``, ``role`` and ``text``. ``rejected`` has the same
            columns.
    """
    encoder = chosen.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    role = col("order.role")
    rendered = split_prompt_and_completions(
        chosen, rejected, template.trained_role
    ).withColumns(
        {
            "halves": template.header_and_body(role, col("text")),
            "trained": (col("section") != PROMPT) & (role == template.trained_role),
        }
    )

    def encode(segments: pa.Array, is_trainable: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.value.encode(segments.flatten())
        segment_mask = np.outer(
            is_trainable.to_numpy(zero_copy_only=False), [False, True]
        ).ravel()
        columns = (ids.astype(np.int32), np.repeat(segment_mask, np.diff(offsets)))
        return [
            pa.ListArray.from_arrays(offsets[::2].astype(np.int32), values)
            for values in columns
        ]

    rendered = rendered.withColumn("text", array_join("halves", ""))
    output_schema = "ids array<int>, mask array<boolean>"
    return map_columns(
        rendered, ["halves", "trained"], octet_length("text"), encode, output_schema
    )


def group_turns_by_pair(formatted_turns: DataFrame) -> DataFrame:
    """Aggregate :func:`format_preferences` output to one row per pair, for trainers that need it.

    Each section produces a ``<section>`` text column, ``<section>_ids`` and ``<section>_mask``. A
    pair must fit in a single row, so first filter out pairs with too many turns for the model's
    context window.
    """

    def aggregate_section(section: str) -> list[Column]:
        section_turn = when(
            col("section") == section, struct("order", "text", "ids", "mask")
        )
        turns = sort_array(collect_list(section_turn))
        array_cols = (
            flatten(turns[field]).alias(f"{section}_{field}")
            for field in ("ids", "mask")
        )
        return [array_join(turns.text, "").alias(section), *array_cols]

    agg_exprs = (
        column for section in (PROMPT, *SIDES) for column in aggregate_section(section)
    )
    return formatted_turns.groupBy("conv_id", *_PAIR_COLUMNS).agg(*agg_exprs)
