"""Deduplicate chat logs and render them as training text.

A service that logs the full history with every request produces many snapshots of each conversation, each one turn
longer than the last. This module computes a rolling hash of every conversation prefix and drops conversations whose
full hash matches a proper prefix of another. Only hashes are compared; text is shuffled only for rendering.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns are ignored.
Rows with a null ``conv_id`` and duplicate rows are dropped. A null role defaults to ``unknown``, null text to an empty
string and a null turn number to -1. Ties on turn number are broken by a content hash.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm.expressions import let, running, text_digest
from featureworks.operators.lookups import broadcast_if_small, adaptive_skew_join
from featureworks.operators.ordering import SLICE_COLUMN, number_rows, running_totals
from featureworks.sources.scratch import materialize

TURNS_PER_PART = 4096
UNNUMBERED_TURN = -1
# Turn hashes are 88 bits wide, so a 38-digit decimal can hold the sum of ten billion of them.
EXTRA_HASH_BITS = 24


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening + role + after_role + text + closing + between``. Defaults to ChatML.

    Opening and closing markers inside a role or text are escaped with a space, so a message cannot inject a turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a struct of ``text`` and the ``trained_spans`` to compute the loss on."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.opening), self._defused(turn["role"]), F.lit(self.after_role)
            )
            turn_text = F.concat(
                header, self._defused(turn["text"]), F.lit(self.closing + self.between)
            )
            is_trained = turn["role"] == self.trained_role
            return F.struct(
                turn_text.alias("text"),
                F.length(header).alias("head"),
                is_trained.alias("trained"),
            )

        def concat_turns(rendered: Column) -> Column:
            def build_spans(offsets: Column) -> Column:
                def build_span(turn: Column, i: Column) -> Column:
                    start = offsets[i] + turn["head"]
                    end = offsets[i + 1] - len(self.between)
                    return F.when(
                        turn["trained"],
                        F.struct(start.alias("start"), end.alias("end")),
                    )

                return F.array_compact(F.transform(rendered, build_span))

            spans = let(running(F.transform(rendered["text"], F.length)), build_spans)
            return F.struct(
                F.array_join(rendered["text"], "").alias("text"),
                spans.alias("trained_spans"),
            )

        return let(F.transform(turns, render_turn), concat_turns)

    def _defused(self, text: Column) -> Column:
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = F.regexp_replace(
                    text, f"{re.escape(marker[0])}(?={re.escape(marker[1:])})", "$0 "
                )
        return text


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each conversation that is not a prefix of a longer one.

    Conversations with the same roles and texts are duplicates regardless of turn numbering, and the smallest id is
    kept. Each conversation is hashed in parts of ``turns_per_part`` turns, so it does not have to fit in one task.
    """
    return _filter_maximal(
        _hash_turns(_assign_parts(_clean_turns(turns), turns_per_part))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the :func:`maximal_conversations`, adding ``part``, ``text`` and ``trained_spans``.

    The output has one row per zero-based ``part`` of up to ``turns_per_part`` turns. This bounds row size while keeping
    nearly every conversation in one row. Concatenating a conversation's parts in order gives its full text.
    """
    cleaned = _assign_parts(_clean_turns(turns), turns_per_part)
    hashed = _hash_turns(cleaned)
    maximal_parts = (
        hashed.select("conv_id", "part")
        .distinct()
        .join(_filter_maximal(hashed), "conv_id")
    )
    # Digests do not compress, so exclude them from this shuffle and recompute them for the retained parts.
    turn_set = F.collect_set(F.struct("turn", "role", "text"))
    parts = (
        cleaned.groupBy("conv_id", "part")
        .agg(turn_set.alias("turns"))
        .join(maximal_parts, ["conv_id", "part"])
    )
    keyed_turns = F.transform(
        "turns", lambda x: F.struct(_order(x.turn, x.role, x.text), x.alias("turn"))
    )
    rendered = parts.withColumn(
        "rendered", template.render(F.sort_array(keyed_turns)["turn"])
    )
    return rendered.select("conv_id", "part", "n_turns", "n_copies", "rendered.*")


def _clean_turns(turns: DataFrame) -> DataFrame:
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(UNNUMBERED_TURN))
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        _order(turn_number, role, text).alias("order"),
        turn_number.alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )


def _order(turn_number: Column, role: Column, text: Column) -> Column:
    """Build the sort and deduplication key for a conversation's turns: turn number, then content digest."""
    digest = text_digest(F.concat_ws(":", F.length(role), role, text))
    return F.struct(turn_number.alias("turn"), digest.alias("content"))


def _assign_parts(cleaned: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, the turn's index in its conversation integer-divided by ``turns_per_part``.

    Turn numbers cannot serve as the index: they may be timestamps, or repeat arbitrarily often when many sessions
    share an id. Conversations that fit in one part skip the sort.
    """
    keyed = cleaned.withColumn("key", F.xxhash64("conv_id"))
    long_keys = keyed.groupBy("key").count().filter(F.col("count") > turns_per_part)
    long_keys = broadcast_if_small(materialize(long_keys.select("key")))
    short_convs, long_convs = (
        keyed.join(long_keys, "key", how).drop("key")
        for how in ("left_anti", "left_semi")
    )
    turn_key = ["conv_id", "order"]
    numbered = number_rows(
        long_convs.select(*turn_key).distinct().orderBy(*turn_key), "place"
    )
    conv_starts = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    part = F.call_function(
        "div", F.col("place") - F.col("first"), F.lit(turns_per_part)
    )
    parts = adaptive_skew_join(numbered, conv_starts, ["conv_id"]).select(
        *turn_key, part.alias("part")
    )
    return short_convs.withColumn("part", F.lit(0)).unionByName(
        adaptive_skew_join(long_convs, parts, turn_key)
    )


def _running_sum(turns: DataFrame, order_col: str, value_col: str) -> DataFrame:
    return running_totals(
        turns.withColumn(SLICE_COLUMN, F.col("part")),
        order_col,
        [value_col],
        ["conv_id"],
    )


def _hash_turns(cleaned: DataFrame) -> DataFrame:
    """Compute each turn's one-based ``position`` and a position-and-content ``hash`` to sum into prefix hashes."""
    distinct = cleaned.select(
        "conv_id", "part", "order", F.lit(1).alias("turns")
    ).distinct()
    numbered = _running_sum(distinct, "order", "turns")
    high, low = (
        F.xxhash64(F.lit(seed), "running_turns", "order.content") for seed in range(2)
    )
    turn_hash = high.cast(
        "decimal(19, 0)"
    ) * 2**EXTRA_HASH_BITS + F.shiftrightunsigned(low, 64 - EXTRA_HASH_BITS)
    hashed = numbered.withColumn("hash", turn_hash.cast("decimal(28, 0)")).drop(
        "turns", "order"
    )
    return materialize(
        hashed.withColumnsRenamed(
            {"running_turns": "position", "total_turns": "n_turns"}
        )
    )


def _filter_maximal(hashed: DataFrame) -> DataFrame:
    prefixes = _running_sum(hashed, "position", "hash")
    proper_prefixes = (
        prefixes.filter("position < n_turns").select("running_hash").distinct()
    )
    by_hash = prefixes.filter("position = n_turns").groupBy("running_hash")
    distinct = by_hash.agg(
        *map(
            F.expr,
            [
                "min(conv_id) AS conv_id",
                "max(n_turns) AS n_turns",
                "count(*) AS n_copies",
            ],
        )
    )
    return distinct.join(proper_prefixes, "running_hash", "left_anti").drop(
        "running_hash"
    )
