"""Format conversation pairs for preference training using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.documents import null_to_empty
from reeltag.operators.joins import LookupTable

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The loss covers the text and the closing of ``trained_role``'s turns. The default is ChatML.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._pieces(turn))), ""
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the ``[start, stop)`` character spans of the `render` output to train on."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            header_len, body_len, separator_len = (
                F.length(piece) for piece in self._pieces(turn)
            )
            start = acc["length"] + header_len
            span = F.struct(start.alias("start"), (start + body_len).alias("stop"))
            spans = F.when(
                turn["role"] == self.trained_role, F.array_append(acc["spans"], span)
            )
            length = start + body_len + separator_len
            return F.struct(
                length.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start int, stop int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def _pieces(self, turn: Column) -> tuple[Column, Column, Column]:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return (
            header,
            F.concat(turn["text"], F.lit(self.closing)),
            F.lit(self.separator),
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and chosen and rejected completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. The ``prompt`` is the longest
    prefix of turns that match on role and text. ``chosen`` and ``rejected`` are the remaining
    turns, and ``chosen_mask`` and ``rejected_mask`` are their `ChatTemplate.loss_mask`. The output
    also has ``n_prompt_turns``, ``n_chosen_turns``, ``n_rejected_turns`` and ``trainable``, which
    is true when both loss masks are non-empty.

    Each conversation produces one row, indexed by ``part``, per ``turns_per_part`` turn numbers, so
    no task collects an unbounded conversation. Typical conversations have only part 0. Longer ones
    are compared part by part; concatenate their parts in order to get the three full strings.

    Null texts become empty and null roles become ``unknown``. Null turn numbers sort last in part
    0, and rows with a null id form one conversation. Rows are deduplicated, and ties on turn number
    are broken by role and text. Identical conversations have empty completions, and a conversation
    present on only one side has an empty prompt. Texts are never truncated, extra columns are
    ignored, and empty inputs produce an empty result.
    """
    turns = _prepare_turns(chosen, is_chosen=True).unionByName(
        _prepare_turns(rejected, is_chosen=False)
    )
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    parts = _end_prompts_at_divergence(turns.withColumn("part", part))
    prompt = F.slice("chosen", 1, F.col("n_common"))
    completions = {
        side: F.slice(side, F.col("n_common") + 1, F.size(side)) for side in SIDES
    }
    return parts.select(
        "key.conv_id",
        "part",
        template.render(prompt).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        F.col("n_common").alias("n_prompt_turns"),
        *(
            (F.size(side) - F.col("n_common")).alias(f"n_{side}_turns")
            for side in SIDES
        ),
    ).withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _prepare_turns(df: DataFrame, is_chosen: bool) -> DataFrame:
    is_unnumbered = F.col("turn").isNull().alias("unnumbered")
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    return df.select(
        F.struct("conv_id").alias("key"),
        "turn",
        F.lit(is_chosen).alias("is_chosen"),
        F.struct(
            is_unnumbered, "turn", role, null_to_empty("text").alias("text")
        ).alias("message"),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per part, with their common prefix length ``n_common``."""

    def collect_sorted(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("message"))))

    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    parts = turns.groupBy("key", "part").agg(
        collect_sorted(F.col("is_chosen")).alias("chosen"),
        collect_sorted(~F.col("is_chosen")).alias("rejected"),
    )
    matches = F.array_append(F.zip_with(*SIDES, turns_match), False)
    return parts.withColumn(
        "n_common", (F.array_position(matches, False) - 1).cast("int")
    )


def _end_prompts_at_divergence(turns: DataFrame) -> DataFrame:
    """Apply `_group_turns_by_part`, zeroing ``n_common`` in parts after the first divergent one."""
    multipart_keys = LookupTable(
        turns.filter(F.col("part") > 0).select("key").distinct(), ["key"]
    )
    if multipart_keys.is_empty:
        return _group_turns_by_part(turns)
    is_divergent = F.col("n_common") < F.greatest(*map(F.size, SIDES))
    divergent_parts = _group_turns_by_part(
        multipart_keys.join(turns, "part", "left_semi")
    ).filter(is_divergent)
    first_divergence = LookupTable(
        divergent_parts.groupBy("key").agg(F.min("part").alias("fork")), ["key"]
    )
    n_common = F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("n_common"))
    return first_divergence.join(
        _group_turns_by_part(turns), "part", "left"
    ).withColumn("n_common", n_common)
