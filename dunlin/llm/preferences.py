"""Format chosen and rejected conversations for preference training, using Spark's built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
MAX_LONG = 2**63 - 1
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `separator`, text, `closing` and `gap`. The default is ChatML.

    In roles and texts, `marker` is replaced with `escaped_marker` so that content cannot inject a turn delimiter.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    marker: str = "<|im_"
    escaped_marker: str = "<\\|im_"
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        return F.replace(text, F.lit(self.marker), F.lit(self.escaped_marker))

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))
            return F.concat(header, turn["text"], F.lit(self.closing + self.gap))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)`: spans covering each text of `trained_role` and its `closing`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + len(self.opening)
                + F.length(turn["role"])
                + len(self.separator)
            )
            end = start + F.length(turn["text"]) + len(self.closing)
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct((end + len(self.gap)).alias("length"), spans.alias("spans"))

        initial_state = F.struct(
            F.lit(0).cast("long").alias("length"),
            F.array().cast(SPANS_SCHEMA).alias("spans"),
        )
        return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each pair of conversations as one prompt and two masked completions.

    Both inputs contain turns (conv_id, turn, role, text) and are paired by conv_id. The prompt is the longest common
    prefix of turns, compared by number, role and text. Returns conv_id, `part`, `prompt`, `prompt_turns`, and for each
    side the completion (`chosen`), its turn count (`chosen_turns`) and its loss mask (`chosen_mask`): half-open spans
    of zero-based code point offsets into that completion. The prompt never contributes to the loss.

    Each row covers `turns_per_part` turn numbers, so a typical pair is a single row with `part` 0. Longer pairs
    continue in parts 1, 2 and so on, which are distributed across tasks. Their prompts and completions can be
    concatenated in part order.

    Duplicate rows are dropped. Turns with the same number are ordered by role and text, and turns with a null number
    come last, in a separate part. A null role becomes "unknown", a null text becomes empty, and rows with a null
    conv_id are dropped. Identical conversations have empty completions, and an unpaired conversation has an empty
    prompt. Other columns are ignored, and empty inputs return no rows.
    """
    turns = _turns(chosen, template, "chosen").unionByName(
        _turns(rejected, template, "rejected")
    )
    turns_by_part = turns.groupBy(
        "conv_id", F.expr(f"turn.number div {int(turns_per_part)}").alias("stretch")
    )

    def collect_side(side: str, value: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, value)))

    parts = turns_by_part.agg(
        *(collect_side(side, F.col("turn")).alias(side) for side in SIDES)
    )

    # Compare hashes to detect whether an earlier part differs, so the texts are shuffled only once.
    sides_differ = collect_side("chosen", F.xxhash64("turn")) != collect_side(
        "rejected", F.xxhash64("turn")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    part_metadata = turns_by_part.agg(sides_differ.alias("differs")).select(
        "conv_id",
        "stretch",
        (F.row_number().over(conv_window) - 1).alias("part"),
        F.max("differs")
        .over(conv_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("parted_before"),
    )
    turn_matches = F.array_append(
        F.zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prefix_length = (
        F.when(F.col("parted_before"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    parts_with_prefix = parts.join(part_metadata, ["conv_id", "stretch"]).withColumn(
        "prompt_turns", prefix_length
    )

    completion_cols = []
    for side in SIDES:
        completion_turns = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        completion_cols += [
            template.render(completion_turns).alias(side),
            F.size(completion_turns).alias(f"{side}_turns"),
            template.mask(completion_turns).alias(f"{side}_mask"),
        ]
    prompt = template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias(
        "prompt"
    )
    return parts_with_prefix.select(
        "conv_id", "part", prompt, "prompt_turns", *completion_cols
    )


def _turns(df: DataFrame, template: ChatTemplate, side: str) -> DataFrame:
    turn = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_LONG)).alias("number"),
        template.escape(F.coalesce("role", F.lit(UNKNOWN_ROLE))).alias("role"),
        template.escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(side).alias("side"), turn.alias("turn")
    )
