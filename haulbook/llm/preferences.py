"""Format chosen and rejected conversations as one prompt and two masked completions, entirely in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.corpus import empty_spans, span

_PART_KEY = ["pair", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def render(self, turns: Column) -> Column:
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), self.body(turn))
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the loss mask as code point spans over each rendered `learned_role` text and its end marker."""

        def make_state(length: Column, spans: Column) -> Column:
            return F.struct(length.alias("length"), spans.alias("spans"))

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            updated_spans = F.array_append(acc["spans"], span(start, end))
            return make_state(
                end,
                F.when(turn["role"] == self.learned_role, updated_spans).otherwise(
                    acc["spans"]
                ),
            )

        return F.aggregate(turns, make_state(F.lit(0), empty_spans()), add_turn)[
            "spans"
        ]


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair conversations by id and render their longest common prefix of turns as a shared prompt.

    Both inputs have one row per turn, with the id, `turn`, `role` and `text`. The result has the id, `prompt`,
    `n_prompt_turns`, and each side's remaining turns as `chosen` and `rejected`. `chosen_mask` and `rejected_mask`
    list the completion spans that contribute to the loss; the prompt never does. Masks are computed from lengths,
    so template markers inside a text are left unescaped and do not affect the offsets.

    Conversations are chunked rather than collected whole. Each row covers `turns_per_part` turn numbers and is
    indexed by `part`; concatenate the parts in order to get the full prompt and completions. Typical pairs have only
    part 0. In longer conversations, shared turns must have the same turn numbers on both sides.

    Turns are deduplicated and sorted by number (nulls first), then by role and text. A null text is treated as
    empty, and a null role defaults to the template's `missing_role`. Rows with a null id form one pair. If a side is
    missing, its completion and the prompt are empty; identical sides produce two empty completions. Other columns
    are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
            "role"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    pair_key = F.struct(F.col(id_column).alias("id"))
    part_index = F.floor(F.greatest(turn["turn"], F.lit(0)) / turns_per_part)
    chosen, rejected = (
        df.select(
            pair_key.alias("pair"),
            part_index.alias("part"),
            turn.alias("turn"),
            F.lit(side).alias("side"),
        )
        for side, df in (("chosen", chosen), ("rejected", rejected))
    )
    parts = (
        chosen.union(rejected)
        .groupBy(*_PART_KEY)
        .agg(_collect_turns("chosen"), _collect_turns("rejected"))
        .withColumn("common", _common_prefix_length(F.col("chosen"), F.col("rejected")))
    )
    n_prompt_turns = F.when(F.col("after_fork"), 0).otherwise(F.col("common"))
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side))
        for side in ("chosen", "rejected")
    }
    return parts.join(_parts_after_divergence(parts), _PART_KEY, "left").select(
        F.col("pair.id").alias(id_column),
        "part",
        n_prompt_turns.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _collect_turns(side: str) -> Column:
    return F.sort_array(
        F.collect_set(F.when(F.col("side") == side, F.col("turn")))
    ).alias(side)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Count the leading turns that match on role and text."""
    matches = F.zip_with(
        left,
        right,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _parts_after_divergence(parts: DataFrame) -> DataFrame:
    """Return the parts after the first one where the sides diverge. Their turns are excluded from the prompt."""
    differs = F.col("common") < F.greatest(F.size("chosen"), F.size("rejected"))
    first_divergent_part = F.min(F.when(F.col("differs"), F.col("part"))).over(
        Window.partitionBy("pair")
    )
    flags = parts.select(*_PART_KEY, differs.alias("differs"))
    return flags.select(
        *_PART_KEY, (F.col("part") > first_divergent_part).alias("after_fork")
    ).filter("after_fork")
