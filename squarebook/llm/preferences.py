"""Format chosen/rejected conversation pairs for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.llm.frames import broadcast_if_small

_MAX_TURN = (1 << 63) - 1
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``end`` and ``between``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def filled(self, role: Column, text: Column) -> list[Column]:
        """Return the role and text columns with nulls replaced by defaults."""
        return [
            F.coalesce(role, F.lit(self.unknown_role)).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ]

    def header(self, turn: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return F.concat(F.lit(self.before_role), turn.role, F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = F.lit(self.end + self.between)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), turn.text, suffix)
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the (start, stop) character spans of the trained role's rendered text, including end markers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.at + F.length(self.header(turn))
            stop = start + F.length(turn.text) + len(self.end)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
            )
            spans = F.when(turn.role == self.trained_role, appended).otherwise(
                acc.spans
            )
            return F.struct(
                (stop + len(self.between)).alias("at"), spans.alias("spans")
            )

        initial = F.expr(
            "named_struct('at', 0L, 'spans', cast(array() as array<struct<start long, stop long>>))"
        )
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each (conv_id, chosen, rejected) row into a shared prompt and two completions, without a shuffle.

    Both sides are arrays of (role, text) turns. The output columns are conv_id, shared_turns, prompt, chosen,
    chosen_loss, rejected and rejected_loss. The prompt is the longest common prefix of turns, compared by role and
    text. Each completion renders its side's remaining turns, and its loss spans are the characters to train on;
    everything else, including the prompt, is masked.

    Each input row produces one output row, even if its id is null or duplicated. A null role becomes the template's
    unknown role and null text becomes empty. A side that is null or has no turns after the prompt gets an empty
    completion.
    """

    def fill_nulls(turn: Column) -> Column:
        return F.struct(*template.filled(turn.role, turn.text))

    side_cols = [
        F.coalesce(F.transform(side, fill_nulls), F.array()).alias(side)
        for side in _SIDES
    ]
    with_prefix_length = pairs.select("conv_id", *side_cols).withColumn(
        "shared_turns", _common_prefix_length()
    )
    return with_prefix_length.select("conv_id", *_render_columns(template))


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 512
) -> DataFrame:
    """Like ``format_pairs``, but for (conv_id, is_chosen, turn, role, text) rows. Adds ``part`` after ``conv_id``.

    A pair produces one row (part 0) unless its turn numbers reach ``turns_per_row``. Each further range of turn numbers
    then gets its own row, so no conversation is too large for a task; concatenating the parts in order gives the full
    text. Turns are partially aggregated before the shuffle, so co-located sides are shuffled in one row, where their
    shared content compresses well.

    Rows are deduplicated. Turns with the same number are ordered by role and text, and turns with a null number form
    the last part. Rows with a null ``conv_id`` or ``is_chosen`` are dropped. A missing side gets an empty completion.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    turns = turns.dropna(subset=["conv_id", "is_chosen"]).select(
        "conv_id",
        F.call_function("div", turn_number, F.lit(turns_per_row)).alias("part"),
        "is_chosen",
        F.struct(
            turn_number.alias("number"), *template.filled(F.col("role"), F.col("text"))
        ).alias("turn"),
    )
    multipart_ids = (
        turns.groupBy("conv_id")
        .agg((F.min("part") < F.max("part")).alias("is_split"))
        .filter("is_split")
    )
    has_diverged = F.col("agreeing") < F.greatest(*map(F.size, _SIDES))
    divergences = (
        _pair_turns(
            turns.join(broadcast_if_small(multipart_ids), "conv_id", "left_semi")
        )
        .filter(has_diverged)
        .groupBy("conv_id")
        .agg(F.min("part").alias("parted_in"))
    )
    n_shared = F.when(F.col("part") > F.col("parted_in"), 0).otherwise(
        F.col("agreeing")
    )
    pairs = (
        _pair_turns(turns)
        .join(broadcast_if_small(divergences), "conv_id", "left")
        .withColumn("shared_turns", n_shared)
    )
    return pairs.select("conv_id", "part", *_render_columns(template))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 512,
) -> DataFrame:
    """Apply ``format_turns`` to separate chosen and rejected tables of (conv_id, turn, role, text) rows."""
    columns = ["conv_id", "turn", "role", "text"]
    turns = chosen.select(*columns, F.lit(True).alias("is_chosen")).union(
        rejected.select(*columns, F.lit(False))
    )
    return format_turns(turns, template, turns_per_row)


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per (conv_id, part), with the length of their common prefix in that part."""

    def collect_turns(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("turn"))))

    return (
        turns.groupBy("conv_id", "part")
        .agg(
            collect_turns(F.col("is_chosen")).alias("chosen"),
            collect_turns(~F.col("is_chosen")).alias("rejected"),
        )
        .withColumn("agreeing", _common_prefix_length())
    )


def _common_prefix_length() -> Column:
    def turns_equal(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    first_mismatch = F.array_position(
        F.array_append(F.zip_with(*_SIDES, turns_equal), False), False
    )
    return (first_mismatch - 1).cast("int")


def _render_columns(template: ChatTemplate) -> list[Column]:
    n_shared = F.col("shared_turns")
    columns = [
        n_shared,
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
    ]
    for side in _SIDES:
        completion = F.slice(side, n_shared + 1, F.size(side))
        columns += [
            template.render(completion).alias(side),
            template.loss_spans(completion).alias(f"{side}_loss"),
        ]
    return columns
