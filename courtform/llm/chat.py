"""Render a dialogue once from each participant's perspective.

The selected speaker becomes the assistant, whose turns are the training targets, and every other
participant becomes a named user. The output has one row per turn, with offsets into the full
text, so the format is the same for dialogues of any length. Only built-in DataFrame functions
are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from courtform.llm.corpus import text_or_empty
from courtform.operators.lookup import LookupTable
from courtform.sources.scratch import materialize

TURNS_PER_TASK = 1000
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "speaker", "digest")
_PERSPECTIVE_KEY = ("conversation", "perspective")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the system speakers, which are not participants."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speakers: Sequence[str] = ("system",)

    def defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def takes_part(self, speaker: Column) -> Column:
        return ~speaker.isin(list(self.system_speakers))


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Render one row per conversation, participant and turn.

    The input has ``conv_id``, ``turn``, ``text`` and the speaker column. The output has
    ``conv_id``, ``perspective`` (the participant), ``position`` (zero-based), the message fields
    ``role``, ``name`` and ``content``, and the rendered ``text``. Concatenating the texts by
    position gives the full dialogue, in which a turn spans ``start`` to ``end``. The participant's
    own turns are flagged as ``trained``, and ``loss_start`` to ``loss_end`` covers their content
    and end marker. Offsets are in code points, and end offsets are exclusive.

    Turns are ordered by number, nulls last, with ties broken by speaker and the MD5 of the content.
    Duplicate rows are all rendered. Null text is treated as empty, a null speaker becomes
    ``unknown``, and null ids form one conversation. Empty input and conversations without
    participants produce no rows. Texts are never truncated, and other columns are ignored.
    Conversations with more than ``turns_per_task`` turns are split across tasks, which does not
    affect the result.
    """
    speaker_name = coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER))
    normalised = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        speaker_name.alias("speaker"),
        template.defused(text_or_empty()).alias("content"),
    ).withColumn("digest", md5("content"))
    turn_counts = normalised.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.filter(col("count") > turns_per_task).drop("count")
    )
    if long_conversations.isEmpty():
        return _render_short_dialogues(normalised, template)

    long_lookup = LookupTable(long_conversations, ["conversation"])
    short_dialogues = _render_short_dialogues(
        long_lookup.join(normalised, "left_anti"), template
    )
    return short_dialogues.union(
        _render_long_dialogues(long_lookup.join(normalised, "left_semi"), template)
    )


def _render_short_dialogues(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each conversation as a single block, shuffling its turns only once."""
    speakers = collect_set("speaker").over(Window.partitionBy("conversation"))
    perspective_turns = turns.withColumn("speakers", speakers).withColumn(
        "perspective", explode(F.filter("speakers", template.takes_part))
    )
    zero_offsets = dict.fromkeys(
        ["block", "turns_before", "length_before"], lit(0).cast("long")
    )
    return _render_with_offsets(perspective_turns.withColumns(zero_offsets), template)


def _render_long_dialogues(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render conversations in range-partitioned blocks. Only block sizes go to a single task."""
    # Identical turns are interchangeable, so those from different input partitions can be split up.
    partitioned = turns.withColumn("block", spark_partition_id()).repartitionByRange(
        "conversation", *_TURN_ORDER, "block"
    )
    blocked = materialize(partitioned.withColumn("block", spark_partition_id()))
    participants = blocked.filter(template.takes_part(col("speaker"))).select(
        "conversation", col("speaker").alias("perspective")
    )
    perspective_turns = LookupTable(
        materialize(participants.distinct()), ["conversation"]
    ).join(blocked, "inner")

    block_sizes = (
        perspective_turns.withColumns(_message_columns(template))
        .groupBy(*_PERSPECTIVE_KEY, "block")
        .agg(count("*").alias("turns"), F.sum(length("text")).alias("length"))
    )
    perspective_window = Window.partitionBy(*_PERSPECTIVE_KEY).orderBy("block")
    offset_cols = (
        (F.sum(size_col).over(perspective_window) - col(size_col)).alias(
            f"{size_col}_before"
        )
        for size_col in ("turns", "length")
    )
    # Without the hint, Spark may broadcast the turns to the single task holding the block sizes.
    block_offsets = block_sizes.select(*_PERSPECTIVE_KEY, "block", *offset_cols).hint(
        "shuffle_hash"
    )
    return _render_with_offsets(
        perspective_turns.join(block_offsets, [*_PERSPECTIVE_KEY, "block"]), template
    )


def _message_columns(template: ChatTemplate) -> dict[str, Column]:
    """Build a turn's role, name and rendered text columns for the row's perspective."""
    is_assistant = col("speaker") == col("perspective")
    is_user = template.takes_part(col("speaker")) & ~is_assistant
    role = when(is_assistant, "assistant").when(is_user, "user").otherwise("system")
    name = when(is_user, template.defused(regexp_replace("speaker", r"\s", "_")))
    header = concat(lit(template.start), concat_ws(" name=", role, name), lit("\n"))
    text = concat(header, col("content"), lit(f"{template.end}\n"))
    return {"role": role, "name": name, "text": text}


def _render_with_offsets(
    perspective_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render each block's turns, adding the block's offsets to get dialogue-level positions."""
    block_window = Window.partitionBy(*_PERSPECTIVE_KEY, "block").orderBy(*_TURN_ORDER)
    running_length = F.sum(length("text")).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = perspective_turns.withColumns(_message_columns(template)).withColumns(
        {
            "position": col("turns_before") + row_number().over(block_window) - 1,
            "end": col("length_before") + running_length,
            "trained": col("role") == "assistant",
        }
    )
    loss_end = when(col("trained"), col("end") - 1)
    return rendered.select(
        *[
            "conversation.conv_id",
            "perspective",
            "position",
            "role",
            "name",
            "content",
            "text",
        ],
        (col("end") - length("text")).alias("start"),
        *["end", "trained"],
        (loss_end - len(template.end) - length("content")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
