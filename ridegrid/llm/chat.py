"""Build chat training examples by rendering conversations from each participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.corpus import coalesce_to_empty
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.plans.ordered import with_rank

# Special tokens of the ChatML template.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


def render_chat_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns_df`` has ``conv_id``, ``turn``, ``text`` and the ``speaker_col`` column. Every speaker
    except ``system`` is a participant; the other participants are rendered as named users. The
    result has ``conv_id``, ``part``, ``participant`` and:

    - ``messages``: ``role``, ``name`` (users only) and ``content``, in order;
    - ``text``: the messages in ChatML, with a ``user name=<speaker>`` header on user messages;
    - ``loss_mask``: ``start`` and ``end`` (code points, end exclusive) of each span of ``text``
      to train on, i.e. the participant's message contents including their end tokens.

    A conversation longer than ``max_turns`` messages continues in parts 1, 2 and so on, which
    bounds the group size per task. Each part is rendered for the participants who speak in it.
    Nothing is truncated.

    Rows are deduplicated on the input columns above. Ties on turn number are broken by speaker and
    text, and null turns sort first. A null or empty speaker becomes ``unknown``, null text becomes
    empty, and a conversation with only system messages produces no rows. To prevent turn injection
    in ``text``, special tokens inside a message are escaped with a space, and whitespace and
    ``<|>`` in a name are replaced with ``_``.
    """
    speaker_name = F.coalesce(
        F.nullif(coalesce_to_empty(speaker_col), F.lit("")), F.lit(UNKNOWN_SPEAKER)
    )
    turn_struct = F.struct(
        "turn",
        speaker_name.alias("speaker"),
        coalesce_to_empty("text").alias("content"),
    )
    valid_turns_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", turn_struct.alias("said")
    )
    dialogues_df = (
        _split_long_conversations(valid_turns_df, max_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("said")).alias("dialogue"))
    )
    participants = F.array_remove(F.array_distinct("dialogue.speaker"), SYSTEM_ROLE)
    perspectives_df = dialogues_df.withColumn(
        "participant", F.explode(participants)
    ).select(
        "conv_id",
        "part",
        "participant",
        F.transform("dialogue", _turn_to_message).alias("messages"),
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(_render_header(msg), _render_body(msg), F.lit("\n")),
    )
    return perspectives_df.withColumns(
        {
            "text": F.array_join(rendered, ""),
            "loss_mask": _build_loss_mask(F.col("messages")),
        }
    )


def _split_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column. Only long conversations are ranked, using a distributed sort."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = checkpoint(
        turn_counts_df.filter(F.col("count") > max_turns).select("conv_id")
    )
    unsplit_df = turns_df.withColumn("part", F.lit(0).cast("bigint"))
    if long_ids_df.isEmpty():
        return unsplit_df
    ranked_df = with_rank(
        skew_safe_join(turns_df, long_ids_df, ["conv_id"], "left_semi").distinct(),
        ["conv_id"],
        "said",
    )
    split_df = ranked_df.select(
        "conv_id", "said", F.floor(F.col("rank") / max_turns).alias("part")
    )
    return skew_safe_join(
        unsplit_df, long_ids_df, ["conv_id"], "left_anti"
    ).unionByName(split_df)


def _turn_to_message(said: Column) -> Column:
    role = (
        F.when(said.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .when(said.speaker == F.col("participant"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", said.speaker)
    return F.struct(
        role.alias("role"), name.alias("name"), said.content.alias("content")
    )


def _render_header(message: Column) -> Column:
    name = F.concat(
        F.lit("name="), F.regexp_replace(message["name"], r"(?U)[\s<|>]", "_")
    )
    return F.concat(
        F.lit(MESSAGE_START), F.concat_ws(" ", message.role, name), F.lit("\n")
    )


def _render_body(message: Column) -> Column:
    return F.concat(
        F.replace(message.content, F.lit("<|im_"), F.lit("<| im_")), F.lit(MESSAGE_END)
    )


def _build_loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(_render_header(message))
        end = start + F.length(_render_body(message))
        appended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == "assistant", appended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_state, accumulate_spans).spans
