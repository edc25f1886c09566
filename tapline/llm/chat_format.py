"""Training texts from conversations, one for each participant's perspective.

The participant speaks as the assistant, everyone else as a named user.  Spans
mark what the participant says, the only part a model should learn to produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TURNS = 512

_SEGMENTS = """
    flatten(transform(turns, t -> array(
        struct(case when t.role = 'system' then '<|system|>\\n' when t.role = speaker then '<|assistant|>\\n'
                    else concat('<|user name=', t.role, '|>\\n') end as text, false as learn),
        struct(concat(t.text, '<|end|>') as text, t.role = speaker as learn),
        struct('\\n' as text, false as learn))))"""
_SPANS = """
    aggregate(segments, struct(0 as at, cast(array() as array<struct<begin:int,length:int>>) as spans),
        (a, s) -> struct(a.at + length(s.text) as at,
                         if(s.learn, array_append(a.spans, struct(a.at as begin, length(s.text) as length)), a.spans) as spans),
        a -> a.spans)"""


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each participant of each conversation: conv_id, part, speaker, text and learn_spans.

    ``conversations`` has conv_id, turn, role and text.  Every role but
    ``system`` is a participant.  Turns are in order of turn, then role and text;
    those without a number come first.  Conversations are cut every
    ``part_turns`` turn numbers, so one row stays bounded; every part is rendered
    for all participants of the conversation and begins with the system turns of
    the parts before it.  A null role is the
    participant ``unknown``, a null text is empty, repeated rows count once, and
    marker brackets inside texts and roles are broken up with a space.  Spans
    count characters from 0.
    """
    clean = lambda c, default: F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |"))
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
        F.struct("turn", clean("role", "unknown").alias("role"), clean("text", "").alias("text")).alias("turn"))
    # What the parts of a long conversation share joins their turns as further rows, so no task needs a whole conversation.
    shared = (turns.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"), F.collect_set("turn.role").alias("roles"),
        F.collect_set(F.when(F.col("turn.role") == "system", F.struct("part", "turn"))).alias("system"))
        .where("size(parts) > 1").select("conv_id", F.explode("parts").alias("part"), "roles", "system"))
    grouped = (turns.distinct().unionByName(shared, allowMissingColumns=True).groupBy("conv_id", "part")
               .agg(F.sort_array(F.collect_list("turn")).alias("own"), F.first("roles", True).alias("roles"),
                    F.first("system", True).alias("system"))
               .withColumn("before", F.sort_array(F.filter("system", lambda s: s["part"] < F.col("part"))))
               .withColumn("turns", F.concat(F.coalesce("before.turn", F.array()), "own")))
    speakers = F.array_sort(F.array_distinct(F.filter(F.coalesce("roles", "turns.role"), lambda r: r != "system")))
    return (grouped.withColumn("speaker", F.explode(speakers)).withColumn("segments", F.expr(_SEGMENTS))
            .select("conv_id", "part", "speaker", F.array_join(F.col("segments.text"), "").alias("text"),
                    F.expr(_SPANS).alias("learn_spans")))
