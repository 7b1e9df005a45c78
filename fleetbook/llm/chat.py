"""Multi-party dialogues rendered from every participant's perspective.

For each participant the dialogue is repeated with that speaker as the
assistant and everyone else as a named user; only the assistant's words are
trained on. The result has one row per message and perspective: the rows of a
perspective, joined in order, are the rendered dialogue. Nothing gathers a
whole conversation, so its length does not matter; ``dialogue_texts`` joins
those that fit in a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def render_perspectives(messages: DataFrame, system_roles: Sequence[str] = ("system",)) -> DataFrame:
    """Render (conv_id, turn, role, text) once per participant.

    ``role`` names the speaker. Speakers in ``system_roles`` are no
    participants: their messages open as ``system`` in every perspective. A
    conversation without participants is rendered once, with a NULL
    ``perspective``. Columns: conv_id, perspective, turn, speaker, ``head``
    (the opening mark with role and name), ``body`` (the text and the closing
    mark) and ``train`` (whether the loss covers ``body``; heads are never
    trained on).

    NULL speakers are a participant called ``unknown``; NULL text is empty;
    messages with a NULL conv_id form one conversation. Repeated messages
    stay repeated. Control marks inside a text are broken up with a space, so
    that a message cannot open another one. Other columns are ignored.
    """
    said = messages.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"))
    is_system = F.col("speaker").isin(*system_roles) if system_roles else F.lit(False)
    people = (said.groupBy("conv_id", F.when(~is_system, F.col("speaker")).alias("perspective")).agg(
        F.count(F.lit(1)).alias("_n")).drop("_n"))
    # A conversation's NULL row stands for its system messages; it is a
    # perspective of its own only where nobody else speaks.
    spoken = people.groupBy("conv_id").agg(F.count("perspective").alias("_speakers"))
    people = (people.withColumnRenamed("conv_id", "_conv")
              .join(spoken, F.col("_conv").eqNullSafe(F.col("conv_id"))).drop("conv_id")
              .where(F.col("perspective").isNotNull() | (F.col("_speakers") == 0)).drop("_speakers"))
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    text = F.replace("text", F.lit("<|im_"), F.lit("<| im_"))
    name = F.regexp_replace("speaker", r"[\r\n<>|]+", " ")
    head = (F.when(is_system, F.lit("<|im_start|>system\n"))
            .when(own, F.lit("<|im_start|>assistant\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))
    return (said.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "perspective", "turn", "speaker", head.alias("head"),
                    F.concat(text, F.lit("<|im_end|>\n")).alias("body"),
                    (own & ~is_system).alias("train")))


def dialogue_texts(rendered: DataFrame) -> DataFrame:
    """Join rendered messages into one row per conversation and perspective.

    ``text`` is the whole dialogue and ``trained`` lists the ``[start, end)``
    character ranges that the loss covers. Messages follow turn, then speaker
    and text. For conversations that fit in a row.
    """
    parts = F.array_sort(F.collect_list(F.struct(
        "turn", "speaker", "body", "head", "train")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc, m):
        body = acc["at"] + F.length(m["head"])
        end = body + F.length(m["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["train"], F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    return (rendered.groupBy("conv_id", "perspective").agg(parts.alias("parts"))
            .select("conv_id", "perspective",
                    F.array_join(F.transform("parts", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                    F.aggregate("parts", start, step)["spans"].alias("trained")))
