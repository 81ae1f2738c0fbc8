"""Chat training examples from every speaker's point of view.

A dialogue between several people holds one example for each of them: with
that speaker as the assistant and everyone else as a named user.  The text is
the same dialogue each time; the roles and the spans that count for the loss
rotate.  Everything is built from SQL functions on groups of turns; a long
dialogue has several, and each is rendered for all speakers of the dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Longer dialogues are rendered in parts of this many turn numbers.
TURNS_PER_PART = 512
# The part of the turns without a number; it comes after all others.
UNNUMBERED = -1


def _plain(text: Column) -> Column:
    """Text in which nothing can be read as a marker; null is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(role: Column, speaker: Column) -> Column:
    name = F.regexp_replace(_plain(role), r"\s+", " ")
    return F.concat(
        F.lit(BEGIN),
        F.when(role == speaker, "assistant")
        .when(role == SYSTEM, SYSTEM)
        .when(role.isNull(), "user")
        .otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )


def _views(dialogues: DataFrame) -> DataFrame:
    """For each part, every speaker of its dialogue and where the part begins in that speaker's text."""
    turn = dialogues.select("conv_id", "part", F.explode("turns").alias("t")).select("conv_id", "part", "t.role", "t.text")
    nobody = F.lit(None).cast("string")
    chars = F.length(_header(F.col("role"), nobody)) + F.length(_plain(F.col("text"))) + len(END) + 1
    said = turn.groupBy("conv_id", "part", "role").agg(F.sum(chars).alias("chars"), F.count(F.lit(1)).alias("own"))
    parts = said.groupBy("conv_id", "part").agg(F.sum("chars").alias("chars")).alias("p")
    speaks = said.where(F.col("role") != SYSTEM)
    speakers = speaks.select("conv_id", F.col("role").alias("speaker")).distinct().alias("s")
    views = parts.join(speakers, F.col("p.conv_id").eqNullSafe(F.col("s.conv_id")), "left").select("p.*", "speaker").alias("v")
    same = F.col("v.conv_id").eqNullSafe(F.col("o.conv_id")) & (F.col("v.part") == F.col("o.part")) & (F.col("speaker") == F.col("role"))
    # The speaker's own turns have another header than in the texts of the others.
    change = F.length(_header(F.col("speaker"), F.col("speaker"))) - F.length(_header(F.col("speaker"), nobody))
    length = F.col("v.chars") + F.coalesce(F.col("own") * change, F.lit(0))
    sizes = views.join(speaks.alias("o"), same, "left").select("v.conv_id", "v.part", "speaker", length.alias("length"))
    before = Window.partitionBy("conv_id", "speaker").orderBy(F.col("part") == UNNUMBERED, "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("begins")
    return sizes.select("conv_id", "part", "speaker", begins).groupBy("conv_id", "part").agg(F.collect_list(F.struct(F.col("speaker"), F.col("begins"))).alias("views"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One example per dialogue and speaker from ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, part, speaker, n_turns, begins, text, spans``.  The texts
    of a speaker's parts, joined in order, are the whole dialogue; ``begins`` is
    the place of ``text`` in it.  ``spans`` are the character ranges ``[start,
    end)`` of the whole dialogue that the speaker said in this part, each with
    its end marker; all else is context.

    * Turns are in the order of ``turn``; several with the same number, in that
      of role and text.  Turns without a number come last, in a part of their own.
    * System turns stay system turns; they are nobody's point of view.  A turn
      without a role is an unnamed user's.
    * A null text is an empty turn.  Rows equal in all four columns count once.
    * A dialogue in which nobody speaks gives one example with a null speaker
      and no spans, so that no turn is lost.
    """
    number = F.floor(F.col("turn") / TURNS_PER_PART)
    part = F.coalesce(F.when(number < 0, number + UNNUMBERED).otherwise(number), F.lit(UNNUMBERED)).cast("long")
    kinds = {"turn": "long", "role": "string", "text": "string"}
    row = F.struct(*[F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])
    dialogues = turns.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_set(row)).alias("turns"))
    same = F.col("d.conv_id").eqNullSafe(F.col("v.conv_id")) & (F.col("d.part") == F.col("v.part"))
    views = dialogues.alias("d").join(_views(dialogues).alias("v"), same).select("d.*", F.inline("v.views"))
    rendered = views.withColumn(
        "pieces",
        F.transform(
            "turns",
            lambda t: F.struct(
                _header(t["role"], F.col("speaker")).alias("head"),
                F.concat(_plain(t["text"]), F.lit(END)).alias("body"),
                F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own"),
            ),
        ),
    )
    start = F.struct(F.col("begins").alias("at"), F.expr("CAST(array() AS array<struct<start:long,end:long>>)").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return rendered.select(
        "conv_id",
        "part",
        "speaker",
        F.size("pieces").alias("n_turns"),
        "begins",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, advance, lambda state: state["spans"]).alias("spans"),
    )


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(corpus_table(spark, base_dir, "conversations"))
