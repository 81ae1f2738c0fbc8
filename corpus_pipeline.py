"""From raw documents to the token ids that a language model is trained on.

Each stage is a function of ``(spark, docs, base_dir)`` that returns the table
the next stage works on.  :func:`run` writes every stage's table to the shared
work folder and reads it back, so a stage never repeats the work of an earlier
one.  All stages but the last keep the columns of ``documents``; the mixing stage
adds ``epoch, block_order, doc_order``, and sorting the result by these three gives the
order in which the mixture is read.

An empty table passes through every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.jaccard_join import drop_near_duplicates
from spendcast.llm.language_id import UNKNOWN, fit
from spendcast.llm.mixing import READING_ORDER, mix_documents
from spendcast.llm.sentencepiece_codec import default_model_path, encode_documents, load_model
from spendcast.llm.tables import corpus_table, ship_package, stored

# Small sources are read up to this many times for each time the largest is read.
MAX_REPEATS = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those too short to tell their language.

    Null texts go too.  Rows that repeat an id are judged one by one.
    """
    ship_package(spark)
    found = fit(docs).predict(F.col("text"))
    return docs.withColumn("_language", found).where(
        (F.col("_language.lang_pred") != UNKNOWN) & ~F.col("_language.ambiguous")
    ).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 0.8 over five-word shingles.

    Null and empty texts, and rows without an id, have no copies and stay.  Of rows
    that repeat both id and text, one stays.
    """
    ship_package(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Read every document once, and those of small sources more often.

    Each reading is a row of its own.  Rows that repeat an id are read together;
    those with a null source form one source.
    """
    ship_package(spark)
    return mix_documents(docs, max_repeats=MAX_REPEATS)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, in the mixture's order if it has one; a null text has null ids."""
    ship_package(spark)
    return encode_documents(docs, load_model(default_model_path()), [c for c in READING_ORDER if c in docs.columns])


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the cleaned and mixed corpus under ``base_dir``."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
