"""Clean a document collection and pack it into training sequences.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns packed token pieces.  A stage reads ``docs`` from Parquet
files.  Ids may be NULL or repeat: each row is judged by itself, and an empty table gives an
empty one.  Run it on a folder holding ``documents`` and ``labels`` as Parquet:

    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import language, lines, packing, quality, shingles
from millwright.llm.common import stored, table, with_places
from millwright.llm.queries import tokenizer_file


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter."""
    guessed = language.identify(docs, language.fit(docs))
    return guessed.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, scores below 0.7."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit(docs.select("doc_id", "text", "n_chars").join(labels, "doc_id"), metadata=("n_chars",))
    return quality.score_documents(docs, model).where("score >= 0.7").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines found in ten or more documents out of all of them."""
    return lines.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
                                                    ).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the smallest id, or one without an id.

    Rows are told apart by their place in the stored table, not by their id.  So one row of
    several equal ones stays, and where an id stands for two different texts, both stay.
    """
    rows = with_places(docs)
    ranked = rows.select(F.struct(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), "place").alias("row"), "text")
    copies = shingles.near_duplicates(ranked, id_col="row").where("doc_id <> component_id").select("doc_id.place")
    return rows.join(copies, "place", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
