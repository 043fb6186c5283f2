"""From raw documents to token ids: language, repeated lines, near copies, mixture, tokens.

Every stage takes the session, the documents the previous one kept and the folder
of the input tables, and returns documents; the last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm import language, line_dedup, mixing, shingle_join, tokenizer
from specmart.llm.queries import RANK_FILE
from specmart.session import new_run_dir
from specmart.sources.tables import read_input


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and set ``lang`` to the one found."""
    profiles = language.fit_profiles(docs)
    found = docs.withColumn("lang", language.predict_language(F.col("text"), profiles)["lang"])
    return found.where(F.col("lang") != language.UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents left without words."""
    left = line_dedup.remove_repeated_lines(docs)
    return (left.where((F.col("_removed") == 0) | F.col("text").rlike(mixing.WORD)).drop("_removed")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = shingle_join.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come up to three times."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed, with ``exact`` telling that they decode to its text."""
    ranks = tokenizer.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.withColumn("tokens", tokenizer.encode(F.col("text"), ranks))
    exact = tokenizer.decode(F.col("tokens"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", tokenizer.token_count(F.col("tokens")).alias("n_tokens"),
                          "tokens", exact.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder, each written before the next."""
    docs, folder = read_input(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
