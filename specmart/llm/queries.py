"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.llm import (fill_middle, html_text, language, mixing, near_vectors, nearest,
                          passage_dedup, secret_scan, shingle_join, tokenizer)
from specmart.sources.tables import read_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _remainder(column: str, divisor: int):
    """crc32 of an id's text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from fitting."""
    docs = read_input(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    profiles = language.fit_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_input(spark, tables_dir, "pages")
    costs = html_text.fit_costs(pages)
    return (pages.select("page_id", "url", html_text.main_text(F.col("html"), costs).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    ranks = tokenizer.load_ranks(
        spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = read_input(spark, tables_dir, "documents").select(
        "doc_id", tokenizer.encode(F.col("text"), ranks).alias("tokens"))
    return tokens.select(
        "doc_id", tokenizer.token_count(F.col("tokens")).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("tokens"), ranks), 256).alias("decoded_sha256"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label, at a cosine of 0.93 or more."""
    return near_vectors.near_duplicates(read_input(spark, tables_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_input(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.similar_documents(read_input(spark, tables_dir, "documents"), size=4, percent=85)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    return mixing.mix_sources(read_input(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is left without repeated passages."""
    kept = passage_dedup.remove_repeated_passages(read_input(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_moved_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the result and of the text put back."""
    made = fill_middle.fill_in_middle(read_input(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       fill_middle.digest("output").alias("output_sha256"),
                       fill_middle.digest(fill_middle.restore("output", "form")).alias("restored_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and the places of all."""
    found = secret_scan.find_secrets(read_input(spark, tables_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.KINDS[:3]]
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
