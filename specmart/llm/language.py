"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters), most frequent first. A text gets the language whose profile its
own ranking is nearest to, by the sum of out-of-place distances; an n-gram
missing from a profile counts as ``profile_size`` places.

Texts that are null or hold no letter get ``und`` with score 0, as does every
text when no labelled text exists. Ties go to the language first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
#: Labelled texts per language that the profiles are fitted on.
FIT_TEXTS = 2000
# Letters are folded in runs of this many characters, which bounds memory.
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as packed code points, with their counts."""
    found = []
    for start in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[start:start + BLOCK].lower().encode("utf-32-le", "replace"),
                              dtype=np.uint32)
        codes = np.where(_is_letter()[codes], codes, 32).astype(np.int64)
        codes = np.concatenate(([32], codes, [32]))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        triples = pairs[:-1] << 21 | codes[2:]
        found.append(np.unique(np.concatenate((codes[codes != 32], pairs, triples)),
                               return_counts=True))
    if len(found) <= 1:
        return found[0] if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(places, weights=np.concatenate([c for _, c in found])).astype(np.int64)


def rank_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        kept = counts >= least
        grams, counts = grams[kept], counts[kept]
    return grams[np.lexsort((grams, -counts))][:size]


def fit_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", fit_texts: int = FIT_TEXTS,
                 profile_size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles of the languages in ``labelled``.

    Fits on at most ``fit_texts`` texts per language, those with the smallest
    hash of their id. What reaches the driver is ``profile_size`` numbers per
    language.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    by_hash = Window.partitionBy("lang").orderBy("pick", "id")
    picked = (known.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                           F.xxhash64(F.col(id_col)).alias("pick"))
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= fit_texts)
              .select("id", "lang").distinct())
    texts = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                         F.col(text_col).alias("text")).join(F.broadcast(picked), ["id", "lang"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams, counts = count_ngrams(text)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (texts.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(by_count))
              .where(F.col("place") <= profile_size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "place", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(text: Column, profiles: dict[str, list[int]],
                     profile_size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1: the share of places that agree)."""
    langs = sorted(profiles)
    grams = np.unique(np.array([g for lang in langs for g in profiles[lang]], dtype=np.int64))
    places = np.full((len(grams) + 1, len(langs)), -1, dtype=np.int64)
    for column, lang in enumerate(langs):
        places[np.searchsorted(grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = rank_ngrams(*count_ngrams(text), profile_size)
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        there = places[at]
        distance = np.where(there < 0, profile_size,
                            np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(distance))
        return langs[best], 1.0 - float(distance[best]) / (profile_size * len(own))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predict(text)
