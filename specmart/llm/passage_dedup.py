"""Removal of passages that occur earlier in the corpus, by compressed text indexes.

A passage is ``PASSAGE`` consecutive words. Every word covered by a passage that
also starts earlier (in a document of smaller id, or earlier in the same one) is
removed; passages are judged on the texts as they came.

Equal passages have the same least hash among their short word groups. It decides
which index a passage goes to, and passages whose least hash occurs once in the
corpus have no copy and go nowhere. Each index takes the remaining stretches of
text of its own hashes and streams them against itself: a backward search finds
all places of each passage, of which the first one keeps its words. Copies within
a batch of documents are settled there, so frequent passages reach an index once
per batch. Where the stretches of one least hash would overfill an index, as around
a passage that many documents share, each of their passages goes to the index of its
own hash.

Null and blank texts have no words. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.llm.fm_index import FMIndex
from specmart.llm.words import hash_ngrams, hash_words
from specmart.session import materialize

PASSAGE = 20
#: Words of a symbol; a passage is a whole number of symbols.
SYMBOL = 5
#: Words of the groups of which a passage's least hash is taken.
ANCHOR = 6
#: Symbols that one index holds, about.
INDEX_SYMBOLS = 1_500_000


def find_stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, first passage and number of passages of each stretch that shares its place."""
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    groups = hash_ngrams(words, ANCHOR)
    at, covered = np.arange(len(groups)), 1  # place of the first least hash among those covered
    while covered < PASSAGE - ANCHOR + 1:
        step = min(covered, PASSAGE - ANCHOR + 1 - covered)
        at = np.where(groups[at[:-step]] <= groups[at[step:]], at[:-step], at[step:])
        covered += step
    new = np.concatenate(([True], at[1:] != at[:-1]))
    starts = np.flatnonzero(new)
    return groups[at[starts]].view(np.int64), starts, np.diff(np.append(starts, len(at)))


def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Word ranges of passages that start earlier; rows without symbols are repeats as a whole."""
    known = rows["symbols"].isna()
    found = [(rows["doc"][known], rows["start"][known], rows["start"][known] + rows["n"][known] + PASSAGE - 1)]
    rows = rows[~known].sort_values(["doc", "start"])
    if len(rows):
        pad = bytes(4 * SYMBOL)
        raw = np.frombuffer(b"".join(s + pad for s in rows["symbols"]), dtype=np.uint32)
        lengths = rows["symbols"].map(len).to_numpy() // 4 + SYMBOL
        row = np.repeat(np.arange(len(rows)), lengths)
        offset = np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = offset < np.repeat(lengths - SYMBOL, lengths)
        symbols = np.zeros(len(raw), np.int64)
        symbols[inside] = np.unique(raw[inside], return_inverse=True)[1] + 1
        index = FMIndex(symbols, SYMBOL, PASSAGE // SYMBOL)

        asked = np.flatnonzero(offset < rows["n"].to_numpy()[row])
        last = symbols[asked + PASSAGE - SYMBOL]
        low, high = index.first[last], index.first[last + 1]
        for back in range(PASSAGE - 2 * SYMBOL, -1, -SYMBOL):
            several = high - low > 1
            asked, low, high = asked[several], low[several], high[several]
            low, high = index.extend(symbols[asked + back], low, high)
        asked = asked[index.places[low] != asked]
        breaks = np.flatnonzero(np.diff(asked) != 1)
        first, end = asked[np.append(0, breaks + 1)[:len(asked)]], asked[np.append(breaks, -1)[:len(asked)]]
        docs, starts = rows["doc"].to_numpy(), rows["start"].to_numpy()
        found.append((docs[row[first]], starts[row[first]] + offset[first], starts[row[end]] + offset[end] + PASSAGE))
    return pd.DataFrame({name: np.concatenate(parts).astype(np.int64)
                         for name, parts in zip(("doc", "low", "high"), zip(*found))})


def deal_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   index_symbols: int = INDEX_SYMBOLS) -> DataFrame:
    """Stretches that may hold repeated passages, with the ``index`` that each goes to."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    # A stretch is shorter than 16 passages, so its start and length fit one number.
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_stretches(hash_words(text)) for text in batch["text"]]
            keys, starts, counts = map(np.concatenate, zip(*found)) if found else ([], [], [])
            yield pd.DataFrame({"key": keys, "doc": np.repeat(batch["doc"], [len(f[0]) for f in found]),
                                "place": np.multiply(starts, 16) + counts})

    marks = texts.mapInPandas(mark, "key long, doc long, place long")
    symbols = F.col("place") % 16 + PASSAGE
    shared = (marks.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum(symbols).alias("symbols"))
              .where("count > 1").select("key", (F.col("symbols") > index_symbols).cast("long").alias("split")))
    # Places carry in their last bit whether the stretch is split into its passages.
    places = materialize(marks.join(shared, "key").groupBy("doc").agg(
        F.collect_list(F.col("place") * 2 + F.col("split")).alias("places"),
        F.sum(F.when(F.col("split") == 1, F.col("place") % 16 * PASSAGE).otherwise(symbols)).alias("symbols")))
    indexes = 1 + (places.agg(F.sum("symbols")).first()[0] or 0) // index_symbols

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, stretches in zip(batch["doc"], batch["text"], batch["places"]):
                if stretches is None:
                    continue
                words = hash_words(text)
                symbols, groups = hash_ngrams(words, SYMBOL).astype(np.uint32), hash_ngrams(words, ANCHOR)
                split = stretches % 2 == 1
                passages = hash_ngrams(words, PASSAGE).view(np.int64) if split.any() else None
                for start, n in zip(*np.divmod(stretches[split] // 2, 16)):
                    rows.extend((passages[at], doc, at, 1, symbols[at:at + 1 + PASSAGE - SYMBOL].tobytes())
                                for at in range(start, start + n))
                for start, n in zip(*np.divmod(stretches[~split] // 2, 16)):
                    anchors = groups[start:start + PASSAGE - ANCHOR + 1]
                    rows.append((anchors.min().view(np.int64), doc, start, n,
                                 symbols[start:start + n + PASSAGE - SYMBOL].tobytes()))
            found = pd.DataFrame(rows, columns=["key", "doc", "start", "n", "symbols"]).sort_values(["doc", "start"])
            again = found["symbols"].duplicated()
            found.loc[again, "key"] = found.loc[again, "doc"]  # settled, so any index may pass it on
            found["symbols"] = found["symbols"].where(~again, None)
            yield found

    # A left join, so that the texts are shuffled once for this and for the removal.
    return (texts.join(places.select("doc", "places"), "doc", "left")
            .mapInPandas(cut, "key long, doc long, start int, n int, symbols binary")
            .withColumn("index", F.pmod(F.xxhash64("key"), F.lit(indexes))))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      index_symbols: int = INDEX_SYMBOLS) -> DataFrame:
    """Ranges of words (``doc``, ``low``, ``high`` exclusive) covered by repeated passages."""
    return (deal_stretches(docs, id_col, text_col, index_symbols).drop("key").groupBy("index")
            .applyInPandas(find_repeats, "doc long, low long, high long"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space."""
    ranges = repeated_passages(docs, id_col, text_col).groupBy("doc").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, removed):
            words = (text or "").encode().split()
            stays = np.ones(len(words), np.bool_)
            for r in ranges if ranges is not None else ():
                stays[r["low"]:r["high"]] = False
            rows.append((len(words), len(words) - int(stays.sum()),
                         b" ".join(w for w, stay in zip(words, stays) if stay).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return (texts.join(ranges, "doc", "left").select(F.col("doc").alias(id_col), keep("text", "ranges").alias("found"))
            .select(id_col, "found.*"))
