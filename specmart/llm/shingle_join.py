"""Jaccard join of documents on word shingles, by prefix trees.

Documents with equal shingle sets form one class. Classes that agree on a band
of min-hashes meet in a group; there a prefix tree of the ordered sets is
traversed once per set, sharing the overlap of common beginnings and leaving
out branches whose remaining length can no longer reach the similarity. Every
link is decided by the exact overlap. Two documents at a similarity
of 0.85 miss each other in all bands with a probability below one in a million, at
0.8 below one in ten thousand.

Only links between documents that are not connected yet can change the result,
so groups already connected by the first bands are not compared again.

Null and blank texts have an empty set and link with nothing. Texts shorter than
a shingle are one shingle. Repeated ids count as one document per distinct text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.llm.blocks import split_groups
from specmart.llm.components import connected_components
from specmart.llm.words import hash_ngrams, hash_words, mix
from specmart.session import materialize

BANDS, ROWS = 25, 5
#: Bands compared before the rest; they connect most near copies.
FIRST_BANDS = 2
#: Shingles that one task compares at once, times two.
BLOCK_SHINGLES = 3_000_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text, A to Z folded."""
    return np.unique(hash_ngrams(hash_words(text, lower=True), size))


def min_hash_bands(shingles: np.ndarray) -> np.ndarray:
    """One number per band; sets agree on a band with probability similarity ** ROWS."""
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = seeds[::2], seeds[1::2] | np.uint32(1)
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(flips), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        least = np.minimum(least, ((short[start:start + 2048, None] ^ flips) * factors).min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """``id``, number of shingles, two digests of the set and its bands."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text, size)
                digests = (int(f(found).astype(np.int64)) if len(found) else 0
                           for f in (np.bitwise_xor.reduce, lambda s: mix(s).sum(dtype=np.uint64)))
                rows.append((doc, len(found), *digests, min_hash_bands(found) if len(found) else None))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "digest2", "bands"])

    return docs.mapInPandas(sign, "id long, n long, digest long, digest2 long, bands array<long>")


class PrefixTree:
    """Sets ordered by how common their items are, as a tree of shared beginnings.

    Sorting the sets makes every node a range of neighbours, given by the lengths
    of the beginnings that neighbours share. Items held by one set only cannot
    overlap; they count in the sizes and are not stored.
    """

    def __init__(self, sets: list[np.ndarray], components: np.ndarray):
        items, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        ranks = np.empty(len(items), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(items))
        self.width = int((counts > 1).sum())
        starts = np.cumsum([0, *map(len, sets)])
        kept = [np.sort(own[own < self.width]) for own in
                (ranks[places[i:j]] for i, j in zip(starts[:-1], starts[1:]))]
        order = sorted(range(len(sets)), key=lambda i: kept[i].astype(">u4").tobytes())
        self.order, self.sets = np.array(order), [kept[i] for i in order]
        self.sizes = np.array([len(sets[i]) for i in order])
        self.lengths = np.array(list(map(len, self.sets)))
        self.components = components[self.order].copy()
        self.shared = np.zeros(len(sets), np.int64)
        for i, (one, two) in enumerate(zip(self.sets, self.sets[1:]), 1):
            length = min(len(one), len(two))
            differ = one[:length] != two[:length]
            self.shared[i] = np.argmax(differ) if differ.any() else length

    def join(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of set numbers that connect all similar sets of different components."""
        links: list[tuple[int, int]] = []
        step = max(1, min(1024, 64_000_000 // max(1, self.width)))
        for start in range(0, len(self.sets), step):
            self._join_some(np.arange(start, min(start + step, len(self.sets))), percent, links)
        return [(int(self.order[a]), int(self.order[b])) for a, b in links]

    def _join_some(self, asked: np.ndarray, percent: int, links: list[tuple[int, int]]) -> None:
        """Traverse the tree once for many sets, each with its overlap so far."""
        held = np.zeros((self.width, len(asked)), np.bool_)
        for column, i in enumerate(asked):
            held[self.sets[i], column] = True
        changes = np.concatenate(([0], np.cumsum(self.components[1:] != self.components[:-1])))
        stack = [(0, len(self.sets), 0, np.arange(len(asked)), np.zeros(len(asked), np.int64))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            if changes[low] == changes[high - 1]:  # all below are connected
                apart = self.components[asked[active]] != self.components[low]
                active, overlap = active[apart], overlap[apart]
            if not len(active):
                continue
            end = int(self.shared[low + 1:high].min()) if high - low > 1 else int(self.lengths[low])
            if end > depth:
                overlap = overlap + held[self.sets[low][depth:end]][:, active].sum(axis=0)
            reach = np.minimum(self.lengths[asked[active]], overlap + int(self.lengths[low:high].max()) - end)
            able = reach * (100 + percent) >= percent * (self.sizes[asked[active]] + int(self.sizes[low:high].min()))
            active, overlap = active[able], overlap[able]
            if not len(active):
                continue
            while low < high and self.lengths[low] == end:
                near = overlap * (100 + percent) >= percent * (self.sizes[asked[active]] + self.sizes[low])
                for i in asked[active[near]]:
                    if self.components[i] != self.components[low]:
                        links.append((i, low))
                        self.components[self.components == self.components[i]] = self.components[low]
                        changes = np.concatenate(([0], np.cumsum(self.components[1:] != self.components[:-1])))
                low += 1
            if low < high:
                cuts = [low, *(low + 1 + np.flatnonzero(self.shared[low + 1:high] == end)), high]
                stack.extend((i, j, end, active, overlap) for i, j in zip(cuts[:-1], cuts[1:]))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets' Jaccard similarity is ``percent`` or
    more; ``component_id`` is the smallest id reachable by links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(sign_documents(texts, size))
    same_set = ["n", "digest", "digest2"]
    classes = materialize(signed.where("n > 0").groupBy(*same_set).agg(
        F.min("id").alias("head"), F.first("bands").alias("bands")))
    keys = classes.select("head", "n", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("head").alias("a"), F.max("head").alias("b")).where("a != b")
    wanted = keys.join(shared.select("key"), "key", "left_semi").select(F.col("head").alias("id")).distinct()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"head": batch["id"], "items": sets})

    sets = materialize(texts.join(wanted, "id").mapInPandas(pack, "head long, items binary"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        heads = rows["head"].to_numpy()
        tree = PrefixTree([np.frombuffer(items, dtype=np.uint64) for items in rows["items"]],
                          rows["component"].to_numpy())
        return pd.DataFrame([(heads[a], heads[b]) for a, b in tree.join(percent)], columns=["a", "b"], dtype="int64")

    links = None
    found = classes.select("head", F.col("head").alias("component"))
    for first, last in ((0, FIRST_BANDS), (FIRST_BANDS, BANDS)):
        members = keys.where(F.col("band").between(first, last - 1)).join(found, "head")
        blocks = split_groups(members, "key", "head", "component", "n", BLOCK_SHINGLES)
        new = (blocks.join(sets, "head").select("key", "low", "high", "head", "component", "items")
               .groupBy("key", "low", "high").applyInPandas(link, "a long, b long"))
        links = materialize(new if links is None else new.unionByName(links))
        reached = connected_components(links).withColumnRenamed("id", "head")
        found = classes.select("head").join(reached, "head", "left").select(
            "head", F.coalesce("component", "head").alias("component"))
    labels = classes.select(*same_set, "head").join(found, "head").drop("head")
    return signed.join(labels, same_set, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
