"""Byte-level BPE: texts to token ids and back to the exact bytes.

Ids are kept packed as little-endian unsigned 32-bit integers in one binary
column, the form in which token shards are stored. The vocabulary is one rank
file of fixed size, sent to the executors once.

Null text has no tokens and decodes to no bytes. Special tokens are never
produced: their strings are ordinary text. Very long texts are split only where
the pattern must end a piece, so the ids do not depend on the splitting.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
LONG_TEXT = 200_000
# White space as the split pattern sees it (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{{LONG_TEXT // 4},}}")
# No piece holds a non-space followed by a space, so texts may be cut there.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=4)
def build_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's bytes, built once per Python process."""
    merges = {base64.b64decode(token): int(rank)
              for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a long text, each with whether it is a single piece of the pattern.

    The regex engine cannot match white space runs of a million characters, so
    such a run becomes a piece here: whole at the end of the text, otherwise
    without its last character, which belongs to what follows.
    """
    start = 0
    for run in [*LONG_SPACE.finditer(text), None]:
        stop = run.start() if run else len(text)
        while start < stop:
            cut = SAFE_CUT.search(text, min(start + LONG_TEXT, stop), stop)
            end = cut.start() if cut else stop
            yield text[start:end], False
            start = end
        if run:
            start = run.end() if run.end() == len(text) else run.end() - 1
            yield text[run.start():start], True


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids of one text, packed."""
    if not text:
        return b""
    if len(text) <= LONG_TEXT:
        return np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()
    return b"".join(
        np.array(encoding._encode_single_piece(part) if single else encoding.encode_ordinary(part),
                 dtype="<u4").tobytes()
        for part, single in _parts(text))


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path`` (about a megabyte), shared with the executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode(text: Column, ranks: Broadcast) -> Column:
    """Packed token ids of a text column."""
    @F.pandas_udf("binary")
    def encode_batch(texts: pd.Series) -> pd.Series:
        encoding = build_encoding(ranks.value)
        return pd.Series([encode_text(encoding, t) for t in texts], dtype=object)

    return encode_batch(text)


def decode(tokens: Column, ranks: Broadcast) -> Column:
    """Exact bytes that a column of packed token ids stands for."""
    @F.pandas_udf("binary")
    def decode_batch(packed: pd.Series) -> pd.Series:
        encoding = build_encoding(ranks.value)
        return pd.Series([encoding.decode_bytes(np.frombuffer(p or b"", dtype="<u4").tolist())
                          for p in packed], dtype=object)

    return decode_batch(tokens)


def token_count(tokens: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(tokens) / 4).cast("long")
