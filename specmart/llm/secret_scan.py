"""Secrets in texts: strings of known forms, and strings that look random.

Three forms are known: a value assigned to a name such as ``password``, an access key
id and a run of hexadecimal digits. Besides them, every long string without spaces is
put through a battery of randomness tests for the encoding that its characters suggest:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: how often does the string change between the halves of the alphabet?
* serial correlation: do neighbours depend on each other?

A short piece of ordinary text can pass such tests by luck, a long one hardly can. So
each string is matched with a control: equally many characters of the same alphabet
from the ordinary words around it. Among strings of one encoding and similar length, the
controls that pass tell how many of the strings pass by luck, and the level to pass is
set so that at most ``FALSE_SHARE`` of those reported are expected to be ordinary. A
class with fewer than 1 / ``FALSE_SHARE`` strings reports none.

Null and empty texts hold no secrets. Places count characters from 0; the end is exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from math import erfc, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specmart.llm.tables import written

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
#: Random strings that lie in a span of a known form; they count in the statistics only.
KNOWN = len(KINDS)
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
LEAST_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Alphabets of the encodings, smaller ones first.
ALPHABETS = (digits, digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase,
             ascii_uppercase + "234567", digits + ascii_lowercase, digits + ascii_uppercase,
             ascii_uppercase + ascii_lowercase, digits + ascii_uppercase + ascii_lowercase,
             ascii_uppercase + ascii_lowercase + digits + "+/", ascii_uppercase + ascii_lowercase + digits + "-_",
             ascii_uppercase + ascii_lowercase + digits + "+/-_")
PLACES = [{char: place for place, char in enumerate(alphabet)} for alphabet in ALPHABETS]
FALSE_SHARE = 0.05
#: Steps of the level that a class of strings has to pass.
LEVELS = 50
#: Characters searched for a control, times the string's length.
CONTROL_REACH = 60


def randomness(text: str, encoding: int) -> float:
    """How well a string agrees with independent, equally likely characters: 0 (not at all) to 1.

    The least p-value of the three tests, times three.
    """
    places, size, n = PLACES[encoding], len(ALPHABETS[encoding]), len(text)
    values = np.array([places[char] for char in text])
    uneven = (np.bincount(values, minlength=size) ** 2).sum() * size / n - n
    spread = 2 / (9 * (size - 1))  # the cube root of chi-squared is nearly normal
    frequency = erfc(((uneven / (size - 1)) ** (1 / 3) - 1 + spread) / sqrt(2 * spread)) / 2
    upper = values >= size / 2
    share = 2 * (size // 2) * (size - size // 2) / size**2
    changes = int((upper[1:] != upper[:-1]).sum())
    runs = erfc(abs(changes - (n - 1) * share) / sqrt(2 * (n - 1) * share * (1 - share)))
    centred = (values - (size - 1) / 2) / sqrt((size**2 - 1) / 12)
    serial = erfc(abs((centred[1:] * centred[:-1]).sum()) / sqrt(2 * (n - 1)))
    return min(1.0, 3 * min(frequency, runs, serial))


def infer_encoding(text: str) -> int:
    """The smallest alphabet that holds all characters."""
    chars = set(text)
    return next(i for i, places in enumerate(PLACES) if chars <= places.keys())


def control_text(text: str, start: int, end: int, encoding: int) -> str:
    """As many characters of the encoding as a string has, from the ordinary words around it.

    For a string of small and capital letters, words get capitals as in joined names.
    """
    reach, places, string = CONTROL_REACH * (end - start), PLACES[encoding], text[start:end]
    around = STRING.sub(" ", text[max(0, start - reach):start] + " " + text[end:end + reach])
    if string.lower() != string:
        around = around.upper() if string.upper() == string else around.title()
    chars = [char for char in around if char in places]
    return "".join(chars[:end - start])


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the strings of known forms, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def scan_text(text: str | None) -> list[tuple]:
    """Start, kind, end, encoding, score and the control's score of all spans, in order.

    Strings of known forms have no scores (-1).
    """
    if not text:
        return []
    known = known_spans(text)
    found = [(*span, -1, -1.0, -1.0) for span in known]
    for m in STRING.finditer(text):
        start, end = m.span()
        encoding = infer_encoding(m[0])
        control = control_text(text, start, end, encoding)
        kind = KNOWN if any(low < end and start < high for low, _, high in known) else KINDS.index(RANDOM)
        found.append((start, kind, end, encoding, randomness(m[0], encoding),
                      randomness(control, encoding) if len(control) == end - start else 0.0))
    return sorted(found)


def scan(text: Column) -> Column:
    """All spans of a text column, one array for each of their numbers."""
    @F.pandas_udf("start array<int>, kind array<int>, end array<int>, encoding array<int>, "
                  "score array<double>, control array<double>")
    def scan_batch(texts: pd.Series) -> pd.DataFrame:
        rows = [list(map(list, zip(*scan_text(text)))) or [[] for _ in range(6)] for text in texts]
        return pd.DataFrame(rows, columns=["start", "kind", "end", "encoding", "score", "control"])

    return scan_batch(text)


def level_of(score: Column) -> Column:
    return F.floor(score * LEVELS).cast("int")


def length_class(span: Column) -> Column:
    """Number of a span's encoding and length; a class ends at 1.4 times its least length."""
    length = F.floor(2 * F.log2((span["end"] - span["start"]).cast("double")))
    return (span["encoding"] * 64 + length).cast("int")


def needed_levels(counts: Iterable[tuple[int, int, int, int]], false_share: float) -> dict[int, int]:
    """Least level of each class at which few enough controls pass.

    ``counts`` holds class, level, strings and controls at that level.
    """
    classes: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
    for group, level, strings, controls in counts:
        classes[group][level] = strings, controls
    needed = {}
    for group, levels in classes.items():
        passed = lucky = 0
        for level in sorted((level for level in levels if level > 0), reverse=True):
            passed, lucky = passed + levels[level][0], lucky + levels[level][1]
            if lucky + 1 <= false_share * passed:
                needed[group] = level
    return needed


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """``id_col`` and ``spans`` (``kind``, ``start``, ``end``) of every text, by start and then kind."""
    scanned = docs.select(F.col(id_col).alias("id"), scan(F.col(text_col)).alias("found")).select("id", "found.*")
    fields = ("start", "kind", "end", "encoding", "score", "control")
    found = written(scanned.select("id", F.arrays_zip(*fields).alias("found")))
    tested = found.select(F.explode("found").alias("s")).where("s.encoding >= 0")
    levels = tested.select(length_class(F.col("s")).alias("class"),
                           F.posexplode(F.array(level_of(F.col("s.score")), level_of(F.col("s.control"))))
                           .alias("is_control", "level"))
    # At most one row for each class and level.
    counts = levels.groupBy("class", "level").agg(F.sum(1 - F.col("is_control")), F.sum("is_control")).collect()
    needed = needed_levels(counts, false_share)
    # No score reaches the level of class -1, which keeps the map from being empty.
    least = F.create_map(*[F.lit(x) for item in [(-1, LEVELS + 1), *needed.items()] for x in item])

    def reported(span: Column) -> Column:
        enough = F.coalesce(level_of(span["score"]) >= F.try_element_at(least, length_class(span)), F.lit(False))
        return (span["kind"] < KINDS.index(RANDOM)) | (span["kind"] == KINDS.index(RANDOM)) & enough

    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col("id").alias(id_col), F.transform(F.filter("found", reported), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
