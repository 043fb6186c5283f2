"""Fill-in-the-middle training texts, rearranged from seekable compressed frames.

A text is cut at two places into prefix, middle and suffix, and the middle moves to
the end, behind a mark, so that a model learns to write it from both sides:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it is.

Places are counted in units (see ``frames``) and drawn from a hash of the id, so the
same document is always cut alike. Null and empty texts, and texts that hold a mark
themselves, stay plain. Repeated ids are cut alike, each in its own text. All results
are framed texts; ``read_text`` gives them as strings.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from specmart.llm.frames import FramedText, FrameWriter, pack_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Order of the marks in each form.
FORMS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}


@F.pandas_udf(StructType().add("frames", BinaryType()).add("n", LongType()))
def store(texts: pd.Series) -> pd.DataFrame:
    """Texts (as bytes) in frames, with their numbers of units."""
    frames = [pack_text(text) for text in texts]
    return pd.DataFrame({"frames": frames, "n": [int(FramedText(f).units[-1]) for f in frames]})


def rearrange(packed: bytes, form: str, first: int, second: int) -> tuple[bytes, int | None, int | None]:
    """A framed text in its new order, with the characters of prefix and middle."""
    if form == PLAIN:
        return packed, None, None
    text, writer = FramedText(packed), FrameWriter()
    (low, before), (high, upto) = text.find_unit(first), text.find_unit(second)
    parts = {PREFIX: ((0, 0), low), MIDDLE: (low, high), SUFFIX: (high, (text.count, 0))}
    for mark in FORMS[form]:
        writer.add_text(mark.encode())
        text.copy(*parts[mark], writer)
    return writer.finish(), before, upto - before


def put_back(packed: bytes, form: str) -> bytes:
    """The original framed text of a rearranged one."""
    if form == PLAIN:
        return packed
    text, writer, at = FramedText(packed), FrameWriter(), (0, 0)
    starts = []
    for mark in FORMS[form]:
        at = text.find_text(mark.encode(), at)
        starts.append(at)
    ends = dict(zip(FORMS[form], [*starts[1:], (text.count, 0)]))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        frame, byte = starts[FORMS[form].index(mark)]
        text.copy((frame, byte + len(mark)), ends[mark], writer)
    return writer.finish()


@F.pandas_udf(StructType().add("output", BinaryType()).add("prefix_chars", LongType()).add("middle_chars", LongType()))
def arrange(frames: pd.Series, forms: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    made = [rearrange(*row) for row in zip(frames, forms, first, second)]
    output, prefix, middle = zip(*made) if made else ((), (), ())
    return pd.DataFrame({"output": output, "prefix_chars": pd.array(prefix, "Int64"),
                         "middle_chars": pd.array(middle, "Int64")})


@F.pandas_udf(BinaryType())
def restore(frames: pd.Series, forms: pd.Series) -> pd.Series:
    """Framed original of every framed output."""
    return pd.Series([put_back(*row) for row in zip(frames, forms)], dtype=object)


@F.pandas_udf(StringType())
def read_text(frames: pd.Series) -> pd.Series:
    """Framed texts as strings."""
    return pd.Series([b"".join(FramedText(f).stream()).decode() for f in frames], dtype=object)


@F.pandas_udf(StringType())
def digest(frames: pd.Series) -> pd.Series:
    """SHA-256 of framed texts in lowercase hex, one frame in memory at a time."""
    found = []
    for packed in frames:
        sha = hashlib.sha256()
        for part in FramedText(packed).stream():
            sha.update(part)
        found.append(sha.hexdigest())
    return pd.Series(found, dtype=object)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   rearranged_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``id_col``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` (framed).

    ``rearranged_percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first. The character counts are null for plain texts.
    """
    text = F.col(text_col)
    sha = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(sha, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.coalesce(text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE), F.lit(False))
    stored = docs.select(F.col(id_col).alias("id"), F.array(*draws).alias("draw"), marked.alias("marked"),
                         store(text.cast("binary")).alias("stored"))
    n, draw = F.col("stored.n"), F.col("draw")
    form = (F.when((n == 0) | F.col("marked") | (draw[2] % 100 >= rearranged_percent), PLAIN)
            .when(draw[3] % 100 < spm_percent, SPM).otherwise(PSM))
    cuts = [draw[0] % (n + 1), draw[1] % (n + 1)]
    made = stored.select("id", n.alias("n"), form.alias("form"), F.col("stored.frames").alias("frames"),
                         F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    return (made.withColumn("made", arrange("frames", "form", "first", "second"))
            .select(F.col("id").alias(id_col), "n", "form", "made.prefix_chars", "made.middle_chars", "made.output"))
