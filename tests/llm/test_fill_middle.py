"""Fill-in-the-middle texts against a plain version on strings. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from specmart.llm import fill_middle, frames

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def plain_version(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"1:{doc}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = [None, "", "a", " ", "é", "one <P> two", "<<S", "S><M", "x" * 200_000, "é" * 150_000, "naïve 漢字🙂 text"]
    made += ["".join(rng.choices("ab é漢🙂<P>SM\n", k=rng.choice([5, 50, 500]))) for _ in range(80)]
    made += ["".join(rng.choices(["word", "w", " ", "🙂", "-"], k=150_000)) for _ in range(6)]
    return dict(enumerate(made))


def test_texts_are_cut_and_put_back(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, frames string")
    made = fill_middle.fill_in_middle(docs).select(
        "*", fill_middle.read_text("output").alias("text"), fill_middle.digest("output").alias("sha"),
        fill_middle.read_text(fill_middle.restore("output", "form")).alias("back")).drop("output").collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in made} == {i: plain_version(i, t) for i, t in texts.items()}
    assert all(r["back"] == (texts[r["doc_id"]] or "") for r in made)
    assert all(r["sha"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in made)


def test_only_cut_frames_are_decompressed(monkeypatch):
    packed = frames.pack_text(b"some words, " * 100_000)
    opened = []
    read = frames.FramedText.read
    monkeypatch.setattr(frames.FramedText, "read", lambda self, n: opened.append(n) or read(self, n))
    text = frames.FramedText(packed)
    fill_middle.rearrange(packed, "psm", int(text.units[-1]) // 3, int(text.units[-1]) // 2)
    assert text.count > 15 and len(set(opened)) <= 4


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
