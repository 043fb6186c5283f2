"""Property tests of the text functions against plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from specmart.functions.text import extract_number, split_csv_line, unquote_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"Zé9.-\t')), max_size=8)


def to_csv(fields: list[str]) -> str:
    out = []
    for f in fields:
        if any(c in f for c in ',"') or f.startswith('"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_split_and_unquote_round_trip(spark, rows):
    lines = [(i, to_csv(fields)) for i, fields in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", unquote_fields(split_csv_line(F.col("line"))).alias("f")).collect()}
    assert [got[i] for i in range(len(rows))] == rows


def python_number(text: str | None) -> float | None:
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    try:
        return float(kept) if re.fullmatch(r"[0-9]*\.?[0-9]*", kept) and kept not in ("", ".") else None
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789.,-e lL banaBOX")),
                                             max_size=10)), min_size=1, max_size=30))
def test_extract_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", extract_number(F.col("t")).alias("n")).collect()}
    assert [got[i] for i in range(len(texts))] == [python_number(t) for t in texts]
