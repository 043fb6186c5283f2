"""Language profiles, page text and byte-level BPE on small rows. All texts are made up."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from specmart.llm import html_text, language, tokenizer

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

ODD_TEXTS = [None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "12 34", "don't  stop\n\n\nnow ",
             "Zoë größer 東京 🙂 <|endoftext|>", "a" * 1000, "word " * 90_000, "x" + " " * 120_000 + "y",
             "end" + "\n" * 70_000]


def test_language_of_odd_and_held_out_texts(spark):
    learned = [(i, text, lang) for i, (text, lang) in enumerate(
        [("the cat and the dog went to the house of the king", "en"),
         ("der hund und die katze gehen in das haus des königs", "de")] * 5)]
    profiles = language.fit_profiles(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame(
        [(1, "the king of the house"), (2, "das haus und der könig"), (3, None), (4, ""), (5, "123 !?"),
         (6, "the house " * 200_000)], "id int, text string")
    found = {r["id"]: r["p"] for r in texts.select(
        "id", language.predict_language(F.col("text"), profiles).alias("p")).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= p["score"] <= 1 for p in found.values())


def test_language_without_labelled_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    profiles = language.fit_profiles(empty)
    row = spark.createDataFrame([("words here",)], "text string").select(
        language.predict_language(F.col("text"), profiles).alias("p")).first()
    assert (row["p"]["lang"], row["p"]["score"]) == ("und", 0.0)


def test_tokens_round_trip_and_equal_the_library(spark):
    ranks = tokenizer.load_ranks(spark, RANKS)
    rows = (spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string")
            .withColumn("tokens", tokenizer.encode(F.col("text"), ranks))
            .withColumn("back", tokenizer.decode(F.col("tokens"), ranks)).collect())
    encoding = tokenizer.build_encoding(ranks.value)
    for row in rows:
        assert bytes(row["back"]) == (row["text"] or "").encode()
        if len(row["text"] or "") < 100_000 or "word" in row["text"]:
            ids = encoding.encode_ordinary(row["text"] or "")
            assert bytes(row["tokens"]) == struct.pack(f"<{len(ids)}I", *ids)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="ad">Buy now</div><article><h1>Tall  trees</h1><p>Oaks &amp; elms grow <b>s</b>low.<p>They last.
<script>var x = "<p>no</p>";</script></article><div id="comments"><p>First!</p></div><footer>Legal</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Tall trees Oaks & elms grow slow. They last."), (None, ""), ("", ""), ("plain words", "plain words"),
    ("<p>cut off <b", "cut off"), ("<nav>Menu</nav>", "")])
def test_page_text(spark, html, text):
    pages = spark.createDataFrame([(i, PAGE) for i in range(6)], "page_id int, html string")
    costs = html_text.fit_costs(pages)
    assert html_text.extract_text(html, costs) == text


LONG = "Oaks and elms grow slowly in the old wood " * 5


@pytest.mark.parametrize("part, kept", [
    ('<p title="the hidden door">A door.</p>', True), ('<div class="mt-4 hidden lg:block">A door.</div>', True),
    ('<div class="search">A door.</div>', True), ("<div hidden>A door.</div>", False),
    ('<div style="display: none">A door.</div>', False), ('<div role="search">A door.</div>', False)])
def test_only_parts_marked_as_hidden_are_left_out(part, kept):
    text = html_text.extract_text(f"<body><article><p>{LONG}</p>{part}<p>The end.</p></article></body>", {"p": 0.1})
    assert text == f"{LONG}{'A door. ' if kept else ''}The end."


def test_all_articles_of_the_main_part_stay():
    page = f"<body><nav>Menu</nav><main><article><p>{LONG}</p></article><p>Buy</p><article><p>Short.</p></article></main></body>"
    assert html_text.extract_text(page, {"p": 0.1}) == f"{LONG}Short."


@pytest.mark.parametrize("html, text", [
    (f'<body><div class="elementor-widget-wrap"><p>{LONG}</p></div></body>', LONG),
    (f'<body><div class="layout has-sidebar"><p>{LONG}</p><div class="sidebar">More</div></div></body>', LONG),
    (f'<body><div class="widget"><p>{LONG}</p></div><div class="site-footer">Legal</div></body>', LONG),
    (f'<form><div><p>{LONG}</p></div></form>', LONG),
    (f'<article><h2 id="related-work">Related work</h2><p>{LONG}</p></article>', f"Related work {LONG}"),
    (f'<article><p>{LONG}</p></article><div id="comments"><p>{LONG * 9}</p></div>', LONG),
    (f"<div><a>Home</a></div><article><h1>Tall trees</h1><div><p>{LONG}</p></div><div><p>The end.</p></div>"
     "<ul><li><a>Oak</a></li><li><a>Elm</a></li></ul></article><div><a>Next</a></div>",
     f"Tall trees {LONG} The end. Oak Elm"),
    (f"<body><div><h1>Tall trees</h1><div><p>{LONG}</p></div><div><p>The end.</p></div></div></body>",
     f"Tall trees {LONG} The end.")])
def test_whole_article_is_kept(html, text):
    costs = {tag: 2.4 for name in ("div", "a", "li", "ul") for tag in (name, f"/{name}")}
    costs |= {tag: html_text.BORDER_COST for tag in ("article", "/article", "main", "/main")}
    assert html_text.extract_text(html, costs) == " ".join(text.split())
