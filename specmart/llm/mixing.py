"""Mixing sources to target weights with an exact splitting tree.

Every source gets a share of all words by its weight, at most ``MOST_REPEATS``
times its own words; what is cut off goes to the other sources by weight. A share
is met by taking all documents of the source as often as it fits and then
documents in a random order until the rest is filled, passing over those that are
longer than what is left. One of these is taken at the end if that comes nearer.

The documents of a source form units in random order. A binary tree over the
output shards splits the units drawn from all sources: at each node the left half
gets a multivariate hypergeometric draw, so every shard holds the mixture that a
full shuffle would give it, without one. Each shard then takes its own disjoint
range of every source's units and shuffles them locally.

Null or blank texts have no words and are taken as often as their source's whole
passes. Without any words every share is zero. Null is a source of its own. The
same input gives the same mixture however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
#: Least number of output shards, and words of a shard from which on there are more.
SHARDS, SHARD_WORDS = 16, 20_000_000
#: Documents in a block, the smallest part of a source that is drawn whole.
BLOCK_DOCS = 256
#: Most units of a source that the tree deals out in one pass, and most shards.
UNITS = 1024


def share_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` words to sources with ``source_size`` words and a ``weight``.

    Sources are filled in the order in which they reach their limit; the level at
    which the others stop is the highest one met on the way.
    """
    limit = F.col("source_size") * MOST_REPEATS
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def _draw_left(quotas: Column, left: Column, *node: Column) -> Column:
    """Units per source that the left child gets, drawn without replacement."""
    def draw(state: Column, quota: Column) -> Column:
        def next_unit(s: Column, i: Column) -> Column:
            luck = F.pmod(F.xxhash64(*node, quota["source"], i), F.lit(1 << 30)) / (1 << 30)
            taken = ((i > 0) & (luck * s["all"] < s["left"])).cast("int")
            return F.struct((s["all"] - (i > 0).cast("int")).alias("all"), (s["left"] - taken).alias("left"),
                            (s["n"] + taken).alias("n"))

        end = F.aggregate(F.sequence(F.lit(0), quota["units"]),
                          F.struct(state["all"].alias("all"), state["left"].alias("left"), F.lit(0).alias("n")),
                          next_unit)
        # A one-element transform names the drawn numbers, so they are computed once.
        return F.transform(F.array(end), lambda e: F.struct(
            e["all"].alias("all"), e["left"].alias("left"),
            F.concat(state["drawn"], F.array(e["n"])).alias("drawn")))[0]

    total = F.aggregate(quotas, F.lit(0), lambda n, q: n + q["units"])
    start = F.struct(total.alias("all"), F.floor(total * left).cast("int").alias("left"),
                     F.array().cast("array<int>").alias("drawn"))
    return F.aggregate(quotas, start, draw)["drawn"]


def split_among_shards(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal ``units`` of every ``source`` to shards: rows of ``source`` and ``ends``.

    Shard i gets the units from ``ends[i - 1]`` up to ``ends[i]``.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "units"))).alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    width = shards
    while width > 1:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        share = (middle - F.col("low")) / (F.col("high") - F.col("low"))
        halves = nodes.withColumn("drawn", _draw_left(F.col("quotas"), share, F.col("low"), F.col("high")))
        left = F.transform("quotas", lambda q, i: F.struct(
            q["source"].alias("source"), F.get("drawn", i).alias("units")))
        right = F.transform("quotas", lambda q, i: F.struct(
            q["source"].alias("source"), (q["units"] - F.get("drawn", i)).alias("units")))
        children = F.filter(F.array(
            F.struct(F.col("low").alias("low"), middle.alias("high"), left.alias("quotas")),
            F.struct(middle.alias("low"), F.col("high").alias("high"), right.alias("quotas"))),
            lambda child: child["low"] < child["high"])
        nodes = halves.select(F.explode(children).alias("node")).select("node.*")
        width = (width + 1) // 2
    dealt = nodes.select("low", F.inline("quotas"))
    upto = F.sum("units").over(Window.partitionBy("source").orderBy("low"))
    return (dealt.select("source", F.struct("low", upto.alias("end")).alias("end")).groupBy("source")
            .agg(F.transform(F.sort_array(F.collect_list("end")), lambda e: e["end"]).alias("ends")))


def fill_rest(blocked: DataFrame, rest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that fill the ``rest`` words of every source (``own``).

    Takes whole blocks in order, without documents longer than what is left, then the
    longest documents of the next block that still fit. What is then left is less than
    any document passed over; the blocks behind are searched for it in the same way.

    Returns ``spans`` of blocks per source, each from after ``low`` to before ``high`` for
    documents of up to ``most`` words, and the ids ``picked`` from the blocks between.
    """
    id_type = dict(blocked.dtypes)["id"]
    fits = F.aggregate(
        F.sort_array(F.collect_list(F.struct("size", "id")), asc=False),
        F.struct(F.first("room").alias("left"), F.array().cast(f"array<{id_type}>").alias("ids")),
        lambda s, d: F.when(d["size"] <= s["left"], F.struct(
            (s["left"] - d["size"]).alias("left"), F.concat(s["ids"], F.array(d["id"])).alias("ids"))).otherwise(s))
    state = rest.select("own", F.lit(-1).cast("long").alias("low"), F.col("rest").cast("double").alias("left"))
    spans = picked = None
    while True:
        fitting = (blocked.select("source", "block", "size", "id")
                   .join(state, F.col("source").eqNullSafe(F.col("own")))
                   .where("block > low and size > 0 and size <= left"))
        upto = F.sum("words").over(Window.partitionBy("own").orderBy("block"))
        cuts = (fitting.groupBy("own", "low", "left", "block").agg(F.sum("size").alias("words"))
                .withColumn("room", F.col("left") - upto + F.col("words"))
                .groupBy("own", "low", "left")
                .agg(F.min(F.when(F.col("words") > F.col("room"), F.struct("block", "room"))).alias("cut")))
        cuts = materialize(cuts.select("own", "low", "left", "cut.block", "cut.room"))
        span = cuts.select("own", "low", F.col("block").alias("high"), F.col("left").alias("most"))
        at = cuts.where("block is not null").select(F.col("own").alias("o"), F.col("block").alias("at"), "room")
        some = materialize(
            fitting.join(at, F.col("own").eqNullSafe(F.col("o")) & (F.col("block") == F.col("at")))
            .where("size <= room").groupBy("own", "at").agg(fits.alias("fit"))
            .select("own", "at", F.col("fit.ids").alias("picked"), F.col("fit.left").alias("left")))
        spans = span if spans is None else spans.unionByName(span)
        picked = some if picked is None else picked.unionByName(some)
        # Where nothing of a block fits, the search goes on behind it with the same room.
        state = materialize(at.join(some.select(F.col("own").alias("s"), "left"), F.col("o").eqNullSafe(F.col("s")), "left")
                            .select(F.col("o").alias("own"), F.col("at").alias("low"),
                                    F.coalesce("left", "room").alias("left")).where("left >= 1"))
        if state.isEmpty():
            return (spans.groupBy("own").agg(F.collect_list(F.struct("low", "high", "most")).alias("spans")),
                    picked.select("own", "at", "picked"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), shards: int | None = None) -> DataFrame:
    """How often every document is taken and into which shards.

    ``weights`` are dealt to the sources in the order of their names, repeating. The
    number of ``shards`` follows from the size of the mixture unless it is given.
    Returns ``id_col``, ``size``, ``source_size``, ``target``, ``taken`` (words) and
    ``shards``, one entry per time that the document is taken.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(by_name, F.lit(len(weights))) + 1)
    sources = share_targets(sized.groupBy("source")
                            .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
                            .withColumn("weight", weight))
    passes = F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)).cast("int")
    sources = materialize(sources.select(
        "source", "source_size", "target", passes.alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("rest"),
        F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks"), F.least("docs", F.lit(UNITS)).cast("int").alias("units")))
    if shards is None:
        words = sources.agg(F.sum("source_size")).first()[0] or 0
        shards = min(UNITS, max(SHARDS, words // SHARD_WORDS))
    blocked = (sized.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
               .drop("own").withColumn("place", F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 40)) / (1 << 40))
               .withColumn("block", F.floor(F.col("place") * F.col("blocks"))))

    spans, picked = fill_rest(blocked, sources.select(F.col("source").alias("own"), "rest"))

    # The last pass takes part of the documents, so it gets that part of the units.
    last = F.ceil(F.coalesce(F.try_divide("rest", F.col("source_size")), F.lit(0)) * F.col("units")).cast("int")
    quotas = sources.select("source", (F.col("units") * F.col("passes") + last).cast("int").alias("units"))
    ends = split_among_shards(quotas, shards).withColumnRenamed("source", "own")
    own_source = F.col("source").eqNullSafe(F.col("own"))
    dealt = (blocked.join(spans, own_source, "left").drop("own")
             .join(picked, own_source & (F.col("block") == F.col("at")), "left").drop("own", "at")
             .join(ends, own_source, "left"))
    whole = F.exists("spans", lambda s: (F.col("block") > s["low"]) & (F.col("size") <= s["most"])
                     & (s["high"].isNull() | (F.col("block") < s["high"])))
    once_more = (F.col("size") > 0) & (F.coalesce(whole, F.lit(False))
                                       | F.coalesce(F.array_contains("picked", F.col("id")), F.lit(False)))
    dealt = dealt.withColumn("once_more", once_more)
    # What no passed-over document fits into may still be nearer to the shortest of them than to nothing.
    gaps = dealt.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("once_more"), F.col("size")).otherwise(0))).alias("gap"),
        F.min(F.when(~F.col("once_more") & (F.col("size") > 0), F.struct("size", "id"))).alias("next"))
    extra = gaps.where(F.col("next.size") < 2 * F.col("gap")).select(F.col("source").alias("lacks"), F.col("next.id").alias("extra"))
    dealt = dealt.join(extra, F.col("source").eqNullSafe(F.col("lacks")), "left")
    times = F.col("passes") + (F.col("once_more") | F.coalesce(F.col("extra") == F.col("id"), F.lit(False))).cast("int")
    unit = F.floor(F.col("place") * F.col("units")).cast("int")
    last_unit = F.floor(F.pmod(F.xxhash64("id", F.lit(12)), F.lit(1 << 40)) / (1 << 40) * last).cast("int")
    slots = F.transform(F.filter(F.sequence(F.lit(0), times), lambda i: i < times),
                        lambda i: i * F.col("units") + F.when(
                            i < F.col("passes"), F.pmod(unit + i * 37, F.col("units"))).otherwise(last_unit))
    return dealt.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times).alias("taken"),
        F.transform(slots, lambda slot: F.least(
            F.size(F.filter("ends", lambda end: end <= slot)), F.lit(shards - 1))).alias("shards"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mixture, each as often as it is taken, shard by shard in random order.

    ``id_col`` must be unique.
    """
    plan = mix_sources(docs, id_col, **options)
    taken = plan.select(id_col, F.posexplode("shards").alias("_copy", "_shard"))
    return (docs.join(taken, id_col).repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64(id_col, "_copy")).select(*docs.columns))
