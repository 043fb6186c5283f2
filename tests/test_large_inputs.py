"""Tables stored as folders, long component chains and values finer than the sums' decimals."""

from pyspark.sql import functions as F

from specmart.functions.numeric import exact_mean
from specmart.operators.cleaning import filter_positive
from specmart.operators.graph import bipartite_components
from specmart.sources.tables import spec_rows
from specmart.streaming import jobs


def test_stream_reads_a_table_stored_as_part_files(spark, small_tables, scratch):
    spec_rows(spark, small_tables).repartition(3).write.parquet(f"{scratch}/spec_rows.parquet")
    expected = jobs.stream_landing_counts_by_day(spark, small_tables).collect()
    assert expected and sorted(jobs.stream_landing_counts_by_day(spark, scratch).collect()) == sorted(expected)


def test_components_follow_a_long_chain(spark):
    chain = [(f"b{i:03}", f"m{j}") for i in range(24) for j in (i, i + 1)]
    found = bipartite_components(spark.createDataFrame(chain, "brand string, model string"), "brand", "model")
    assert {r["component"] for r in found.collect()} == {"b000"}


def test_mean_of_fine_and_large_values(spark):
    rows = spark.createDataFrame([(1, 1.23456789), (2, 1e13), (2, 3e13), (3, 0.5), (3, None)], "g int, x double")
    means = {r["g"]: r["m"] for r in rows.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert abs(means[1] - 1.23456789) < 1e-15 and means[2] == 2e13 and means[3] == 0.5


def test_positive_filter_reaches_the_scan_and_keeps_nan(spark, scratch):
    spark.createDataFrame([(1, float("nan")), (1, 0.0), (0, 5.0), (None, 5.0), (2, 5.0)],
                          "speed int, battery double").write.parquet(f"{scratch}/t")
    kept = filter_positive(spark.read.parquet(f"{scratch}/t"), ["speed", "battery"])
    assert kept.select(F.sum("speed")).first()[0] == 3
    assert "GreaterThan(speed,0)" in kept._jdf.queryExecution().toString()
