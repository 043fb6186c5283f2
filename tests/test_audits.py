"""Audit queries against plain Python over the same cleaned rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from specmart.plans import audits, quality, reports
from specmart.plans.snapshots import all_clean, latest_clean
from specmart.sources.tables import spec_rows


def order_key(value):
    return (math.isnan(value), 0 if math.isnan(value) else value)


def normal(text):
    return unicodedata.normalize("NFC", text).strip().lower()


@pytest.fixture(scope="module")
def cleaned(spark, small_tables):
    return all_clean(spark, small_tables).collect()


@pytest.fixture(scope="module")
def deliveries(spark, small_tables):
    first = {}
    for name, at in spec_rows(spark, small_tables).select("source_file", "landed_at").collect():
        first[name] = min(at, first.get(name, at))
    return sorted(first, key=lambda name: (first[name], name))


def test_failed_values_add_up_to_the_suite(spark, tables, scratch):
    found = audits.failed_check_values(spark, tables, scratch).collect()
    sums = Counter()
    for r in found:
        sums[r["rule_id"]] += r["row_count"]
    suite = quality.validate_spec_suite(spark, tables, scratch).collect()
    assert {r["rule_id"]: r["unexpected_count"] for r in suite if r["unexpected_count"]} == sums
    assert len({(r["rule_id"], str(r["number_value"]), r["text_value"]) for r in found}) == len(found) > 0


def test_revisions(spark, small_tables, cleaned, deliveries):
    specs = defaultdict(set)
    for r in cleaned:
        specs[r["brand"], r["model"], r["source_file"]].add(
            (r["top_speed_kmh"], order_key(r["battery_capacity_kWh"]), r["range_km"]))
    expected = {}
    for brand, model in {k[:2] for k in specs}:
        held = [f for f in deliveries if (brand, model, f) in specs]
        for old, new in zip(held, held[1:]):
            if specs[brand, model, old] != specs[brand, model, new]:
                expected[brand, model, new] = (old, sorted(specs[brand, model, old]), sorted(specs[brand, model, new]))
    plain = lambda triples: [(t[0], order_key(t[1]), t[2]) for t in triples]
    got = {(r["brand"], r["model"], r["new_source_file"]): (
        r["old_source_file"], plain(r["old_specs"]), plain(r["new_specs"]))
        for r in audits.spec_revisions_by_model(spark, small_tables).collect()}
    assert got == expected and got


def test_drift(spark, small_tables, cleaned, deliveries):
    got = {(r["source_file"], r["measure"]): (r["previous_source_file"], r["distance"])
           for r in audits.measure_drift_by_snapshot(spark, small_tables).collect()}
    held = [f for f in deliveries if any(r["source_file"] == f for r in cleaned)]
    assert len(got) == 3 * (len(held) - 1)
    for old, new in zip(held, held[1:]):
        for measure in ("top_speed_kmh", "battery_capacity_kWh", "range_km"):
            a, b = ([order_key(float(r[measure])) for r in cleaned if r["source_file"] == f] for f in (old, new))
            gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
            assert got[new, measure][0] == old and got[new, measure][1] == pytest.approx(gap, abs=1e-12)


def test_rank_ties(spark, small_tables):
    rows = audits.report_rank_ties(spark, small_tables).collect()
    ranges = Counter(r["range_km"] for r in latest_clean(spark, small_tables).select("range_km").collect())
    longest = [r for r in rows if r["report"] == "top_longest_range"]
    tenth = longest[9]["report_value"]
    assert [r["ties_tenth"] for r in longest] == [r["report_value"] == tenth for r in longest]
    assert {r["tied_left_out"] for r in longest} == {ranges[int(tenth)] - sum(r["ties_tenth"] for r in longest)}
    battery = reports.top_avg_battery(latest_clean(spark, small_tables)).collect()
    assert [(r["brand"], r["report_value"]) for r in rows if r["report"] == "avg_battery_by_brand"] == [
        (r["brand"], r["avg_battery"]) for r in battery]


def test_canonical_brands(spark, small_tables, scratch):
    texts, first = defaultdict(Counter), {}
    for brand, line in latest_clean(spark, small_tables).select("brand", "line_no").collect():
        texts[normal(brand)][brand] += 1
        first[normal(brand)] = min(line, first.get(normal(brand), line))
    got = sorted(tuple(r) for r in audits.canonical_brand_dimension(spark, small_tables, scratch).select(
        "brand_id", "normal_brand", "brand").collect())
    order = sorted(first, key=lambda n: (first[n], n))
    assert got == [(i, n, min(texts[n], key=lambda t: (-texts[n][t], t))) for i, n in enumerate(order, 1)]


def test_catalogue_holds_the_newest_known_values(spark, small_tables, cleaned):
    towing = {(r["source_file"], r["line_no"]): r["towing_capacity_kg"] for r in spec_rows(spark, small_tables).collect()}
    newest = defaultdict(dict)
    for r in sorted(cleaned, key=lambda r: (r["landed_at"], r["source_file"], r["line_no"])):
        values = r.asDict() | {"towing_capacity_kg": towing[r["source_file"], r["line_no"]]}
        newest[normal(r["brand"]), normal(r["model"])] |= {c: v for c, v in values.items() if v is not None and v == v}
    rows = audits.vehicle_catalogue(spark, small_tables).collect()
    assert len(rows) == len(newest)
    for r in rows:
        known = {"towing_capacity_kg": 0} | newest[r["brand_key"], r["model_key"]]
        assert all(r[c] == known.get(c) for c in r.asDict() if c not in ("brand_key", "model_key"))
