"""Jobs whose result is not fixed exactly, checked against brute force on the tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from estateprep.plans import jobs

FOLDERS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


def _within_rank(sorted_values, value, target, n):
    ranks = np.nonzero(sorted_values == value)[0] + 1
    return len(ranks) > 0 and int(np.min(np.abs(ranks - target))) <= math.ceil(n / 10000)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def valid_prices(spark, folder):
    rows = jobs.parse_listing_prices(spark, folder).where("price_case = 'valid'").select("price").collect()
    return np.sort(np.array([r[0] for r in rows]))


def test_approx_global_median_rank(spark, folder, valid_prices):
    row = jobs.approx_global_price_median(spark, folder).collect()[0]
    n = len(valid_prices)
    assert row["n_valid"] == n
    assert _within_rank(valid_prices, row["approx_median_price"], math.ceil(n / 2), n)


def test_group_first_fill_laws(spark, folder, valid_prices):
    out = jobs.impute_price_group_first(spark, folder)
    parsed = jobs.parse_listing_prices(spark, folder).select("listing_id", "price_case")
    rows = out.join(parsed, "listing_id").collect()
    picks = {(r["bed"], r["bath"]): r for r in jobs.bed_bath_first_price(spark, folder).collect()}
    fallback = set()
    for r in rows:
        if r["price_case"] == "valid":
            assert r["price"] == r["price_in"]
        elif r["bed"] is not None and r["bath"] is not None and (r["bed"], r["bath"]) in picks:
            assert r["price"] == picks[(r["bed"], r["bath"])]["picked_price"]
        else:
            fallback.add(r["price"])
    assert len(fallback) <= 1
    n = len(valid_prices)
    for v in fallback:
        assert _within_rank(valid_prices, v, math.ceil(n / 2), n)


def test_group_pick_lies_within_group(spark, folder):
    stats = {(r["bed"], r["bath"]): r for r in jobs.bed_bath_price_medians(spark, folder).collect()}
    for r in jobs.bed_bath_first_price(spark, folder).collect():
        assert stats[(r["bed"], r["bath"])]["n_valid"] == r["n_valid"]
    groups = (
        jobs.with_group_median(spark, folder).where("price IS NOT NULL")
        .groupBy("bed", "bath").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    )
    bounds = {(r["bed"], r["bath"]): r for r in groups.collect()}
    for r in jobs.bed_bath_first_price(spark, folder).collect():
        b = bounds[(r["bed"], r["bath"])]
        assert b["lo"] <= r["picked_price"] <= b["hi"]


def test_approx_group_median_fill_laws(spark, folder):
    out = jobs.approx_impute_price_group_median(spark, folder).collect()
    exact = {r["listing_id"]: r for r in jobs.impute_price_group_median(spark, folder).collect()}
    by_group = {}
    for r in out:
        e = exact[r["listing_id"]]
        if e["price"] == e["price_in"] and e["price_in"] is not None and e["price_in"] > 0:
            assert r["price"] == r["price_in"]
        else:
            by_group.setdefault((r["bed"], r["bath"]), set()).add(r["price"])
    assert all(len(v) <= 2 for v in by_group.values())


def test_approx_robust_stats_ranks(spark, folder):
    clean = jobs.clean_listings(spark, folder)
    stats = {r["feature"]: r for r in jobs.approx_robust_feature_stats(spark, folder).collect()}
    for f, s in stats.items():
        values = np.sort(np.array([r[0] for r in clean.select(f).collect() if r[0] is not None]))
        n = len(values)
        assert s["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _within_rank(values, s[name], math.ceil(p * n), n)
        assert s["q1"] <= s["median"] <= s["q3"]
        assert s["divisor"] == (s["iqr"] if s["iqr"] != 0 else 1.0)


def test_prepare_standard_laws(spark, folder):
    out = jobs.prepare_standard(spark, folder)
    clean = {r["listing_id"]: r for r in jobs.clean_listings(spark, folder).collect()}
    rows = out.collect()
    assert len(rows) == len(clean) == len({r["listing_id"] for r in rows})
    t = sum(r["split"] == "test" for r in rows)
    assert abs(t - 0.2 * len(rows)) <= 4 * math.sqrt(0.16 * len(rows))
    train = [clean[r["listing_id"]] for r in rows if r["split"] == "train"]
    names = ["bed", "bath", "acre_lot", "house_size", "latitude", "longitude"]
    sd = {}
    for f in names:
        xs = [x[f] for x in train if x[f] is not None]
        sd[f] = float(np.std(xs, ddof=1))
    for r in rows[:500]:
        c = clean[r["listing_id"]]
        assert len(r["features"]) == 10
        for i, f in enumerate(names):
            if c[f] is None:
                assert math.isnan(r["features"][i])
            elif f not in ("acre_lot",):
                assert r["features"][i] == pytest.approx(c[f] / sd[f] if sd[f] else 0.0, rel=1e-9)
        assert r["features"][6:] == [float(c[k]) for k in ("is_near_store", "is_sold", "year_sold", "month_sold")]


def test_single_file_export_reads_back(spark, folder):
    out = jobs.export_single_file_csv(spark, folder)
    prepared = jobs.prepare_standard(spark, folder)
    flat = prepared.select("split", *[F.col("features")[i].alias(f"f{i}") for i in range(10)], "price")
    assert out.columns == flat.columns
    assert out.exceptAll(flat).count() == 0 and flat.exceptAll(out).count() == 0


def test_preparations_write_their_folders(spark, folder, scratch):
    from estateprep.plans import prepare

    cleaned = prepare.load_cleaned(spark, folder)
    standard = prepare.prepare_standard(cleaned, f"{scratch}/standard")
    standard = prepare.prepare_standard(cleaned, f"{scratch}/standard")
    for part in ("train", "test"):
        files = [f for f in os.listdir(f"{scratch}/standard/split={part}") if f.startswith("part-")]
        assert len(files) == 1
    robust = prepare.prepare_robust(cleaned, f"{scratch}/robust")
    assert robust.counts["train"] + robust.counts["test"] == robust.counts["cleaned"]
    assert robust.counts["test"] == math.ceil(robust.counts["cleaned"] / 5)
    assert standard.counts["train"] + standard.counts["test"] == robust.counts["cleaned"]
    assert robust.counts["loaded"] == spark.read.parquet(os.path.join(folder, "realty_listings.parquet")).count()


def test_missing_input_stops_preparation(spark, scratch):
    from estateprep.plans import prepare

    with pytest.raises(FileNotFoundError):
        prepare.load_cleaned(spark, scratch)
