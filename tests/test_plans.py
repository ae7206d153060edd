"""Physical plans: lookups broadcast, columns pruned, no Python in the hot path."""

from compare import data_dir
from estateprep.plans import jobs


def _formatted(df):
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_derivation_is_one_scan_with_broadcast_lookups(spark):
    plan = _formatted(jobs.derive_listing_features(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2 and tree.count("Scan parquet") == 3
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    listing_scan = plan.split("realty_listings.parquet]")[1].splitlines()[1]
    assert listing_scan.startswith("ReadSchema")
    assert "street" not in listing_scan and "captured_at" not in listing_scan


def test_group_stats_join_does_not_shuffle_listings_by_hot_key(spark):
    tree = _formatted(jobs.with_group_median(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree


def test_exact_medians_use_no_whole_group_window(spark):
    tree = _formatted(jobs.bed_bath_price_medians(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert "percentile" not in tree.lower() and "median(" not in tree.lower()


def _tree(df):
    return _formatted(df).split("\n\n")[0]


def test_feed_parse_is_map_only(spark):
    from estateprep.sources.feed import classify_lines
    from estateprep.sources.tables import read_table

    tree = _tree(classify_lines(read_table(spark, data_dir("sf0.001"), "listing_feed_lines")))
    assert "Exchange" not in tree and "Python" not in tree


def test_per_row_split_and_preset_rows_are_map_only(spark):
    from estateprep.operators.split import split_random
    from estateprep.plans import prepare

    cleaned = prepare.load_cleaned(spark, data_dir("sf0.001"))
    tree = _tree(split_random(cleaned.standard_rows()))
    assert "Exchange" not in tree and "Window" not in tree
    robust = prepare.prepare_robust(cleaned).rows
    tree = _tree(robust)
    assert "Exchange" not in tree and "Window" not in tree and "Python" not in tree


def test_repeated_records_combine_map_side(spark):
    tree = _tree(jobs.repeated_listing_records(spark, data_dir("sf0.001")))
    shuffles = tree.count("Exchange") - tree.count("BroadcastExchange")
    assert tree.count("HashAggregate") == 2 and shuffles == 1
    # Rows whose hash is unique are left out below the shuffle.
    assert tree.index("BroadcastHashJoin") > tree.index("Exchange")
