"""Finding comparable rows in tables that outgrow one machine."""

from compare import last_plan
from pyspark.sql import functions as F

from estateprep.operators.comparables import most_comparable
from estateprep.operators.places import FIRST_CELL, first_cell


def test_comparables_are_never_broadcast(spark):
    homes = spark.range(300).select(
        F.col("id").alias("key"), (F.col("id") % 3).alias("bed"), (40 + F.col("id") % 50 / 1000).alias("latitude"),
        (-90 - F.col("id") % 7 / 1000).alias("longitude"), (F.col("id") % 11 * 10.0).alias("size"), F.lit(1.0).alias("price"),
    )
    found = most_comparable(homes.where("key < 100").select("key", "bed", "latitude", "longitude", "size"),
                            homes.where("key >= 100"), ["bed"], "size", "key", "price", 5)
    assert found.count() == 500
    assert "Broadcast" not in last_plan(spark)


def test_first_cells_shrink_as_sites_crowd():
    assert first_cell(60) == FIRST_CELL
    assert first_cell(4_000_000) < first_cell(40_000) < FIRST_CELL
