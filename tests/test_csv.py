"""CSV sinks and sources keep quotes, commas, nulls and exact doubles."""

import os

from pyspark.sql import functions as F

from estateprep.sources.csv import scan_csv, write_csv, write_single_csv

ROWS = [
    (1, '{"a": 1, "b": 2}', 0.1 + 0.2, None),
    (2, "plain", 1e-300, 7),
    (3, None, float("nan"), -1),
    (4, 'comma, and "quote"', 123456789.123456789, 0),
]
SCHEMA = "id bigint, text string, x double, k int"


def test_round_trip_parallel(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    write_csv(df, f"{scratch}/out")
    back = scan_csv(spark, f"{scratch}/out", SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in back][0] == ROWS[0]
    assert back[1]["x"] == 1e-300 and back[3]["text"] == ROWS[3][1] and back[3]["x"] == ROWS[3][2]
    assert back[2]["text"] is None and back[0]["k"] is None and back[2]["x"] != back[2]["x"]


def test_single_file_replaces_earlier_output(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    path = f"{scratch}/single"
    write_single_csv(df, path)
    write_single_csv(df.where(F.col("id") > 1), path)
    data = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data) == 1
    assert scan_csv(spark, path, SCHEMA).count() == 3


def test_missing_input_raises(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        scan_csv(spark, f"{scratch}/absent", SCHEMA).count()
