"""Writing both splits of a preparation."""

from compare import last_plan, spark_log
from pyspark.sql import functions as F

from estateprep.plans.prepare import _write_splits


def test_splits_are_written_without_sorting_them(spark, scratch):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), F.col("id").cast("double").alias("f0")
    )
    assert _write_splits(rows, f"{scratch}/out", one_file_each=True) == {"train": 800, "test": 200}
    plan = last_plan(spark)
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert len(spark.read.csv(f"{scratch}/out").inputFiles()) == 2


def test_one_task_that_writes_both_splits_does_not_sort_them(spark, scratch):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), F.col("id").cast("double").alias("f0")
    ).coalesce(1)
    writer = "org.apache.spark.sql.execution.datasources"
    with spark_log(spark, writer, f"{scratch}/log"):
        assert _write_splits(rows, f"{scratch}/out", one_file_each=False) == {"train": 800, "test": 200}
    with open(f"{scratch}/log") as log:
        said = log.read()
    assert said and "sort-based" not in said
