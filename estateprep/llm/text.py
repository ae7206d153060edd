"""Column expressions and small table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateprep.session import new_work_path

# Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"

# How written() runs: the shuffle files behind a table go once it is
# written, so that the disk holds one step's shuffle at a time, and Python
# workers get texts in small batches.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# Where written() put the tables that are still in use.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(sizes: Column) -> Column:
    """For each number of an array, the sum up to and including it.

    An array can't be extended without copying it, so sums are taken within
    about as many slices as each has numbers, and over whole slices.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    def sums(slices: Column) -> Column:
        def within(part: Column, i: Column) -> Column:
            before = total(F.slice(totals, F.lit(1), i))
            upto = F.transform(part, lambda _, j: total(F.slice(part, F.lit(1), j + 1)))
            return bound(before, lambda start: F.transform(upto, lambda x: x + start))

        totals = F.transform(slices, total)
        return F.flatten(F.transform(slices, within))

    def cut(whole: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(whole))).cast("int")
        starts = F.sequence(F.lit(1), F.size(whole), length)
        return F.transform(starts, lambda start: F.slice(whole, start, length))

    empty = F.array().cast("array<bigint>")
    return F.when(F.size(sizes) > 0, bound(sizes, lambda whole: bound(cut(whole), sums))).otherwise(empty)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then never repeat the work or depend on a lost executor.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    before = {name: spark.conf.get(name, None) for name in _WHILE_WRITING}
    for name, value in _WHILE_WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`written` returned; nothing may read them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(
    df: DataFrame, group: str, order: Sequence[Column], name: str, strata: Column, cells: int
) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    No task holds a whole group: rows are dealt into ``strata`` times
    ``cells`` cells by a hash of the ordering columns, numbered within their
    cell, and shifted by the row counts of the group's earlier cells. Rows
    come in order of ``strata``, then cell, then ``order``; equal rows get
    different numbers.
    """
    keyed = df.withColumns(
        {"_stratum": strata, "_cell": F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")}
    )
    cell = [group, "_stratum", "_cell"]
    earlier = Window.partitionBy(group).orderBy("_stratum", "_cell")
    sizes = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_stratum").alias("_of_stratum"),
        F.col("_cell").alias("_of_cell"),
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(*cell).orderBy(*order))
    placed = keyed.withColumn("_within", within).join(
        starts,
        F.col(group).eqNullSafe(F.col("_group"))
        & (F.col("_stratum") == F.col("_of_stratum"))
        & (F.col("_cell") == F.col("_of_cell")),
    )
    return placed.withColumn(name, F.col("_start") + F.col("_within") - 1).drop(
        "_within", "_start", "_stratum", "_cell", "_group", "_of_stratum", "_of_cell"
    )
