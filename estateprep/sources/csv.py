"""Headered CSV in and out.

Quoting follows RFC 4180 on both sides: fields with commas or quotes are
wrapped in double quotes and inner quotes are doubled (``escape='"'``;
Spark's default backslash escape would shift columns). Null is written as
an empty field. Writers replace earlier output at the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: tuple[str, ...] = (),
) -> DataFrame:
    """Read headered CSV, all files under ``path`` having one header.

    With a schema, its columns are taken by name; a column that the header
    lacks raises ``ValueError``, further columns are ignored, and text that
    does not fit its type is null. Without one, every column is text.
    ``null_tokens`` (compared after trimming) are null in every column,
    numeric ones included. A missing path raises.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    text = StructType([StructField(c, StringType()) for c in header])
    df = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(text).csv(path)
    value = {c: F.col(f"`{c}`") for c in header}
    if null_tokens:
        value = {c: F.when(~F.trim(v).isin(*null_tokens), v) for c, v in value.items()}
    if schema is None:
        return df.select(*[v.alias(c) for c, v in value.items()])
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    absent = [f.name for f in fields if f.name not in value]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    return df.select(*[value[f.name].try_cast(f.dataType).alias(f.name) for f in fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV in parallel, one file per partition, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV as exactly one data file, replacing ``path``.

    Upstream work stays parallel; only the final write runs in one task,
    which is what a single-file output requires.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
