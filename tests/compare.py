"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from contextlib import contextmanager

import duckdb

TABLES = ("realty_listings", "store_locations", "zip_centroids", "listing_feed_lines")


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def mismatches(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and a DuckDB query, ignoring row order."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    if spark_df.columns != names:
        return [f"columns differ: {spark_df.columns} vs {names}"]
    problems = []
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
    key = lambda r: tuple((x is None, str(x)) for x in r)
    for x, y in zip(sorted(got, key=key), sorted(expected, key=key)):
        if not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"spark {x}\n  sql  {y}")
            if len(problems) >= limit:
                break
    return problems


def last_plan(spark):
    """The plan of the last query that ran, as Spark describes it."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()


@contextmanager
def spark_log(spark, name, path):
    """Write what Spark's logger ``name`` says, from level INFO up, to the file ``path``."""
    log4j = spark._jvm.org.apache.logging.log4j
    logger = log4j.LogManager.getContext(False).getLogger(name)
    level = logger.getLevel()
    appender = log4j.core.appender.FileAppender.newBuilder().withFileName(path).setName(path).build()
    appender.start()
    log4j.core.config.Configurator.setLevel(name, log4j.Level.INFO)
    logger.addAppender(appender)
    try:
        yield
    finally:
        logger.removeAppender(appender)
        log4j.core.config.Configurator.setLevel(name, level)
        appender.stop()
