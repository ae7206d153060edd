"""The two end-to-end preparations of model-ready listings.

``robust``: exact medians, an exact-size
seeded 80/20 split, robust scaling fitted on train, eleven flat columns
written as headered CSV folders.

``standard``: sketch fallback medians, a per-row
seeded 80/20 split, scaling by the train sample deviation, the ten
predictors assembled into one array, each split written as a single CSV
file with the array flattened.

Both read the same cleaned table (:class:`CleanedListings`), which can be
built once and passed to both. Imputation runs before the split, so test
rows do shape the fills (documented leakage, kept for comparability of
fills); scaling statistics see train rows only.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.scale import assemble_features, fit_robust, fit_standard, flatten_features
from ..operators.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, split_exact, split_random
from ..operators.validate import require_valid_inputs
from ..sources.csv import CSV_OPTIONS
from ..sources.tables import CENTROIDS, LISTINGS, STORES, ListingInputs, table_path
from .listings import CLEAN_COLUMNS, MODEL_FEATURES, SCALED_FEATURES, CleanedListings

log = logging.getLogger("estateprep")

ROBUST_COLUMNS = ("listing_id", "split", *CLEAN_COLUMNS[1:])
ROBUST_CSV_SCHEMA = (
    "listing_id bigint, bed double, bath double, acre_lot double, house_size double, "
    "latitude double, longitude double, is_near_store int, is_sold int, "
    "year_sold int, month_sold int, price double"
)
FLAT_CSV_SCHEMA = ", ".join(f"f{i} double" for i in range(len(MODEL_FEATURES))) + ", price double"

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class PreparedSplits:
    """Result of a preparation: all rows with their split, and what was written."""

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def _write_splits(df: DataFrame, output_dir: str, one_file_each: bool) -> dict[str, int]:
    """Write both splits in one pass as headered CSV folders ``split=train`` and ``split=test``.

    Earlier output at ``output_dir`` is replaced. With ``one_file_each``,
    rows are first gathered by split, so each folder gets exactly one data
    file, and the two splits are written by two tasks in parallel, or by one
    if both fall to it. A task keeps a file open for each split, as it would
    otherwise have to sort its rows by split. Returns the rows written per
    split, counted while writing.
    """
    obs = Observation()
    if one_file_each:
        df = df.repartition("split")
    observed = df.observe(
        obs,
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "3")  # Spark sorts the rest once this many are open
    try:
        observed.write.mode("overwrite").partitionBy("split").options(**CSV_OPTIONS).csv(output_dir)
    finally:
        conf.set(OPEN_FILES, before)
    counts = {part: int(obs.get[part]) for part in ("train", "test")}
    for part, n in counts.items():
        if n == 0:  # an empty split still gets its folder, with the header alone
            empty = df.drop("split").limit(0)
            empty.write.mode("overwrite").options(**CSV_OPTIONS).csv(split_folder(output_dir, part))
    return counts


def split_folder(output_dir: str, split: str) -> str:
    """The folder holding one split of a preparation written to ``output_dir``."""
    return f"{output_dir.rstrip('/')}/split={split}"


# Cleaned tables written in this process, by input version (see _input_version).
_CLEANED: dict[tuple, CleanedListings] = {}


def _input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Identify the exact input files by path, size and time of change.

    Spark lists them on the file system that holds them, whichever it is.
    Nothing is read from the files themselves.
    """
    paths = [table_path(data_dir, name) for name in (LISTINGS, STORES, CENTROIDS)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    version = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    return (spark.sparkContext.applicationId, *version.agg(F.count("file"), F.bit_xor("file")).first())


def load_cleaned(
    spark: SparkSession, data_dir: str, validate: bool = True, reuse: bool = True
) -> CleanedListings:
    """Read and check the inputs under ``data_dir``, then build the cleaned table.

    A missing input raises ``FileNotFoundError``; a failed check raises
    before anything is written. The cleaned table is written once per input
    version; later calls in the same session (the other preparation, the
    feature statistics) reuse it unless ``reuse`` is False.
    """
    inputs = ListingInputs.read(spark, data_dir)
    key = _input_version(spark, data_dir)
    cached = _CLEANED.get(key) if reuse else None
    if cached is not None and (cached.validated or not validate):
        return cached
    if validate:
        require_valid_inputs(spark, data_dir)
    if cached is not None:
        cached.validated = True
        return cached
    cleaned = CleanedListings.from_inputs(inputs)
    cleaned.validated = validate
    _CLEANED[key] = cleaned
    return cleaned


def prepare_robust(
    cleaned: CleanedListings,
    output_dir: str | None = None,
    price_strategy: str = "group_median",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    keep_id: bool = True,
) -> PreparedSplits:
    """Exact split, robust scaling fitted on train, flat columns.

    Without ``keep_id`` the result leaves out the row id, for listings whose
    id only served to split them.

    With ``output_dir``, writes the ``split=train`` and ``split=test``
    headered CSV folders under it in one pass (flags as integers, null as
    an empty field) and reports the row counts loaded, cleaned, train and
    test.
    """
    rows = cleaned.robust_rows(price_strategy)
    split = split_exact(rows, "listing_id", test_fraction, seed)
    model = fit_robust(split.where(F.col("split") == "train"), SCALED_FEATURES, exact=True)
    out = model.transform(split).select(*ROBUST_COLUMNS[0 if keep_id else 1:])
    result = PreparedSplits(out)
    if output_dir:
        counts = {"loaded": cleaned.n_loaded, **_write_splits(out, output_dir, one_file_each=False)}
        counts["cleaned"] = counts["train"] + counts["test"]
        result.counts = counts
        result.paths = {part: split_folder(output_dir, part) for part in ("train", "test")}
        log.info("prepare_robust rows: %s", counts)
    return result


def prepare_standard(
    cleaned: CleanedListings,
    output_dir: str | None = None,
    price_strategy: str = "group_median",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> PreparedSplits:
    """Per-row split, standard scaling fitted on train, assembled features.

    With ``output_dir``, writes the ``split=train`` and ``split=test``
    folders holding one headered CSV file each, the features flattened to
    ``f0 .. f9``, and reports the train and test row counts.
    """
    rows = cleaned.standard_rows(price_strategy)
    split = split_random(rows, "listing_id", test_fraction, seed)
    model = fit_standard(split.where(F.col("split") == "train"), SCALED_FEATURES)
    out = model.transform(split).select(
        "listing_id", "split", assemble_features(MODEL_FEATURES), "price"
    )
    result = PreparedSplits(out)
    if output_dir:
        flat = out.select("split", *flatten_features("features", len(MODEL_FEATURES)), "price")
        result.counts = {"loaded": cleaned.n_loaded, **_write_splits(flat, output_dir, one_file_each=True)}
        result.paths = {part: split_folder(output_dir, part) for part in ("train", "test")}
        log.info("prepare_standard rows: %s", result.counts)
    return result


def read_robust_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both folders of :func:`prepare_robust` read back by header; ``split`` comes from the folder."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .schema(f"{ROBUST_CSV_SCHEMA}, split string")
        .csv(output_dir)
    )
    return df.select(*ROBUST_COLUMNS)


def read_standard_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both single-file folders of :func:`prepare_standard` read back, ``split`` from the folder."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .schema(f"{FLAT_CSV_SCHEMA}, split string")
        .csv(output_dir)
    )
    return df.select("split", *[c for c in df.columns if c != "split"])
