"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over views named after the tables
(``realty_listings``, ``store_locations``, ``zip_centroids``,
``listing_feed_lines``). Medians and quartiles are written out as explicit
order statistics (row numbers and linear interpolation written as the jobs
write it) so the arithmetic matches bit for bit. The tests run these in DuckDB and compare with
the Spark jobs.

Jobs whose result is not fixed by the data alone (sketch medians) have no
constant here; their tests check rank bounds instead.
"""

from __future__ import annotations

from collections.abc import Sequence

# Written out here, so that a wrong pattern in the jobs shows up as a difference.
_TOKENS = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')"
DECIMAL_PATTERN = r"^[-+]?\d+(\.\d+)?([eE][-+]?\d+)?$"
WHOLE_PATTERN = r"^[-+]?\d+$"
SALE_DATE_PATTERN = r"^\d{4}-\d\d-\d\d$"
NANOSECOND_DATE_BOUNDS = ("1677-09-22", "2262-04-11")
FEED_HEADER = "brokered_by,status,price,bed,bath,acre_lot,street,city,state,zip_code,house_size,prev_sold_date"
FEED_FIELDS = FEED_HEADER.split(",")
_SCALED = ("bed", "bath", "acre_lot", "house_size", "latitude", "longitude")


def _bare(x: str) -> str:
    """Text without white space of any kind around it."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_bare(x)} = '' OR {_bare(x)} IN {_TOKENS})"


def _decimal(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{DECIMAL_PATTERN}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _money(x: str) -> str:
    return _bare(f"regexp_replace({x}, '[$,]', '', 'g')")


def _postal(x: str) -> str:
    number = _decimal(_bare(x))
    return f"(CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END)"


def _sale_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({_bare(x)}, '{SALE_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({_bare(x)}, '%Y-%m-%d') AS DATE) END)"
    )


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _price_case(x: str) -> str:
    d = _decimal(_money(x))
    return (
        f"(CASE WHEN {_missing(x)} THEN 'missing' WHEN {d} IS NULL THEN 'unparseable' "
        f"WHEN {d} <= 0 THEN 'nonpositive' ELSE 'valid' END)"
    )


def quantiles_sql(
    source: str,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
) -> str:
    """Linearly interpolated quantiles per group, as explicit order statistics."""
    keys = list(keys)
    key_list = ", ".join(keys)
    part = f"PARTITION BY {key_list}" if keys else ""
    keep = " AND ".join([f"{value} IS NOT NULL", *[f"{k} IS NOT NULL" for k in keys]])
    ranked = (
        f"SELECT {key_list + ', ' if keys else ''}{value} AS _v, "
        f"row_number() OVER ({part} ORDER BY {value}) - 1 AS _pos, "
        f"count(*) OVER ({part}) AS _cnt FROM {source} WHERE {keep}"
    )
    picks = []
    for i, p in enumerate(probs):
        h = f"(CAST(_cnt - 1 AS DOUBLE) * CAST({p} AS DOUBLE))"
        picks.append(f"max(CASE WHEN _pos = floor({h}) THEN _v END) AS _lo{i}")
        picks.append(f"max(CASE WHEN _pos = ceil({h}) THEN _v END) AS _hi{i}")
    group_by = f" GROUP BY {key_list}" if keys else ""
    grouped = (
        f"SELECT {key_list + ', ' if keys else ''}CAST(coalesce(max(_cnt), 0) AS BIGINT) AS {count_name}, "
        f"{', '.join(picks)} FROM ({ranked}) _r{group_by}"
    )
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = f"(CAST({count_name} - 1 AS DOUBLE) * CAST({p} AS DOUBLE))"
        lo, hi = f"_lo{i}", f"_hi{i}"
        outs.append(
            f"CAST(CASE WHEN floor({h}) = ceil({h}) OR {lo} = {hi} THEN {lo} "
            f"ELSE (ceil({h}) - {h}) * {lo} + ({h} - floor({h})) * {hi} END AS DOUBLE) AS {name}"
        )
    return f"SELECT {key_list + ', ' if keys else ''}{count_name}, {', '.join(outs)} FROM ({grouped}) _g"


PARSED_CTE = f"""parsed AS (
  SELECT listing_id, price AS raw_price, zip_code, prev_sold_date,
    {_nan_null('bed')} AS bed, {_nan_null('bath')} AS bath,
    {_nan_null('acre_lot')} AS acre_lot, {_nan_null('house_size')} AS house_size,
    {_postal('zip_code')} AS zip_code_int,
    CAST(CASE WHEN {_missing('prev_sold_date')} THEN 0 ELSE 1 END AS INTEGER) AS is_sold,
    {_sale_date('prev_sold_date')} AS sold_date,
    CASE WHEN {_missing('price')} THEN NULL ELSE {_decimal(_money('price'))} END AS price,
    {_price_case('price')} AS price_case
  FROM realty_listings)"""

STORE_CODES_CTE = f"""store_codes AS (
  SELECT code AS zip, count(*) AS n_stores
  FROM (SELECT {_postal('zip')} AS code FROM store_locations) s
  WHERE code IS NOT NULL GROUP BY code)"""

CENTROID_CTE = f"""centroid AS (
  SELECT {_postal('zip')} AS zip, lat AS latitude, lng AS longitude
  FROM zip_centroids WHERE {_postal('zip')} IS NOT NULL)"""

DERIVED_CTE = """derived AS (
  SELECT p.listing_id, p.bed, p.bath, p.acre_lot, p.house_size, c.latitude, c.longitude,
    CAST(CASE WHEN s.zip IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_near_store,
    p.is_sold,
    CAST(coalesce(year(p.sold_date), 0) AS INTEGER) AS year_sold,
    CAST(coalesce(month(p.sold_date), 0) AS INTEGER) AS month_sold,
    p.price, p.price_case = 'valid' AS price_valid, p.sold_date, p.price_case
  FROM parsed p
  LEFT JOIN store_codes s ON p.zip_code_int = s.zip
  LEFT JOIN centroid c ON p.zip_code_int = c.zip)"""

FEATURE_SELECT = (
    "listing_id, bed, bath, acre_lot, house_size, latitude, longitude, is_near_store, "
    "is_sold, year_sold, month_sold, price, price_valid"
)

BASE_CTES = f"WITH {PARSED_CTE},\n{STORE_CODES_CTE},\n{CENTROID_CTE},\n{DERIVED_CTE}"

_COMPLETE = "house_size IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"

# Medians behind the cleaning: per (bed, bath) group, over all valid prices,
# and over the lots of kept sold rows.
_GROUP_MEDIANS = quantiles_sql("(SELECT * FROM derived WHERE price_valid) _d", ["bed", "bath"], "price", [0.5], ["median_price"], "n_valid")
_GLOBAL_MEDIAN = quantiles_sql("(SELECT * FROM derived WHERE price_valid) _d", [], "price", [0.5], ["median_price"], "n_valid")
_LOT_MEDIAN = quantiles_sql(f"(SELECT * FROM derived WHERE {_COMPLETE} AND is_sold = 1) _d", [], "acre_lot", [0.5], ["median"], "n")


def _clean_cte(price_rule: str = "group", bounded_dates: bool = False) -> str:
    if price_rule == "group":
        price = "CASE WHEN d.price_valid THEN d.price ELSE coalesce(g.median_price, (SELECT median_price FROM overall)) END"
    else:
        price = "CASE WHEN d.price_valid THEN d.price ELSE (SELECT median_price FROM overall) END"
    if bounded_dates:
        low, high = NANOSECOND_DATE_BOUNDS
        inside = f"d.sold_date BETWEEN DATE '{low}' AND DATE '{high}'"
        year = f"CAST(CASE WHEN {inside} THEN year(d.sold_date) ELSE 0 END AS INTEGER)"
        month = f"CAST(CASE WHEN {inside} THEN month(d.sold_date) ELSE 0 END AS INTEGER)"
    else:
        year, month = "d.year_sold", "d.month_sold"
    return f"""grp AS ({_GROUP_MEDIANS}),
overall AS ({_GLOBAL_MEDIAN}),
lot AS ({_LOT_MEDIAN}),
clean AS (
  SELECT d.listing_id, d.bed, d.bath,
    coalesce(d.acre_lot, (SELECT median FROM lot)) AS acre_lot,
    d.house_size, d.latitude, d.longitude, d.is_near_store, d.is_sold,
    {year} AS year_sold, {month} AS month_sold,
    {price} AS price
  FROM derived d LEFT JOIN grp g ON d.bed = g.bed AND d.bath = g.bath
  WHERE d.house_size IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL)"""


CLEAN_SELECT = (
    "listing_id, bed, bath, acre_lot, house_size, latitude, longitude, is_near_store, "
    "is_sold, year_sold, month_sold, price"
)

_SPLIT_HASH = "md5('42:' || CAST(listing_id AS VARCHAR))"
_EXACT_SPLIT_CTE = f"""split_rows AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY {_SPLIT_HASH}, listing_id)
                      <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
  FROM clean)"""
_RANDOM_SPLIT_CTE = f"""split_rows AS (
  SELECT *, CASE WHEN substr({_SPLIT_HASH}, 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split
  FROM clean)"""


def _stack(source: str, features: Sequence[str] = _SCALED) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {source}" for f in features
    )


def _robust_fit_cte(source: str) -> str:
    q = quantiles_sql(f"({_stack(source)}) _s", ["feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return f"""rstats AS (
  SELECT feature, median, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS divisor FROM ({q}) _q)"""


def _robust_scaled(features: Sequence[str] = _SCALED) -> str:
    return ", ".join(
        f"({f} - (SELECT median FROM rstats WHERE feature = '{f}')) / "
        f"(SELECT divisor FROM rstats WHERE feature = '{f}') AS {f}"
        for f in features
    )


def _standard_fit_cte(source: str) -> str:
    return f"""sstats AS (
  SELECT feature, stddev_samp(value) AS sd FROM ({_stack(source)}) _s GROUP BY feature)"""


def _standard_scaled(features: Sequence[str] = _SCALED) -> str:
    out = []
    for f in features:
        sd = f"(SELECT sd FROM sstats WHERE feature = '{f}')"
        out.append(f"CASE WHEN {sd} = 0 THEN CASE WHEN {f} IS NOT NULL THEN 0.0 END ELSE {f} / {sd} END AS {f}")
    return ", ".join(out)


def _features_stats(kind: str) -> str:
    names = ", ".join(f"('{f}', {i})" for i, f in enumerate(_SCALED))
    if kind == "robust":
        stats = quantiles_sql(f"({_stack('clean')}) _s", ["feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
        cols = (
            "CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.q1, s.median, s.q3, s.q3 - s.q1 AS iqr, "
            "CASE WHEN s.q3 - s.q1 = 0 THEN 1.0 ELSE s.q3 - s.q1 END AS divisor"
        )
    else:
        stats = (
            f"SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev "
            f"FROM ({_stack('clean')}) _s GROUP BY feature"
        )
        cols = "CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mean, s.stddev"
    return f"""{BASE_CTES},
{_clean_cte()}
SELECT f.feature, {cols}
FROM (VALUES {names}) f(feature, pos) LEFT JOIN ({stats}) s ON f.feature = s.feature
ORDER BY f.pos"""


# --- Constants, one per job --------------------------------------------------

NORMALIZED_POSTAL_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, raw, {_postal('raw')} AS code, n_rows "
    f"FROM (SELECT {col} AS raw, count(*) AS n_rows FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}) _{source}"
    for source, table, col in (
        ("listings", "realty_listings", "zip_code"),
        ("stores", "store_locations", "zip"),
        ("centroids", "zip_centroids", "zip"),
    )
)

STORE_ZIP_SET_SQL = f"WITH {STORE_CODES_CTE} SELECT zip, n_stores FROM store_codes"

NEAR_STORE_FLAG_SQL = f"""{BASE_CTES}
SELECT p.listing_id, p.zip_code_int, CAST(CASE WHEN s.zip IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_near_store
FROM parsed p LEFT JOIN store_codes s ON p.zip_code_int = s.zip"""

ZIP_COORDINATE_LOOKUP_SQL = f"""{BASE_CTES}
SELECT p.listing_id, p.zip_code_int, c.latitude, c.longitude
FROM parsed p LEFT JOIN centroid c ON p.zip_code_int = c.zip"""

COORDINATE_COVERAGE_SQL = f"""{BASE_CTES}
SELECT l.zip, l.n_listings,
  EXISTS (SELECT 1 FROM centroid c WHERE c.zip = l.zip) AS has_coords,
  EXISTS (SELECT 1 FROM store_codes s WHERE s.zip = l.zip) AS has_store
FROM (SELECT zip_code_int AS zip, count(*) AS n_listings FROM parsed GROUP BY zip_code_int) l"""

NEAR_STORE_MEDIAN_PRICE_SQL = f"""{BASE_CTES},
flagged AS (SELECT is_near_store, price, price_valid FROM derived),
med AS ({quantiles_sql("(SELECT * FROM flagged WHERE price_valid) _f", ["is_near_store"], "price", [0.5], ["median_price"], "_n")})
SELECT f.is_near_store, f.n_listings, f.n_valid, m.median_price
FROM (SELECT is_near_store, count(*) AS n_listings, count(*) FILTER (WHERE price_valid) AS n_valid
      FROM flagged GROUP BY is_near_store) f
LEFT JOIN med m ON f.is_near_store = m.is_near_store"""

PARSED_LISTING_PRICES_SQL = f"""{BASE_CTES}
SELECT listing_id, raw_price, price, price_case FROM parsed"""

PARSED_SOLD_DATES_SQL = f"""{BASE_CTES}
SELECT listing_id, is_sold, sold_date,
  CAST(coalesce(year(sold_date), 0) AS INTEGER) AS year_sold,
  CAST(coalesce(month(sold_date), 0) AS INTEGER) AS month_sold
FROM parsed"""

DERIVED_LISTING_FEATURES_SQL = f"{BASE_CTES}\nSELECT {FEATURE_SELECT} FROM derived"

COMPLETE_LISTINGS_SQL = f"{BASE_CTES}\nSELECT {FEATURE_SELECT} FROM derived WHERE {_COMPLETE}"

INCOMPLETE_LISTING_REASONS_SQL = f"""{BASE_CTES}
SELECT listing_id, zip_code, no_size, no_coords FROM (
  SELECT p.listing_id, p.zip_code, p.house_size IS NULL AS no_size,
         (c.latitude IS NULL OR c.longitude IS NULL) AS no_coords
  FROM parsed p LEFT JOIN centroid c ON p.zip_code_int = c.zip) r
WHERE no_size OR no_coords"""

PRICE_VALIDITY_TOTALS_SQL = f"""{BASE_CTES}
SELECT count(*) AS n_listings,
  CAST(coalesce(sum(is_sold), 0) AS BIGINT) AS n_sold,
  count(*) FILTER (WHERE price_case = 'valid') AS n_valid_price,
  count(*) FILTER (WHERE price_case <> 'valid') AS n_invalid_price,
  count(*) FILTER (WHERE price_case = 'missing') AS n_price_missing,
  count(*) FILTER (WHERE price_case = 'unparseable') AS n_price_unparseable,
  count(*) FILTER (WHERE price_case = 'nonpositive') AS n_price_nonpositive,
  count(*) FILTER (WHERE price_case = 'valid') = 0 AND count(*) > 0 AS any_price_unfilled
FROM parsed"""

STAGE_COUNTS_SQL = f"""{BASE_CTES},
c AS (SELECT count(*) AS loaded, count(*) FILTER (WHERE {_COMPLETE}) AS cleaned FROM derived)
SELECT 'loaded' AS stage, loaded AS n_rows FROM c
UNION ALL SELECT 'cleaned', cleaned FROM c
UNION ALL SELECT 'train', cleaned - (cleaned + 4) // 5 FROM c
UNION ALL SELECT 'test', (cleaned + 4) // 5 FROM c"""

BED_BATH_PRICE_MEDIANS_SQL = f"""{BASE_CTES}
SELECT bed, bath, n_valid, median_price FROM ({_GROUP_MEDIANS}) q"""

BED_BATH_FIRST_PRICE_SQL = f"""{BASE_CTES}
SELECT bed, bath, count(*) AS n_valid, arg_min(price, listing_id) AS picked_price
FROM derived WHERE price_valid AND bed IS NOT NULL AND bath IS NOT NULL GROUP BY bed, bath"""

GLOBAL_VALID_PRICE_MEDIAN_SQL = f"""{BASE_CTES}
SELECT n_valid, median_price FROM ({_GLOBAL_MEDIAN}) q"""

WITH_GROUP_MEDIAN_SQL = f"""{BASE_CTES},
grp AS ({_GROUP_MEDIANS})
SELECT d.listing_id, d.bed, d.bath, CASE WHEN d.price_valid THEN d.price END AS price,
       g.median_price AS group_median_price
FROM derived d LEFT JOIN grp g ON d.bed = g.bed AND d.bath = g.bath"""

_IMPUTED = f"""{BASE_CTES},
grp AS ({_GROUP_MEDIANS}),
overall AS ({_GLOBAL_MEDIAN}),
imputed AS (
  SELECT d.listing_id, d.bed, d.bath, d.price AS price_in, d.price_case,
    CASE WHEN d.price_valid THEN d.price ELSE coalesce(g.median_price, (SELECT median_price FROM overall)) END AS price,
    CASE WHEN d.price_valid THEN 'own' WHEN g.median_price IS NOT NULL THEN 'group'
         WHEN (SELECT median_price FROM overall) IS NOT NULL THEN 'global' ELSE 'none' END AS source,
    CASE WHEN d.price_valid THEN d.price ELSE (SELECT median_price FROM overall) END AS price_global
  FROM derived d LEFT JOIN grp g ON d.bed = g.bed AND d.bath = g.bath)"""

IMPUTED_PRICE_GROUP_MEDIAN_SQL = f"{_IMPUTED}\nSELECT listing_id, bed, bath, price_in, price FROM imputed"

IMPUTED_PRICE_GLOBAL_MEDIAN_SQL = f"{_IMPUTED}\nSELECT listing_id, price_in, price_global AS price FROM imputed"

PRICE_IMPUTATION_AUDIT_SQL = f"{_IMPUTED}\nSELECT listing_id, price_case, source, price FROM imputed"

IMPUTED_LOT_SOLD_MEDIAN_SQL = f"""{BASE_CTES},
lot AS ({_LOT_MEDIAN})
SELECT listing_id, is_sold, acre_lot AS acre_lot_in, coalesce(acre_lot, (SELECT median FROM lot)) AS acre_lot
FROM derived WHERE {_COMPLETE}"""

CLEAN_LISTINGS_SQL = f"{BASE_CTES},\n{_clean_cte()}\nSELECT {CLEAN_SELECT} FROM clean"

ASSEMBLED_FEATURE_VECTORS_SQL = f"""{BASE_CTES},
{_clean_cte()}
SELECT listing_id,
  [{', '.join(f"coalesce(CAST({c} AS DOUBLE), CAST('NaN' AS DOUBLE))" for c in (*_SCALED, 'is_near_store', 'is_sold', 'year_sold', 'month_sold'))}] AS features,
  price
FROM clean"""

ROBUST_FEATURE_STATS_SQL = _features_stats("robust")

STANDARD_FEATURE_STATS_SQL = _features_stats("standard")

EXACT_SPLIT_SQL = f"{BASE_CTES},\n{_clean_cte()},\n{_EXACT_SPLIT_CTE}\nSELECT listing_id, split FROM split_rows"

RANDOM_SPLIT_SQL = f"{BASE_CTES},\n{_clean_cte()},\n{_RANDOM_SPLIT_CTE}\nSELECT listing_id, split FROM split_rows"

ROBUST_SCALE_FIT_APPLY_SQL = f"""{BASE_CTES},
{_clean_cte()},
{_EXACT_SPLIT_CTE},
{_robust_fit_cte("(SELECT * FROM split_rows WHERE split = 'train') _t")}
SELECT listing_id, split, {_robust_scaled()} FROM split_rows"""

STANDARD_SCALE_FIT_APPLY_SQL = f"""{BASE_CTES},
{_clean_cte()},
{_RANDOM_SPLIT_CTE},
{_standard_fit_cte("(SELECT * FROM split_rows WHERE split = 'train') _t")}
SELECT listing_id, split, {_standard_scaled()} FROM split_rows"""


def _prepared_robust(price_rule: str) -> str:
    return f"""{BASE_CTES},
{_clean_cte(price_rule, bounded_dates=True)},
{_EXACT_SPLIT_CTE},
{_robust_fit_cte("(SELECT * FROM split_rows WHERE split = 'train') _t")}
SELECT listing_id, split, {_robust_scaled()}, is_near_store, is_sold, year_sold, month_sold, price
FROM split_rows"""


PREPARED_ROBUST_SQL = _prepared_robust("group")

PREPARED_ROBUST_GLOBAL_MEDIAN_SQL = _prepared_robust("global")

VALIDATED_INPUTS_SQL = f"""SELECT table_name, "check", passed, CAST(offending AS BIGINT) AS offending FROM (VALUES
  ('realty_listings', 'present', true, 0), ('realty_listings', 'columns', true, 0),
  ('store_locations', 'present', true, 0), ('store_locations', 'columns', true, 0),
  ('zip_centroids', 'present', true, 0), ('zip_centroids', 'columns', true, 0)) t(table_name, "check", passed, offending)
UNION ALL
SELECT 'zip_centroids', 'unique_code', coalesce(sum(c), 0) = 0, CAST(coalesce(sum(c), 0) AS BIGINT)
FROM (SELECT count(*) AS c FROM (SELECT {_postal('zip')} AS code FROM zip_centroids) z
      WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1) d"""


def _unquote(x: str) -> str:
    return (
        f"(CASE WHEN {x} = '' THEN NULL WHEN {x} LIKE '\"%' "
        f"THEN nullif(replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"'), '') ELSE {x} END)"
    )


_BOM = "\ufeff"  # byte-order mark
# Twelve comma-separated fields, each quoted or free of commas and quotes.
LINE_PATTERN = "^" + ",".join([r'("(?:[^"]|"")*"|[^,"]*)'] * 12) + r"\z"
_FEED_NAMES = "[" + ", ".join(f"'{f}'" for f in FEED_FIELDS) + "]"
_FEED_CTE = f"""l AS (
  SELECT feed_file, line_no, line,
         regexp_replace(regexp_replace(line, '^{_BOM}', ''), '\\r$', '') AS c
  FROM listing_feed_lines),
content AS (
  SELECT *, regexp_matches(c, '{LINE_PATTERN}') AS shaped
  FROM l WHERE NOT regexp_matches(c, '^\\s*$') AND c <> '{FEED_HEADER}'),
fields AS (
  SELECT feed_file, line_no, line, shaped,
    {', '.join(f"{_unquote(f'regexp_extract(c, {chr(39)}{LINE_PATTERN}{chr(39)}, {_FEED_NAMES}).{f}')} AS {f}" for f in FEED_FIELDS)}
  FROM content),
judged AS (
  SELECT *, CASE WHEN NOT shaped THEN 'field_count'
    WHEN NOT ((brokered_by IS NULL OR (regexp_matches(brokered_by, '{WHOLE_PATTERN}') AND TRY_CAST(brokered_by AS BIGINT) IS NOT NULL))
      {' '.join(f"AND ({f} IS NULL OR regexp_matches({f}, '{DECIMAL_PATTERN}'))" for f in ('bed', 'bath', 'acre_lot', 'house_size'))})
    THEN 'bad_number' END AS reason
  FROM fields)"""

INGESTED_LISTING_FEED_SQL = f"""WITH {_FEED_CTE}
SELECT feed_file, line_no, CAST(brokered_by AS BIGINT) AS brokered_by, status, price,
  CAST(bed AS DOUBLE) AS bed, CAST(bath AS DOUBLE) AS bath, CAST(acre_lot AS DOUBLE) AS acre_lot,
  street, city, state, zip_code, CAST(house_size AS DOUBLE) AS house_size, prev_sold_date
FROM judged WHERE reason IS NULL"""

LISTING_FEED_REJECTS_SQL = f"""WITH {_FEED_CTE}
SELECT feed_file, line_no, reason, line FROM judged WHERE reason IS NOT NULL"""

_LISTING_CONTENT = (
    "property_id, brokered_by, status, price, bed, bath, acre_lot, street, city, state, "
    "zip_code, house_size, prev_sold_date, captured_at, ingested_at, feed_file"
)

REPEATED_LISTING_RECORDS_SQL = f"""
SELECT min(listing_id) AS first_listing_id, property_id, count(*) AS n_copies
FROM realty_listings
GROUP BY {_LISTING_CONTENT}
HAVING count(*) > 1"""

LATEST_LISTINGS_SQL = """
SELECT * FROM realty_listings
QUALIFY row_number() OVER (
  PARTITION BY property_id ORDER BY captured_at DESC NULLS LAST, ingested_at DESC NULLS LAST, listing_id) = 1"""

BROKER_LISTING_SKEW_SQL = """
WITH sizes AS (SELECT brokered_by, count(*) AS n_listings FROM realty_listings GROUP BY brokered_by)
SELECT brokered_by, n_listings, n_listings / sum(n_listings) OVER () AS share,
  rank() OVER (ORDER BY n_listings DESC) AS size_rank,
  sum(n_listings) OVER (ORDER BY n_listings DESC RANGE UNBOUNDED PRECEDING) / sum(n_listings) OVER () AS top_share
FROM sizes"""

_STATUS = r"""CASE WHEN regexp_matches(status, '(?i)^\s*for[\s_]+sale\s*$') THEN 'for_sale'
       WHEN regexp_matches(status, '(?i)^\s*sold\s*$') THEN 'sold'
       WHEN regexp_matches(status, '(?i)^\s*ready[\s_]+to[\s_]+build\s*$') THEN 'ready_to_build' END"""

LISTING_STATUS_SQL = f"SELECT listing_id, status AS raw_status, {_STATUS} AS status FROM realty_listings"

GEOCODED_PLACES_SQL = f"""
WITH place AS (
  SELECT lower({_bare('city')}) AS city, lower({_bare('state_name')}) AS state,
    avg(lat) AS latitude, avg(lng) AS longitude, count(*) AS n_codes
  FROM zip_centroids GROUP BY 1, 2)
SELECT l.listing_id, p.latitude, p.longitude, coalesce(p.n_codes, 0) AS n_codes
FROM realty_listings l LEFT JOIN place p
  ON lower({_bare('l.city')}) = p.city AND lower({_bare('l.state')}) = p.state AND p.city <> '' AND p.state <> ''"""

NEAREST_STORE_SQL = f"""
WITH {CENTROID_CTE},
store AS (
  SELECT s.store_id, c.latitude, c.longitude
  FROM store_locations s JOIN centroid c ON {_postal('s.zip')} = c.zip),
pair AS (
  SELECT c.zip, s.store_id, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(s.latitude - c.latitude) / 2), 2) + cos(radians(c.latitude)) * cos(radians(s.latitude))
    * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_km
  FROM centroid c CROSS JOIN store s),
nearest AS (
  SELECT zip, store_id, distance_km FROM pair
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY distance_km, store_id) = 1)
SELECT l.listing_id, n.store_id AS nearest_store_id, n.distance_km
FROM realty_listings l LEFT JOIN nearest n ON {_postal('l.zip_code')} = n.zip"""

_REGION_KEYS = ["level", "state_name", "county_name", "month"]

REGIONAL_PRICE_TRENDS_SQL = f"""{BASE_CTES},
priced AS (
  SELECT r.property_id, CAST(date_trunc('month', r.captured_at AT TIME ZONE 'UTC') AS DATE) AS month, d.price, {_postal('r.zip_code')} AS zip_code_int
  FROM realty_listings r JOIN derived d USING (listing_id) WHERE d.price_valid
  QUALIFY row_number() OVER (
    PARTITION BY r.property_id, month ORDER BY r.captured_at DESC, r.ingested_at DESC, r.listing_id) = 1),
placed AS (
  SELECT p.month, p.price, z.state_name AS state, z.county_name AS county
  FROM priced p LEFT JOIN zip_centroids z ON p.zip_code_int = {_postal('z.zip')}),
region AS (
  SELECT 'country' AS level, '' AS state_name, '' AS county_name, month, price FROM placed
  UNION ALL SELECT 'state', state, '', month, price FROM placed WHERE state IS NOT NULL
  UNION ALL SELECT 'county', state, county, month, price FROM placed WHERE state IS NOT NULL),
trend AS ({quantiles_sql('region', _REGION_KEYS, 'price', [0.5], ['median_price'], 'n_properties')})
SELECT t.level, nullif(t.state_name, '') AS state_name, nullif(t.county_name, '') AS county_name, t.month,
  t.n_properties, t.median_price, t.median_price / b.median_price AS year_ratio
FROM trend t LEFT JOIN trend b ON t.level = b.level AND t.state_name = b.state_name
  AND t.county_name = b.county_name AND t.month = b.month + INTERVAL 12 MONTH"""

_DRIFT_FEATURES = (*_SCALED, "is_near_store", "is_sold", "year_sold", "month_sold", "price")

FEATURE_DRIFT_SQL = f"""{BASE_CTES},
sided AS (
  SELECT d.* REPLACE (CASE WHEN d.price_valid THEN d.price END AS price),
    CASE WHEN r.ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 ELSE 0 END AS old
  FROM derived d JOIN realty_listings r USING (listing_id)),
long AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, old FROM sided" for f in _DRIFT_FEATURES)}),
size AS (
  SELECT feature, count(value) FILTER (old = 1) AS n_old, count(value) FILTER (old = 0) AS n_new,
    sum(old) AS rows_old, sum(1 - old) AS rows_new
  FROM long GROUP BY feature),
gap AS (
  SELECT feature, sum(old) OVER upto AS old_upto, sum(1 - old) OVER upto AS new_upto
  FROM long WHERE value IS NOT NULL WINDOW upto AS (PARTITION BY feature ORDER BY value))
SELECT s.feature, s.n_old, s.n_new, (rows_old - n_old) / nullif(rows_old, 0) AS null_share_old,
  (rows_new - n_new) / nullif(rows_new, 0) AS null_share_new,
  max(abs(old_upto / nullif(n_old, 0) - new_upto / nullif(n_new, 0))) AS drift
FROM size s LEFT JOIN gap USING (feature) GROUP BY ALL"""

COMPARABLE_SALES_SQL = f"""{BASE_CTES},
home AS (
  SELECT l.property_id, {_STATUS} AS status, d.price, d.price_valid, d.bed, d.bath, d.house_size, d.latitude, d.longitude
  FROM ({LATEST_LISTINGS_SQL}) l JOIN derived d USING (listing_id)
  WHERE isfinite(d.bed) AND isfinite(d.bath) AND isfinite(d.house_size) AND isfinite(d.latitude) AND isfinite(d.longitude)),
pair AS (
  SELECT s.property_id, c.property_id AS comp_property_id, c.price AS comp_price,
    abs(s.house_size - c.house_size) AS gap, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(c.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(c.latitude))
    * pow(sin(radians(c.longitude - s.longitude) / 2), 2)))) AS distance_km
  FROM home s JOIN home c ON s.bed = c.bed AND s.bath = c.bath
  WHERE s.status = 'for_sale' AND c.status = 'sold' AND c.price_valid)
SELECT property_id, CAST(row_number() OVER best AS INTEGER) AS comp_rank, comp_property_id, comp_price, distance_km
FROM pair WINDOW best AS (PARTITION BY property_id ORDER BY distance_km, gap, comp_property_id)
QUALIFY comp_rank <= 5"""

# A property's records in order of time, one for each moment.
PROPERTY_PRICE_HISTORY_SQL = f"""{BASE_CTES},
record AS (
  SELECT l.property_id, l.captured_at, CASE WHEN d.price_valid THEN d.price END AS price, {_STATUS} AS status
  FROM realty_listings l JOIN derived d USING (listing_id)
  WHERE l.property_id IS NOT NULL AND l.captured_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY l.property_id, l.captured_at ORDER BY l.ingested_at DESC NULLS LAST, l.listing_id) = 1),
version AS (
  SELECT * FROM record WINDOW past AS (PARTITION BY property_id ORDER BY captured_at)
  QUALIFY row_number() OVER past = 1 OR price IS DISTINCT FROM lag(price) OVER past
    OR status IS DISTINCT FROM lag(status) OVER past)
SELECT property_id, captured_at AS valid_from,
  lead(captured_at) OVER (PARTITION BY property_id ORDER BY captured_at) AS valid_to, price, status
FROM version"""
