"""Jobs over staged lines: value cleansing, partner tag and line checks.

Per-value jobs return one row per distinct staged line (copies of a line give
one row) with the line's identity and the cleaned value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.functions import cleanse as C
from orderfeed.operators import lines as L
from orderfeed.plans.config_jobs import GEO_LOOKUP_SQL, PARTNER_CATALOG_SQL
from orderfeed.plans.context import Run

KEYS = L.STAGED_KEYS


def _per_line(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return Run(spark, tables_dir).distinct_staged().select(*KEYS, *cols)


def clean_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City with only ASCII letters and spaces; all-capitals names title-cased."""
    return _per_line(spark, tables_dir, C.clean_city("city").alias("city"))


def normalize_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code forced to five characters."""
    return _per_line(spark, tables_dir, C.normalize_zip("zip").alias("zip"))


def titlecase_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last names in title case."""
    return _per_line(
        spark, tables_dir,
        C.titlecase("customer_first_name").alias("customer_first_name"),
        C.titlecase("customer_last_name").alias("customer_last_name"),
    )


def concat_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two street lines joined into one address."""
    return _per_line(spark, tables_dir, C.concat_address("address_1", "address_2").alias("address"))


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone digits as an integer."""
    return _per_line(spark, tables_dir, C.normalize_phone("phone").alias("phone"))


def extract_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative phone cleaner joining three captured digit groups."""
    return _per_line(spark, tables_dir, C.extract_phone("phone").alias("phone"))


def default_order_date(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Order date text, with the run time for a blank date."""
    return _per_line(spark, tables_dir, C.default_order_date("purchase_order_date", run_ts).alias("purchase_order_date"))


def cast_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity text read as a whole number, NULL when it is not one."""
    return _per_line(spark, tables_dir, C.cast_quantity("quantity").alias("quantity"))


def despace_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU with spaces removed."""
    return _per_line(spark, tables_dir, C.despace_sku("sku").alias("sku"))


def base_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base item code of the raw SKU."""
    return _per_line(spark, tables_dir, C.base_sku("sku").alias("base_sku"))


def normalize_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-letter country code and state code from free text."""
    run = Run(spark, tables_dir)
    return L.normalize_geo(run.distinct_staged(), run.catalog).select(
        *KEYS, F.col("norm_country").alias("country"), F.col("norm_state").alias("state")
    )


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged lines with some value, NULL cells as ''."""
    from orderfeed.sources.tables import LINE_COLUMNS

    return L.drop_blank_rows(Run(spark, tables_dir).distinct_staged()).select(*KEYS, *LINE_COLUMNS)


def tag_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged lines of catalog folders with the partner's id and name."""
    run = Run(spark, tables_dir)
    return L.tag_partner(run.distinct_staged(), run.catalog.small("partners")).select(
        *KEYS, "dropshipper_id", "partner_name"
    )


def clean_lines(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The whole line cleansing of an import, applied to staged lines."""
    return Run(spark, tables_dir, run_ts).split_lines.select(*KEYS, *L.CLEAN_COLUMNS)


def missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields that are empty after cleansing, per line."""
    return Run(spark, tables_dir).split_lines.select(*KEYS, "missing_columns")


def valid_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cleaned SKU holds only allowed characters."""
    return Run(spark, tables_dir).split_lines.select(*KEYS, "sku", F.col("sku_valid").alias("valid"))


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line with its ranked rejection reason (NULL when accepted)."""
    return Run(spark, tables_dir).split_lines.select(*KEYS, "dropshipper_id", "reason", "missing_columns")


def rejects_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per partner and reason."""
    return L.rejects_by_partner(Run(spark, tables_dir).split_lines)


_LINES = "(SELECT DISTINCT * FROM staged_lines)"
_K = "partner_folder, file_name, received_at, row_no"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _title_sql(x: str) -> str:
    return (
        f"coalesce(list_aggregate(list_transform(regexp_extract_all(coalesce({x}, ''), '[{_CASED}]+|[^{_CASED}]+'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), "
        f"'string_agg', ''), '')"
    )


def _letters(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[^A-Za-z]', '', 'g')"


_CITY = (
    "CASE WHEN regexp_matches(c, '[A-Z]') AND NOT regexp_matches(c, '[a-z]') THEN "
    "list_aggregate(list_transform(string_split(c, ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') "
    "ELSE c END"
)
_ZIP = (
    "CASE WHEN length(z) < 5 AND z[1] IN ('+', '-') THEN z[1] || lpad(z[2:], 4, '0') ELSE lpad(z, 5, '0') END"
)
_PHONE_PAT = r"\+?[0-9]+[\s-]?([0-9]+)[\s-]?([0-9]+)[\s-]?([0-9]+)"
_QTY = r"CASE WHEN regexp_matches(q, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(q, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END"

CLEAN_CITY_SQL = f"""
SELECT {_K}, {_CITY} AS city
FROM (SELECT {_K}, regexp_replace(coalesce(city, ''), '[^A-Za-z ]', '', 'g') AS c FROM {_LINES})
"""
"""City letters and spaces, all-capitals names title-cased."""

NORMALIZE_ZIP_SQL = f"SELECT {_K}, {_ZIP} AS zip FROM (SELECT {_K}, coalesce(zip, '') AS z FROM {_LINES})"
"""Zip padded or cut to five characters."""

TITLECASE_NAMES_SQL = f"""
SELECT {_K}, {_title_sql('customer_first_name')} AS customer_first_name,
       {_title_sql('customer_last_name')} AS customer_last_name
FROM {_LINES}
"""
"""Names in title case."""

CONCAT_ADDRESS_SQL = f"""
SELECT {_K}, CASE WHEN coalesce(address_2, '') <> '' THEN coalesce(address_1, '') || ' ' || address_2
                  ELSE coalesce(address_1, '') END AS address
FROM {_LINES}
"""
"""Street lines joined."""

NORMALIZE_PHONE_SQL = f"""
SELECT {_K}, TRY_CAST(NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone FROM {_LINES}
"""
"""Phone digits as bigint."""

EXTRACT_PHONE_SQL = f"""
SELECT {_K}, CASE WHEN regexp_matches(p, '{_PHONE_PAT}')
  THEN TRY_CAST(regexp_extract(p, '{_PHONE_PAT}', 1) || regexp_extract(p, '{_PHONE_PAT}', 2)
                || regexp_extract(p, '{_PHONE_PAT}', 3) AS BIGINT) ELSE 0 END AS phone
FROM (SELECT {_K}, coalesce(phone, '') AS p FROM {_LINES})
"""
"""Three captured phone digit groups joined."""

DEFAULT_ORDER_DATE_SQL = f"""
SELECT {_K}, CASE WHEN coalesce(purchase_order_date, '') = '' THEN '2027-01-01 00:00:00'
                  ELSE purchase_order_date END AS purchase_order_date
FROM {_LINES}
"""
"""Blank order dates filled with the run time 2027-01-01 00:00:00."""

CAST_QUANTITY_SQL = f"SELECT {_K}, {_QTY} AS quantity FROM (SELECT {_K}, quantity AS q FROM {_LINES})"
"""Quantity as a whole number."""

DESPACE_SKU_SQL = f"SELECT {_K}, replace(coalesce(sku, ''), ' ', '') AS sku FROM {_LINES}"
"""SKU without spaces."""

BASE_SKU_SQL = f"""
SELECT {_K}, CASE WHEN sku IS NULL OR starts_with(sku, 'SKU ') THEN NULL
                  ELSE regexp_replace(sku, '^S|-R|-S|-P|-FBA', '', 'g') END AS base_sku
FROM {_LINES}
"""
"""Base item code."""

DROP_BLANK_ROWS_SQL = f"""
SELECT {_K}, {", ".join(f"coalesce({c}, '') AS {c}" for c in
    ["purchase_order_number", "purchase_order_date", "customer_first_name", "customer_last_name", "address_1",
     "address_2", "city", "country", "state", "zip", "phone", "sku", "quantity"])}
FROM {_LINES}
WHERE coalesce(purchase_order_number, purchase_order_date, customer_first_name, customer_last_name, address_1,
               address_2, city, country, state, zip, phone, sku, quantity) IS NOT NULL
"""
"""Lines with some value, NULL cells as ''."""

GEO_CTES_SQL = f"""
geo AS ({GEO_LOOKUP_SQL}),
ckeys AS (
  SELECT k, arg_min(two, cid) AS geo_country, min(cid) AS geo_country_id FROM (
    SELECT DISTINCT country_id AS cid, two_letter_code AS two,
      unnest([upper({_letters('country_name')}), upper({_letters('two_letter_code')}),
              upper({_letters('three_letter_code')})]) AS k
    FROM geo) WHERE k <> '' GROUP BY k
),
snames AS (
  SELECT country_id, upper({_letters('state_name')}) AS sk, arg_min(state_code, state_id) AS code
  FROM geo GROUP BY 1, 2
)
"""
"""Geography lookups: country keys and state names."""

GEO_SELECT_SQL = """
  k.geo_country AS norm_country, k.geo_country_id,
  CASE WHEN k.geo_country IS NULL THEN NULL WHEN length(s) > 2 THEN coalesce(sn.code, s) ELSE upper(s) END
    AS norm_state
"""

NORMALIZE_GEO_SQL = f"""
WITH {GEO_CTES_SQL},
g AS (SELECT {_K}, upper({_letters('country')}) AS c, {_letters('state')} AS s FROM {_LINES})
SELECT {_K}, norm_country AS country, norm_state AS state FROM (
  SELECT g.*, {GEO_SELECT_SQL}
  FROM g LEFT JOIN ckeys k ON k.k = g.c
  LEFT JOIN snames sn ON sn.country_id = k.geo_country_id AND sn.sk = upper(g.s)
)
"""
"""Country and state codes from free text."""

TAG_PARTNER_SQL = f"""
WITH cat AS ({PARTNER_CATALOG_SQL})
SELECT l.partner_folder, l.file_name, l.received_at, l.row_no, c.id AS dropshipper_id, c.name AS partner_name
FROM {_LINES} l JOIN cat c ON c.ftp_folder_name = l.partner_folder
"""
"""Lines of catalog folders with their partner."""

SPLIT_CTES_SQL = f"""
cat AS ({PARTNER_CATALOG_SQL}),
{GEO_CTES_SQL},
b AS (
  SELECT l.partner_folder, l.file_name, l.received_at, l.row_no, c.id AS dropshipper_id, c.name AS partner_name,
         coalesce(purchase_order_number, '') AS po, coalesce(purchase_order_date, '') AS d,
         customer_first_name AS fn, customer_last_name AS ln, coalesce(address_1, '') AS a1,
         coalesce(address_2, '') AS a2, regexp_replace(coalesce(city, ''), '[^A-Za-z ]', '', 'g') AS c,
         coalesce(zip, '') AS z, phone AS ph, coalesce(sku, '') AS sk, coalesce(quantity, '') AS q,
         upper({_letters('country')}) AS cc, {_letters('state')} AS s
  FROM {_LINES} l JOIN cat c ON c.ftp_folder_name = l.partner_folder
  WHERE coalesce(purchase_order_number, purchase_order_date, customer_first_name, customer_last_name, address_1,
                 address_2, city, country, state, zip, phone, sku, quantity) IS NOT NULL
),
cl AS (
  SELECT b.*, {GEO_SELECT_SQL}
  FROM b LEFT JOIN ckeys k ON k.k = b.cc LEFT JOIN snames sn ON sn.country_id = k.geo_country_id AND sn.sk = upper(b.s)
),
clean AS (
  SELECT partner_folder, file_name, received_at, row_no, dropshipper_id, partner_name,
         po AS purchase_order_number,
         CASE WHEN d = '' THEN '2027-01-01 00:00:00' ELSE d END AS purchase_order_date, d <> '' AS date_supplied,
         {_title_sql('fn')} AS customer_first_name, {_title_sql('ln')} AS customer_last_name,
         CASE WHEN a2 <> '' THEN a1 || ' ' || a2 ELSE a1 END AS address,
         {_CITY} AS city, norm_country AS country, norm_state AS state, {_ZIP} AS zip,
         TRY_CAST(NULLIF(regexp_replace(ph, '[^0-9]', '', 'g'), '') AS BIGINT) AS phone,
         replace(sk, ' ', '') AS sku, {_QTY} AS quantity,
         list_filter([CASE WHEN po = '' THEN 'purchase_order_number' END,
                      CASE WHEN {_title_sql('fn')} = '' THEN 'customer_first_name' END,
                      CASE WHEN a1 = '' THEN 'address_1' END,
                      CASE WHEN {_CITY} = '' THEN 'city' END,
                      CASE WHEN norm_country = '' THEN 'country' END,
                      CASE WHEN norm_state = '' THEN 'state' END,
                      CASE WHEN {_ZIP} = '' THEN 'zip' END,
                      CASE WHEN sk = '' THEN 'sku' END,
                      CASE WHEN q = '' THEN 'quantity' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM cl
),
split AS (
  SELECT *, regexp_matches(sku, '^[A-Za-z0-9/-]*$') AS sku_valid,
         CASE WHEN len(missing_columns) > 0 THEN 'Missing required columns'
              WHEN NOT regexp_matches(sku, '^[A-Za-z0-9/-]*$') THEN 'Sku has invalid characters'
              WHEN quantity IS NULL THEN 'Quantity is not an integer' END AS reason
  FROM clean
)
"""
"""Staged lines tagged, cleaned and checked, as CTEs ending in ``split``."""

CLEAN_LINES_SQL = f"""
WITH {SPLIT_CTES_SQL}
SELECT partner_folder, file_name, received_at, row_no, dropshipper_id, purchase_order_number, purchase_order_date,
       customer_first_name, customer_last_name, address, city, country, state, zip, phone, sku, quantity
FROM split
"""
"""Whole line cleansing of staged lines."""

MISSING_REQUIRED_SQL = f"WITH {SPLIT_CTES_SQL} SELECT {_K}, missing_columns FROM split"
"""Required fields empty after cleansing."""

VALID_SKU_SQL = f"WITH {SPLIT_CTES_SQL} SELECT {_K}, sku, sku_valid AS valid FROM split"
"""SKU character check."""

SPLIT_LINES_SQL = f"WITH {SPLIT_CTES_SQL} SELECT {_K}, dropshipper_id, reason, missing_columns FROM split"
"""Ranked line rejection reasons."""

REJECTS_BY_PARTNER_SQL = f"""
WITH {SPLIT_CTES_SQL}
SELECT dropshipper_id, partner_name, reason, count(*) AS lines FROM split WHERE reason IS NOT NULL GROUP BY ALL
"""
"""Rejected lines per partner and reason."""

