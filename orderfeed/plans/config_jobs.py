"""Jobs over the configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderfeed.operators import catalog as K
from orderfeed.sources.tables import Tables


def partner_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners set up for order import, with the header template of their current format."""
    return K.Catalog(Tables(spark, tables_dir)).partners()


def header_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names partners use for each canonical column, across all formats."""
    return K.Catalog(Tables(spark, tables_dir)).aliases().select("normalized_name", "variants")


def geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries joined to their states, flat."""
    return K.Catalog(Tables(spark, tables_dir)).geo()


def excluded_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct state codes our carrier cannot deliver to."""
    return K.Catalog(Tables(spark, tables_dir)).excluded()


def international_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base account -> international account that may ship to excluded states."""
    return K.Catalog(Tables(spark, tables_dir)).international()


PARTNER_CATALOG_SQL = """
WITH tmpl AS (
  SELECT format_id, list(header_name ORDER BY header_order, id) AS headers
  FROM file_format_details GROUP BY format_id
), cand AS (
  SELECT d.id, d.name, d.code, d.use_our_shipping_account, d.ftp_folder_name, d.po_header_format_detail_id,
         f.id AS format_id, f.name AS format_name, t.headers
  FROM dropshippers d
  JOIN dropshipper_file_formats x ON x.dropshipper_id = d.id
  JOIN file_formats f ON f.id = x.format_id AND lower(f.type) = 'order'
  JOIN tmpl t ON t.format_id = f.id
  WHERE d.po_header_format_detail_id IS NOT NULL
), per_partner AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY id ORDER BY format_id DESC) = 1
), per_folder AS (
  SELECT * FROM per_partner
  QUALIFY row_number() OVER (PARTITION BY ftp_folder_name ORDER BY name DESC, id DESC) = 1
)
SELECT p.ftp_folder_name, p.id, p.name, p.code, p.use_our_shipping_account, p.format_id, p.format_name,
       fd.header_name AS po_header_name, p.headers
FROM per_folder p LEFT JOIN file_format_details fd ON fd.id = p.po_header_format_detail_id
"""
"""Partner catalog: candidates, newest order format, one partner per folder."""

HEADER_ALIASES_SQL = """
SELECT m.normalized_name, list(d.header_name ORDER BY d.id) AS variants
FROM file_format_details d JOIN header_mappings m ON m.id = d.header_mapping_id
GROUP BY m.id, m.normalized_name
"""
"""Header variants per canonical column, by detail id."""

GEO_LOOKUP_SQL = """
SELECT c.id AS country_id, c.name AS country_name, c.two_letter_code, c.three_letter_code,
       s.id AS state_id, s.code AS state_code, s.name AS state_name
FROM states s JOIN countries c ON c.id = s.country_id
"""
"""Countries joined to their states."""

EXCLUDED_STATES_SQL = """
SELECT DISTINCT code FROM states WHERE id IN (SELECT state_id FROM excluded_shipping_states)
"""
"""Distinct excluded state codes."""

INTERNATIONAL_ACCOUNTS_SQL = """
WITH base AS (SELECT code, min(id) AS base_id FROM dropshippers WHERE code IS NOT NULL GROUP BY code)
SELECT b.base_id, max(d.id) AS international_id
FROM dropshippers d JOIN base b ON b.code = d.code
WHERE lower(d.name) LIKE '%international%'
GROUP BY b.base_id
"""
"""Base account -> highest international account sharing its code."""
