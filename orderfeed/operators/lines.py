"""Order-line operators: dedupe, blank rows, partner tag, cleansing and line checks.

A line carries lineage columns (which differ by source: staged lines use
folder, file, receipt time and row; parsed files use path and row), the
thirteen canonical text columns, and after tagging the partner's id and name.
Every operator passes lineage columns through untouched.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.functions import cleanse as C
from orderfeed.operators.catalog import Catalog
from orderfeed.sources.tables import LINE_COLUMNS

STAGED_KEYS = ["partner_folder", "file_name", "received_at", "row_no"]
"""Identity of a staged line; rows equal on these columns are copies."""

REQUIRED_COLUMNS = [
    "purchase_order_number",
    "customer_first_name",
    "address_1",
    "city",
    "country",
    "state",
    "zip",
    "sku",
    "quantity",
]
"""Required line fields, in the order they are reported."""

MISSING_REQUIRED = "Missing required columns"
INVALID_SKU = "Sku has invalid characters"
INVALID_QUANTITY = "Quantity is not an integer"
"""Line rejection reasons, from highest to lowest rank."""

CLEAN_COLUMNS = [
    "dropshipper_id",
    "purchase_order_number",
    "purchase_order_date",
    "customer_first_name",
    "customer_last_name",
    "address",
    "city",
    "country",
    "state",
    "zip",
    "phone",
    "sku",
    "quantity",
]


def distinct_lines(staged: DataFrame, keys: list[str] = STAGED_KEYS) -> DataFrame:
    """One row per line identity (copies of a line are identical, so any one is kept)."""
    return staged.dropDuplicates(keys)


def drop_blank_rows(lines: DataFrame) -> DataFrame:
    """Drop lines whose canonical columns are all NULL; turn remaining NULLs into ''."""
    any_value = F.coalesce(*[F.col(c) for c in LINE_COLUMNS]).isNotNull()
    return lines.filter(any_value).fillna("", subset=LINE_COLUMNS)


def tag_partner(lines: DataFrame, partners: DataFrame, folder_col: str = "partner_folder") -> DataFrame:
    """Stamp each line with its folder's catalog partner; lines of other folders drop out.

    ``partners`` is the partner catalog (already size-checked for broadcast).
    """
    p = partners.select(
        F.col("ftp_folder_name").alias(folder_col), F.col("id").alias("dropshipper_id"),
        F.col("name").alias("partner_name"),
    )
    return lines.join(p, folder_col)


def normalize_geo(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``geo_country_id``, ``norm_country`` and ``norm_state`` from free-text country and state.

    Country text (letters only, upper case) is matched to a country name or
    code of the geography lookup; no match nulls both outputs. A state over
    two letters is looked up by name within the country (kept as typed when
    unknown); a shorter one is upper-cased.
    """
    keyed = lines.withColumn("_ckey", F.upper(C.letters_only("country"))).withColumn(
        "_s", C.letters_only("state")
    )
    with_country = keyed.join(catalog.small("country_keys"), F.col("_ckey") == F.col("country_key"), "left").drop(
        "country_key"
    )
    with_state = _join_state(with_country, catalog)
    return (
        with_state.withColumn("norm_country", F.col("geo_country"))
        .withColumn(
            "norm_state",
            F.when(F.col("geo_country").isNull(), F.lit(None).cast("string"))
            .when(F.length("_s") > 2, F.coalesce(F.col("geo_state_by_name"), F.col("_s")))
            .otherwise(F.upper("_s")),
        )
        .drop("_ckey", "_s", "geo_country", "geo_state_by_name", "_state_key")
    )


def _join_state(with_country: DataFrame, catalog: Catalog) -> DataFrame:
    names = catalog.small("state_names").withColumnRenamed("state_key", "_state_key")
    keyed = with_country.withColumn("_state_key", F.upper("_s"))
    return keyed.join(names, ["geo_country_id", "_state_key"], "left")


def clean_values(lines: DataFrame, catalog: Catalog, run_ts: str) -> DataFrame:
    """Clean a tagged, blank-filled line table and attach its line checks.

    Adds the cleaned columns (``CLEAN_COLUMNS``), ``missing_columns`` (required
    fields that are empty after cleansing), ``sku_valid`` and the ranked
    ``reason`` (NULL for an accepted line). Lineage columns pass through.
    """
    geo = normalize_geo(lines, catalog)
    lineage = [c for c in lines.columns if c not in LINE_COLUMNS and c not in ("dropshipper_id", "partner_name")]
    unkept = ["address_1", "sku", "quantity"]  # required as sent, but not kept so
    values = geo.select(
        *lineage,
        "dropshipper_id",
        "partner_name",
        C.blank("purchase_order_number").alias("purchase_order_number"),
        C.default_order_date("purchase_order_date", run_ts).alias("purchase_order_date"),
        (C.blank("purchase_order_date") != "").alias("date_supplied"),
        C.titlecase("customer_first_name").alias("customer_first_name"),
        C.titlecase("customer_last_name").alias("customer_last_name"),
        C.concat_address("address_1", "address_2").alias("address"),
        C.clean_city("city").alias("city"),
        F.col("norm_country").alias("country"),
        F.col("norm_state").alias("state"),
        F.col("geo_country_id"),
        F.col("country").alias("country_raw"),
        F.col("state").alias("state_raw"),
        C.normalize_zip("zip").alias("zip"),
        C.normalize_phone("phone").alias("phone"),
        C.despace_sku("sku").alias("sku"),
        C.cast_quantity("quantity").alias("quantity"),
        *[(C.blank(c) == "").alias(f"_no_{c}") for c in unkept],
    )
    # Title case leaves only an empty name empty. Few lines miss a field, so only theirs are listed.
    empty = {c: F.col(f"_no_{c}") if c in unkept else F.col(c) == "" for c in REQUIRED_COLUMNS}
    missing = F.when(reduce(or_, empty.values()), F.array_compact(F.array(*[F.when(v, F.lit(c)) for c, v in empty.items()])))
    cleaned = values.withColumns({
        "missing_columns": F.coalesce(missing, F.array().cast("array<string>")),
        "sku_valid": C.valid_sku("sku"),
    }).drop(*[f"_no_{c}" for c in unkept])
    reason = (
        F.when(F.size("missing_columns") > 0, F.lit(MISSING_REQUIRED))
        .when(~F.col("sku_valid"), F.lit(INVALID_SKU))
        .when(F.col("quantity").isNull(), F.lit(INVALID_QUANTITY))
    )
    return cleaned.withColumn("reason", reason)


def prepared_lines(staged: DataFrame, catalog: Catalog, run_ts: str, distinct: bool = True) -> DataFrame:
    """Staged lines deduped, blank rows dropped, partner-tagged and cleaned.

    ``distinct=False`` skips the dedupe shuffle for consumers that are not
    affected by copies of a line (order assembly picks by line order, and
    copies are identical).
    """
    lines = distinct_lines(staged) if distinct else staged
    return clean_values(tag_partner(drop_blank_rows(lines), catalog.small("partners")), catalog, run_ts)


def accepted(lines: DataFrame) -> DataFrame:
    """Lines that pass every line check."""
    return lines.filter(F.col("reason").isNull())


def rejects_by_partner(split: DataFrame) -> DataFrame:
    """Rejected lines counted per partner and reason."""
    return (
        split.filter(F.col("reason").isNotNull())
        .groupBy("dropshipper_id", "partner_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("dropshipper_id", "partner_name", "reason", "lines")
    )
