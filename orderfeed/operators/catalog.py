"""Configuration lookups: partner catalog, header aliases, geography, routing data.

All inputs are small configuration tables. Results are plain DataFrames; the
callers broadcast them behind a size check when joining to line or file data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.operators.lookup import snapshot
from orderfeed.sources.tables import Tables


def partner_catalog(
    dropshippers: DataFrame,
    dropshipper_file_formats: DataFrame,
    file_formats: DataFrame,
    file_format_details: DataFrame,
) -> DataFrame:
    """Partners set up for order import, one per landing folder.

    A candidate has a PO-header detail id and is linked to an ``order`` format
    (any case) with at least one header. A partner with several such formats
    uses the highest format id. ``headers`` is that format's header names in
    ``header_order`` (ties by detail id). When several candidates share a
    folder, the one whose name sorts last (then the higher id) keeps it.
    """
    templates = file_format_details.groupBy("format_id").agg(
        F.sort_array(F.collect_list(F.struct("header_order", "id", "header_name"))).alias("_h")
    ).select("format_id", F.transform("_h", lambda h: h["header_name"]).alias("headers"))
    formats = file_formats.filter(F.lower("type") == "order").select(
        F.col("id").alias("format_id"), F.col("name").alias("format_name")
    )
    partners = dropshippers.filter(F.col("po_header_format_detail_id").isNotNull())
    candidates = (
        partners.join(dropshipper_file_formats, partners.id == dropshipper_file_formats.dropshipper_id)
        .join(formats, "format_id")
        .join(templates, "format_id")
    )
    cols = ["id", "name", "code", "use_our_shipping_account", "ftp_folder_name", "po_header_format_detail_id",
            "format_id", "format_name", "headers"]
    per_partner = candidates.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col("format_id")).alias("p")
    ).select("p.*")
    per_folder = per_partner.groupBy("ftp_folder_name").agg(
        F.max_by(F.struct(*cols), F.struct("name", "id")).alias("p")
    ).select("p.*")
    po_header = file_format_details.select(
        F.col("id").alias("po_header_format_detail_id"), F.col("header_name").alias("po_header_name")
    )
    return per_folder.join(po_header, "po_header_format_detail_id", "left").select(
        "ftp_folder_name", "id", "name", "code", "use_our_shipping_account", "format_id", "format_name",
        "po_header_name", "headers",
    )


def header_aliases(file_format_details: DataFrame, header_mappings: DataFrame) -> DataFrame:
    """For each canonical column, the header names partners use for it, by detail id.

    Keeps ``mapping_id`` so that a header matching two canonical names can go
    to the lower id.
    """
    details = file_format_details.filter(F.col("header_mapping_id").isNotNull())
    mappings = header_mappings.select(F.col("id").alias("header_mapping_id"), "normalized_name")
    return (
        details.join(mappings, "header_mapping_id")
        .groupBy("header_mapping_id", "normalized_name")
        .agg(F.sort_array(F.collect_list(F.struct("id", "header_name"))).alias("_v"))
        .select(
            F.col("header_mapping_id").alias("mapping_id"),
            "normalized_name",
            F.transform("_v", lambda v: v["header_name"]).alias("variants"),
        )
    )


def geo_lookup(countries: DataFrame, states: DataFrame) -> DataFrame:
    """Countries joined to their states, flat; countries without states drop out."""
    c = countries.select(
        F.col("id").alias("country_id"), F.col("name").alias("country_name"), "two_letter_code", "three_letter_code"
    )
    s = states.select(
        F.col("id").alias("state_id"), "country_id", F.col("code").alias("state_code"), F.col("name").alias("state_name")
    )
    return s.join(c, "country_id").select(
        "country_id", "country_name", "two_letter_code", "three_letter_code", "state_id", "state_code", "state_name"
    )


def excluded_states(states: DataFrame, excluded_shipping_states: DataFrame) -> DataFrame:
    """Distinct codes of states our carrier does not serve (codes are not tied to a country)."""
    return (
        states.join(excluded_shipping_states, states.id == excluded_shipping_states.state_id, "left_semi")
        .select("code")
        .distinct()
    )


def international_accounts(dropshippers: DataFrame) -> DataFrame:
    """Base account id -> international account id.

    International accounts have 'international' in their name (any case). The
    base is the lowest id sharing the account's code; several international
    accounts of one base give the highest id.
    """
    intl = dropshippers.filter(F.lower("name").contains("international")).select(
        F.col("id").alias("international_id"), "code"
    )
    base = dropshippers.filter(F.col("code").isNotNull()).groupBy("code").agg(F.min("id").alias("base_id"))
    return intl.join(base, "code").groupBy("base_id").agg(F.max("international_id").alias("international_id"))


class Catalog:
    """The configuration lookups of one run, read once from ``tables``."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def partners(self) -> DataFrame:
        t = self.tables
        return self._get(
            "partners",
            lambda: partner_catalog(
                t.load("dropshippers"), t.load("dropshipper_file_formats"), t.load("file_formats"),
                t.load("file_format_details"),
            ),
        )

    def partners_with_columns(self) -> DataFrame:
        """Partner catalog plus each template's headers renamed to canonical names."""
        from orderfeed.operators.harmonize import template_columns

        return self._get("partners_with_columns", lambda: template_columns(self.partners(), self.small("aliases")))

    def aliases(self) -> DataFrame:
        t = self.tables
        return self._get("aliases", lambda: header_aliases(t.load("file_format_details"), t.load("header_mappings")))

    def geo(self) -> DataFrame:
        t = self.tables
        return self._get("geo", lambda: geo_lookup(t.load("countries"), t.load("states")))

    def excluded(self) -> DataFrame:
        t = self.tables
        return self._get("excluded", lambda: excluded_states(t.load("states"), t.load("excluded_shipping_states")))

    def international(self) -> DataFrame:
        return self._get("international", lambda: international_accounts(self.tables.load("dropshippers")))

    def small(self, key: str) -> DataFrame:
        """Lookup ``key`` marked for broadcast after its size check (done once per run)."""
        name = f"small:{key}"
        if name not in self._cache:
            self._cache[name] = snapshot(getattr(self, key)())
        return self._cache[name]

    def country_keys(self) -> DataFrame:
        """Letters-only upper-cased country name and codes -> lowest country id with states."""

        def build():
            geo = self.geo().select("country_id", "country_name", "two_letter_code", "three_letter_code").distinct()
            keys = geo.select(
                "country_id",
                "two_letter_code",
                F.explode(
                    F.array(
                        *[F.upper(F.regexp_replace(c, "[^A-Za-z]", "")) for c in
                          ("country_name", "two_letter_code", "three_letter_code")]
                    )
                ).alias("country_key"),
            ).filter(F.col("country_key") != "")
            return keys.groupBy("country_key").agg(
                F.min_by(F.struct("country_id", "two_letter_code"), F.col("country_id")).alias("m")
            ).select("country_key", F.col("m.country_id").alias("geo_country_id"),
                     F.col("m.two_letter_code").alias("geo_country"))

        return self._get("country_keys", build)

    def state_names(self) -> DataFrame:
        """(country id, letters-only upper-cased state name) -> code of the lowest state id."""

        def build():
            geo = self.geo()
            return (
                geo.select(
                    F.col("country_id").alias("geo_country_id"),
                    F.upper(F.regexp_replace("state_name", "[^A-Za-z]", "")).alias("state_key"),
                    "state_id",
                    "state_code",
                )
                .groupBy("geo_country_id", "state_key")
                .agg(F.min_by("state_code", "state_id").alias("geo_state_by_name"))
            )

        return self._get("state_names", build)

    def state_codes(self) -> DataFrame:
        """(country id, exact state code) pairs that exist in the geography lookup."""
        return self._get(
            "state_codes",
            lambda: self.geo().select(
                F.col("country_id").alias("geo_country_id"), F.col("state_code").alias("known_state")
            ).distinct(),
        )

    def country_ids(self) -> DataFrame:
        """Two-letter code -> lowest country id."""
        return self._get(
            "country_ids",
            lambda: self.countries().groupBy(F.col("two_letter_code").alias("country"))
            .agg(F.min("id").alias("country_id")),
        )

    def state_ids(self) -> DataFrame:
        """(country id, state code) -> lowest state id."""
        return self._get(
            "state_ids",
            lambda: self.states().groupBy("country_id", F.col("code").alias("state"))
            .agg(F.min("id").alias("state_id")),
        )

    def countries(self) -> DataFrame:
        return self._get("countries", lambda: self.tables.load("countries"))

    def states(self) -> DataFrame:
        return self._get("states", lambda: self.tables.load("states"))
