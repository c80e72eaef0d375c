"""Flatten the catalog's JSON columns so that sizes, offers and specifications can be queried."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import settings_applied
from tallyworks.sources.tables import Warehouse

SPECIFICATIONS = "product_specifications"
JSON_COLUMNS = (
    "delivery_options",
    "product_details",
    "breadcrumbs",
    SPECIFICATIONS,
    "amount_of_stars",
    "what_customers_said",
    "sizes",
    "videos",
    "variations",
    "best_offer",
    "more_offers",
)

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def save_attributes(catalog: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Flatten the JSON columns and overwrite `catalog/attributes` and `catalog/malformed_cells`.

    A cell is malformed if it is not a JSON array or object. Array elements have a 1-based
    `position`, and a top-level object has position 1. Objects yield an `attribute` and `value` per
    member, except specifications, which yield only their name and value. Any other element yields
    a value with a null attribute. Strings are unquoted, nested values remain JSON, and duplicate
    rows are dropped.
    """
    with settings_applied(catalog.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return warehouse.replace_all("catalog", _flatten_json_columns(catalog))


def _flatten_json_columns(catalog: DataFrame) -> dict[str, DataFrame]:
    cells = (
        catalog.unpivot("product_id", list(JSON_COLUMNS), "source_column", "cell")
        .filter(F.col("cell") != "")
        .withColumn("elements", F.explode(_parse_json_elements(F.col("cell"))))
    )
    attributes = (
        cells.select("*", F.posexplode("elements").alias("index", "element"))
        .withColumn("members", F.col("element").try_cast("map<string, string>"))
        .select(
            "product_id",
            "source_column",
            (F.col("index") + 1).alias("position"),
            _explode_attributes(),
        )
    )
    malformed = cells.filter(F.col("elements").isNull()).drop("elements")
    return {
        "attributes": attributes.distinct(),
        "malformed_cells": malformed.distinct(),
    }


def _parse_json_elements(json_col: Column) -> Column:
    """Return a single-entry array containing the parsed elements, or a null entry if malformed.

    Spark's parser ignores trailing content after a complete value. To detect it, the input is
    wrapped in a JSON array and must be followed immediately by a sentinel.
    """
    sentinel = uuid4().hex
    parsed = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{sentinel}"]')))

    def extract_elements(pair: Column) -> Column:
        value = F.get(pair, 0)
        elements = F.when(json_col.rlike(r"\A\s*\{"), F.array(value)).when(
            json_col.rlike(r"\A\s*\["), value.try_cast("array<variant>")
        )
        return F.when(F.get(pair, 1).try_cast("string") == sentinel, elements)

    return F.transform(F.array(parsed.cast("array<variant>")), extract_elements)


def _explode_attributes() -> Column:
    """Explode the `element` and `members` columns into (`attribute`, `value`) rows."""
    members = F.col("members")

    def wrap_entry(attribute: Column, value: Column) -> Column:
        return F.array(
            F.struct(attribute.cast("string").alias("key"), value.alias("value"))
        )

    specification = wrap_entry(
        members["specification_name"], members["specification_value"]
    )
    entries = (
        F.when(
            members.isNull(), wrap_entry(F.lit(None), F.col("element").cast("string"))
        )
        .when(
            (F.col("source_column") == SPECIFICATIONS) & (F.size(members) > 0),
            specification,
        )
        .otherwise(F.map_entries(members))
    )
    return F.inline(entries).alias("attribute", "value")
