"""Schema discovery and column extraction for schemaless graph properties.

Reading one property from JSON text requires reading and parsing the whole document. A property in
its own ``VARIANT`` column can be read independently. Its values keep their types, and Spark *shreds*
it into a typed Parquet column where the types are consistent. A single variant for the whole object
is not enough: Spark 4.1 shreds that too, but reads all of its columns to access any one of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName

PROPERTIES = "properties"

# Properties with this prefix are internal job metadata and are not part of the data model.
PRIVATE_PREFIX = "_"

# Maps the prefix of a Spark variant type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}
_NUMBER = "number"


def get_property(variant: ColumnOrName, name: str) -> Column:
    """Extract a property from a ``variant`` object as a variant, or null if it is missing."""
    if re.fullmatch(r"\w+", name):
        return F.try_variant_get(variant, f"$.{name}", "variant")
    # Not every name can be expressed as a JSON path, so fall back to a map lookup.
    return F.try_element_at(
        F.try_variant_get(variant, "$", "map<string, variant>"), F.lit(name)
    )


def column_name(name: str) -> str:
    """Return the column name for a property. Names that differ only in case do not collide."""
    return (
        f"p_{name}" if re.fullmatch(r"[a-z0-9_]+", name) else f"x_{name.encode().hex()}"
    )


def with_property_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a variant column for each named property, parsing the ``properties`` JSON only once."""
    columns = {column_name(name): get_property("_parsed", name) for name in names}
    return (
        df.withColumn("_parsed", F.parse_json(PROPERTIES))
        .withColumns(columns)
        .drop("_parsed")
    )


def property_catalog(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Discover each ``property`` and ``value_type`` in the JSON ``properties`` of each group.

    ``n_rows`` counts the rows that have the property with that type. JSON null is a separate type,
    and missing properties are not counted. ``min_value`` and ``max_value`` give the range of numeric
    values and are null for other types. Only partial aggregates are shuffled. Malformed JSON fails
    the job.
    """
    entries = df.sparkSession.tvf.variant_explode(F.col("_parsed").outer())
    entries = entries.select(
        F.col("key").alias("property"), F.col("value").alias("_value")
    )
    spark_type = F.substring_index(F.schema_of_variant("_value"), "<", 1)
    json_type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    numeric_value = F.when(
        F.col("value_type") == _NUMBER, F.col("_value").cast("double")
    )
    return (
        df.select(*group_cols, F.parse_json(PROPERTIES).alias("_parsed"))
        .lateralJoin(entries)
        .where(F.col("property").isNotNull())
        .withColumn(
            "value_type",
            F.coalesce(F.try_element_at(json_type_map, spark_type), F.lit(_NUMBER)),
        )
        .groupBy(*group_cols, "property", "value_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
