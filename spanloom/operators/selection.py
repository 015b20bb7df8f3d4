"""Filter annotations by type or property, and extract their properties.

Annotations come in two forms. The stored form has the encoded ``other`` column, and the loaded
form replaces it with a ``properties`` map. Every operator accepts either. The stored form is
faster because only the properties a query references are decoded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.properties import (
    substring_after_property,
    decoded_property,
    property_prefilter,
    percent_decode,
    entry_name,
    entry_value,
    property_map,
    property_entries,
    raw_property,
)
from spanloom.operators.layout import with_columns_evaluated_once


def of_type(rows: DataFrame, *annot_types: str) -> DataFrame:
    """Return the rows whose type exactly matches one of ``annot_types``."""
    return rows.filter(F.col("annot_type").isin(list(annot_types)))


def filter_by_property_value(rows: DataFrame, name: str, *values: str) -> DataFrame:
    """Return the rows whose decoded property ``name`` exactly matches one of ``values``."""
    if is_loaded(rows):
        return rows.filter(F.col("properties")[name].isin(list(values)))
    return rows.filter(
        F.when(
            property_prefilter(name, values), decoded_property(name).isin(list(values))
        )
    )


def with_properties(rows: DataFrame, *names: str) -> DataFrame:
    """Add each decoded property as a column of the same name.

    Each step references the previous step's result several times, so each gets its own
    projection. This is more than twice as fast as a single nested expression.
    """
    if is_loaded(rows):
        return rows.withColumns({name: F.col("properties")[name] for name in names})
    temp_cols = {name: f"undecoded_{index}" for index, name in enumerate(names)}
    encoded_df = rows.withColumns(
        {
            temp_col: substring_after_property(name)
            for name, temp_col in temp_cols.items()
        }
    ).withColumns(
        {
            temp_col: raw_property(name, F.col(temp_col))
            for name, temp_col in temp_cols.items()
        }
    )
    decoded_cols = {
        name: percent_decode(F.col(temp_col)) for name, temp_col in temp_cols.items()
    }
    return with_columns_evaluated_once(encoded_df, **decoded_cols).drop(
        *temp_cols.values()
    )


def is_loaded(rows: DataFrame) -> bool:
    """Return whether the annotations are in the loaded form."""
    return "properties" in rows.columns


def load_properties(
    rows: DataFrame,
    keep: Sequence[str] | None = None,
    decode: Sequence[str] | None = None,
) -> DataFrame:
    """Convert stored rows to the loaded form. By default all properties are kept and decoded."""
    return rows.withColumn("properties", property_map(keep, decode)).drop("other")


def explode_properties(rows: DataFrame) -> DataFrame:
    """Explode stored rows to one row per decoded property; rows with none are kept with nulls."""
    entry = F.col("piece")
    return (
        rows.withColumn("piece", F.explode_outer(property_entries()))
        .withColumns({"prop_name": entry_name(entry), "prop_value": entry_value(entry)})
        .withColumn("prop_value", percent_decode(F.col("prop_value")))
        .drop("other", "piece")
    )
