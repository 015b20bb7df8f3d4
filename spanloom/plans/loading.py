"""Queries that load and filter annotations and their properties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanloom.corpus import Corpus
from spanloom.functions.properties import decoded_property, has_property, raw_property
from spanloom.model import ANNOTATION_KEY, TARGET_GENES
from spanloom.operators.selection import of_type, explode_properties, with_properties


def load_all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per annotation and property, with the value decoded."""
    return explode_properties(Corpus.read(spark, data_dir).annotations)


def load_chosen_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every annotation with decoded ``orig`` and raw ``identifier`` and ``year`` values."""
    presence_flags = [
        has_property(name).cast("bigint") for name in ("orig", "identifier", "year")
    ]
    return Corpus.read(spark, data_dir).annotations.select(
        *ANNOTATION_KEY,
        decoded_property("orig").alias("orig"),
        raw_property("identifier").alias("identifier"),
        raw_property("year").alias("pub_year"),
        sum(presence_flags).alias("n_properties"),
    )


def filter_by_type(
    spark: SparkSession, data_dir: str, *, annot_type: str = "gene"
) -> DataFrame:
    """Return the annotations of the given type across all annotation sets."""
    return of_type(Corpus.read(spark, data_dir).annotations, annot_type)


def filter_by_property(
    spark: SparkSession, data_dir: str, *, identifier: str = TARGET_GENES[0]
) -> DataFrame:
    """Return the mentions of the given identifier."""
    return Corpus.read(spark, data_dir).mentions_of([identifier])


def filter_by_property_values(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Return the mentions of any identifier in ``targets``, with the matching identifier."""
    return with_properties(
        Corpus.read(spark, data_dir).mentions_of(targets), "identifier"
    )
