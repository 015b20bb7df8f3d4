"""High-level query API for an annotation store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.properties import is_linked
from spanloom.model import MENTION_SET, SECTION_SET, SENTENCE_SET, SPAN_COLUMNS
from spanloom.operators.containment import join_containers
from spanloom.operators.layout import find_hot_keys
from spanloom.operators.selection import (
    of_type,
    with_properties,
    filter_by_property_value,
)
from spanloom.sources.data_root import DataRoot


@dataclass(frozen=True)
class Corpus:
    """Views of stored annotations. Each is a filter that Spark pushes down to the scan."""

    annotations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Corpus":
        """Load the corpus from a data root."""
        return cls(DataRoot(spark, data_dir).annotations())

    def persisted(self) -> "Corpus":
        """Return the corpus persisted to executor disk, for repeated queries on a remote store."""
        return Corpus(self.annotations.persist(StorageLevel.DISK_ONLY))

    def sections(self, *annot_types: str) -> DataFrame:
        """Return document, title and abstract annotations, optionally filtered by type."""
        return self._of_set(SECTION_SET, annot_types)

    def sentences(self) -> DataFrame:
        """Return sentence annotations."""
        return self._of_set(SENTENCE_SET, ["sentence"])

    def mentions(self, *annot_types: str) -> DataFrame:
        """Return entity mentions, optionally filtered by type."""
        return self._of_set(MENTION_SET, annot_types)

    def mentions_of(self, identifiers: Sequence[str]) -> DataFrame:
        """Return mentions of any type whose identifier is in ``identifiers``."""
        return filter_by_property_value(self.mentions(), "identifier", *identifiers)

    def linked_mentions(self, *annot_types: str) -> DataFrame:
        """Return mentions linked to a concept, with its ``identifier`` as a column."""
        decoded = with_properties(self.mentions(*annot_types), "identifier")
        return decoded.filter(is_linked(F.col("identifier")))

    def years(self) -> DataFrame:
        """Return the earliest four-digit year as ``pub_year`` for each document that has one."""
        documents = with_properties(self.sections("document"), "year")
        return (
            documents.filter(F.col("year").rlike(r"\A[0-9]{4}\z"))
            .groupBy("doc_id")
            .agg(min_year(F.col("year")).alias("pub_year"))
        )

    def large_documents(self) -> DataFrame:
        """Return the hot keys for a salted join on ``doc_id``, scanning only that column."""
        return find_hot_keys(self.annotations, ["doc_id"])

    def placed(self, df: DataFrame, years: DataFrame | None = None) -> DataFrame:
        """Deduplicate ``df`` and add the enclosing ``section_type`` and lowest ``sentence_id``.

        If the document ``years`` are provided, the same join adds ``pub_year``.
        """
        containers = self.sections("title", "abstract").unionByName(self.sentences())
        outer_type = F.col("outer_annot_type")
        section_type = F.when(F.bool_or(outer_type == "title"), "title").when(
            F.bool_or(outer_type == "abstract"), "abstract"
        )
        sentence_id = F.min(F.when(outer_type == "sentence", F.col("outer_annot_id")))
        agg_exprs = [
            section_type.alias("section_type"),
            sentence_id.alias("sentence_id"),
        ]
        if years is not None:
            agg_exprs.append(min_year(F.col("outer_pub_year")).alias("pub_year"))
        spans = containers.select(*SPAN_COLUMNS, "annot_type", "annot_id")
        joined = join_containers(df, spans, "left", documents=years)
        return joined.groupBy(*df.columns).agg(*agg_exprs)

    def _of_set(self, annot_set: str, annot_types: Sequence[str]) -> DataFrame:
        df = self.annotations.filter(F.col("annot_set") == annot_set)
        return of_type(df, *annot_types) if annot_types else df


def annotated_strings(strings: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the non-null strings of documents with at least one row in ``annotations``."""
    annotated_ids = annotations.select("doc_id").distinct()
    return strings.filter(F.col("text").isNotNull()).join(
        annotated_ids, "doc_id", "left_semi"
    )


def min_year(year: Column) -> Column:
    """Return the earliest four-digit year. Casts to int, as ``min`` on strings requires a sort."""
    return F.lpad(F.min(year.cast("int")).cast("string"), 4, "0")
