"""Concept statistics. A concept is the (type, identifier) pair of a linked mention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.functions.properties import is_linked
from spanloom.model import CONCEPT_KEY, MENTION_KEY
from spanloom.operators.containment import join_containers
from spanloom.operators.layout import salted_join
from spanloom.operators.operands import select_spans
from spanloom.operators.selection import with_properties
from spanloom.scratch import materialize

HLL_RELATIVE_ERROR = 0.02


def concept_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept's mention, document, title and label counts and most frequent label."""
    corpus = Corpus.read(spark, data_dir)
    mentions = with_properties(corpus.linked_mentions(), "orig")
    occurrences = materialize(
        join_containers(mentions, select_spans(corpus.sections("title")), "left")
        .groupBy(*MENTION_KEY, "identifier", "orig")
        .agg((F.count("outer_start_offset") > 0).alias("in_title"))
        .select(*CONCEPT_KEY, "doc_id", "orig", "in_title")
    )
    concept_counts = (
        occurrences.groupBy(*CONCEPT_KEY, "doc_id")
        .agg(F.count("*").alias("n"), F.bool_or("in_title").alias("in_title"))
        .groupBy(*CONCEPT_KEY)
        .agg(
            F.sum("n").alias("n_mentions"),
            F.count("*").alias("n_documents"),
            F.count_if("in_title").alias("n_title_documents"),
        )
    )
    label_sort_key = F.when(
        F.col("orig").isNotNull(), F.struct(-F.col("count"), "orig")
    )
    label_stats = (
        occurrences.groupBy(*CONCEPT_KEY, "orig")
        .count()
        .groupBy(*CONCEPT_KEY)
        .agg(
            F.count("orig").alias("n_labels"),
            F.min(label_sort_key)["orig"].alias("top_label"),
        )
    )
    return concept_counts.join(label_stats, list(CONCEPT_KEY))


def concept_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept's yearly document count, share of that year, and running total."""
    corpus = Corpus.read(spark, data_dir)
    years = materialize(corpus.years())
    occurrences = corpus.linked_mentions().select("doc_id", *CONCEPT_KEY).distinct()
    yearly_counts = (
        salted_join(occurrences, years, ["doc_id"], hot=corpus.large_documents())
        .groupBy(*CONCEPT_KEY, "pub_year")
        .agg(F.count("*").alias("n_documents"))
    )
    # Years have four digits, which bounds the size of the broadcast and of each window partition.
    yearly_totals = F.broadcast(years.groupBy("pub_year").count())
    cumulative_window = Window.partitionBy(*CONCEPT_KEY).orderBy("pub_year")
    return yearly_counts.join(yearly_totals, "pub_year").select(
        *CONCEPT_KEY,
        "pub_year",
        "n_documents",
        (F.col("n_documents") / F.col("count")).alias("doc_share"),
        F.sum("n_documents").over(cumulative_window).alias("n_to_date"),
    )


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surface forms linked to multiple concepts, with each concept's share of mentions."""
    grouped_mentions = (
        Corpus.read(spark, data_dir)
        .mentions()
        .distinct()
        .groupBy("annot_type", "other")
    )
    label_concept_counts = materialize(
        with_properties(grouped_mentions.count(), "orig", "identifier")
        .filter((F.col("orig") != "") & is_linked(F.col("identifier")))
        .groupBy("orig", *CONCEPT_KEY)
        .agg(F.sum("count").alias("n_mentions"))
    )
    ambiguous_label_totals = (
        label_concept_counts.groupBy("orig")
        .agg(F.count("*").alias("n_meanings"), F.sum("n_mentions").alias("n_uses"))
        .filter(F.col("n_meanings") > 1)
    )
    share = F.col("n_mentions") / F.col("n_uses")
    return salted_join(label_concept_counts, ambiguous_label_totals, ["orig"]).select(
        *label_concept_counts.columns, share.alias("label_share")
    )


def approx_concept_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and estimate distinct documents (HyperLogLog++) per concept in one shuffle."""
    return (
        Corpus.read(spark, data_dir)
        .linked_mentions()
        .groupBy(*CONCEPT_KEY)
        .agg(
            F.count("*").alias("n_mentions"),
            F.approx_count_distinct("doc_id", HLL_RELATIVE_ERROR).alias(
                "approx_documents"
            ),
        )
    )
