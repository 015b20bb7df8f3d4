"""Views of the raw XML responses and of the document strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.caret import format_caret_line
from spanloom.operators.articles import (
    extract_entity_annotations,
    parse_articles,
    passage_end_offset,
    read_passages,
    extract_section_annotations,
)
from spanloom.operators.layout import ensure_min_partitions
from spanloom.operators.segments import tokenize
from spanloom.sources.data_root import DataRoot


def xml_entity_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from valid responses, as stored rows with caret lines."""
    articles = parse_articles(_read_responses(spark, data_dir))
    annotations = extract_entity_annotations(articles, ["response_id"])
    return annotations.withColumn("caret_line", format_caret_line())


def xml_section_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract document, title and abstract annotations from valid responses, with caret lines."""
    articles = parse_articles(_read_responses(spark, data_dir))
    annotations = extract_section_annotations(articles, ["response_id"])
    return annotations.withColumn("caret_line", format_caret_line())


def xml_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages of well-formed responses, including responses that fail extraction."""
    exploded_passages = read_passages(_read_responses(spark, data_dir)).select(
        "response_id", "doc_id", F.posexplode("passages").alias("passage_no", "passage")
    )
    return exploded_passages.select(
        "response_id",
        "doc_id",
        F.col("passage_no").cast("bigint"),
        "passage.passage_type",
        "passage.pub_year",
        "passage.start_offset",
        passage_end_offset(F.col("passage")).alias("end_offset"),
        "passage.text",
        F.array_size("passage.mentions").cast("bigint").alias("n_annotations"),
    )


def token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitespace-delimited tokens of every string, with their offsets."""
    return tokenize(
        ensure_min_partitions(DataRoot(spark, data_dir).strings(), "doc_id")
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(DataRoot(spark, data_dir).responses(), "response_id")
