"""Export stored annotations and document text as article XML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.xml_text import escaped
from spanloom.model import TYPED_SPAN_COLUMNS
from spanloom.operators.containment import join_containers
from spanloom.operators.selection import of_type, with_properties
from spanloom.operators.text import with_text
from spanloom.scratch import materialize

_PASSAGE_ORDER = ("start_offset", "end_offset", "annot_type")
_ANNOTATION_TEMPLATE = '<annotation id="%d">%s<location offset="%d" length="%d"/><text>%s</text></annotation>'
_PASSAGE_TEMPLATE = "<passage>%s<offset>%d</offset><text>%s</text>%s</passage>"
_ARTICLE_TEMPLATE = "<collection><document><id>%s</id>%s</document></collection>"


def articles_as_xml(
    sections: DataFrame, mentions: DataFrame, strings: DataFrame
) -> DataFrame:
    """Build each document's ``raw_xml``, with ``n_passages``, ``n_mentions`` and ``n_left_out``.

    Passages are the distinct titles and abstracts that end within the text. Each distinct mention
    is assigned to the first passage that contains it, or omitted if there is none. Row size
    therefore grows only with the document's text.
    """
    spans = (
        of_type(sections, "title", "abstract").select(*TYPED_SPAN_COLUMNS).distinct()
    )
    passages = materialize(
        with_text(spans, strings)
        .filter(F.col("end_offset") <= F.col("n_chars"))
        .withColumn("passage", F.struct(*_PASSAGE_ORDER))
    )
    mentions_with_passage = materialize(
        join_containers(
            mentions, passages.select(*TYPED_SPAN_COLUMNS, "passage"), "left"
        )
        .groupBy(*mentions.columns)
        .agg(F.min("outer_passage").alias("passage"))
    )
    unmatched_counts = (
        mentions_with_passage.filter(F.col("passage").isNull())
        .groupBy("doc_id")
        .count()
    )
    annotations = (
        with_properties(
            mentions_with_passage.filter(F.col("passage").isNotNull()),
            "identifier",
            "orig",
        )
        .groupBy("doc_id", "passage")
        .agg(
            _concat_sorted("annot_id", _format_annotation()).alias("inner"),
            F.count("*").alias("n_inner"),
        )
    )
    years = (
        with_properties(of_type(sections, "document"), "year")
        .groupBy("doc_id")
        .agg(F.min(F.nullif("year", F.lit(""))).alias("year"))
    )
    article = F.format_string(
        _ARTICLE_TEMPLATE,
        escaped(F.col("doc_id")),
        _concat_sorted("passage", _format_passage()),
    )
    return (
        passages.join(annotations, ["doc_id", "passage"], "left")
        .join(years, "doc_id", "left")
        .groupBy("doc_id")
        .agg(article, F.count("*"), F.sum("n_inner"))
        .join(unmatched_counts, "doc_id", "left")
        .toDF("doc_id", "raw_xml", "n_passages", "n_mentions", "n_left_out")
        .fillna(0)
    )


def _format_annotation() -> Column:
    start = F.col("start_offset")
    infons = _format_infons(type="annot_type", identifier="identifier")
    length = F.col("end_offset") - start
    text = escaped(F.coalesce("orig", F.lit("")))
    return F.format_string(
        _ANNOTATION_TEMPLATE, "annot_id", infons, start, length, text
    )


def _format_passage() -> Column:
    infons = _format_infons(
        type="annot_type", year=F.when(F.col("annot_type") == "title", F.col("year"))
    )
    annotations_xml = F.coalesce("inner", F.lit(""))
    return F.format_string(
        _PASSAGE_TEMPLATE,
        infons,
        "start_offset",
        escaped(F.col("text")),
        annotations_xml,
    )


def _format_infons(**values: Column | str) -> Column:
    """Format each non-null value as an ``infon`` element."""
    elements = (
        F.concat(F.lit(f'<infon key="{key}">'), escaped(value), F.lit("</infon>"))
        for key, value in values.items()
    )
    return F.concat_ws("", *elements)


def _concat_sorted(sort_key: str, element: Column) -> Column:
    sorted_elements = F.sort_array(
        F.collect_list(F.struct(sort_key, element.alias("element")))
    )
    return F.array_join(sorted_elements["element"], "")
