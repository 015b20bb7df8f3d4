"""Parse article XML into nested columns.

An article has the structure ``/collection/document/passage*``. A passage has keyed ``infon``
values, an ``offset``, a ``text`` and any number of ``annotation`` elements. If an infon key, offset
or text is duplicated, the first is used. A value includes all character data in its element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.integers import parse_int64
from spanloom.functions.xml_text import (
    VALUE,
    count,
    is_malformed,
    made_exact,
    parse_xml,
    text_value,
)

_INFONS = f"infon ARRAY<STRUCT<`@key` STRING, `{VALUE}` STRING, value STRING>>"
_ANNOTATION = f"""STRUCT<`@id` STRING, {_INFONS}, text ARRAY<STRING>,
    location ARRAY<STRUCT<`@offset` STRING, `@length` STRING>>>"""
_PASSAGE = f"""STRUCT<{_INFONS}, offset ARRAY<STRING>, text ARRAY<STRING>,
    annotation ARRAY<{_ANNOTATION}>>"""
_COLLECTION = (
    f"collection ARRAY<STRUCT<document ARRAY<STRUCT<passage ARRAY<{_PASSAGE}>>>>>"
)

# Matches input that ``from_xml`` misparses: markup in a value, uppercase in a name, a blank infon.
_NEEDS_REWRITE_PATTERN = (
    r"(?s)<(?:infon|offset|text(?:[^<]*+<!\[CDATA\[.*?\]\]>)*+)[^<]*+<(?!/)"
    r"""|<(?![!?])(?:[^<>"'\p{Lu}]++|"[^"<]*+"|'[^'<]*+')*+\p{Lu}"""
    r"|>(?:\s|&#\w++;)++</infon"
)


def prepare_body(raw_xml: Column) -> Column:
    """Normalize a response body so ``parse_body`` reads it losslessly. Most need no rewrite."""
    return F.when(
        raw_xml.rlike(_NEEDS_REWRITE_PATTERN), made_exact(raw_xml, "infon")
    ).otherwise(raw_xml)


def parse_body(prepared_xml: Column) -> Column:
    """Parse a prepared body into the tree used by the other functions in this module."""
    return parse_xml(prepared_xml, _COLLECTION)


def body_problem(tree: Column) -> Column:
    """Return the failure reason if a parsed body yields no document, otherwise null."""
    return (
        F.when(tree.isNull(), "no_body")
        .when(is_malformed(tree, tree["collection"]), "malformed")
        .when(count(_documents(tree)) == 0, "no_document")
    )


def passages(tree: Column) -> Column:
    """Return the passages of a parsed body in document order, each with its ``mentions``."""
    per_document = F.array_compact(_documents(tree)["passage"])
    return F.transform(F.flatten(per_document), _parse_passage)


def _parse_passage(element: Column) -> Column:
    return F.struct(
        _get_infon(element, "type").alias("passage_type"),
        _get_infon(element, "year").alias("pub_year"),
        _parse_integer(text_value(F.get(element["offset"], 0))).alias("start_offset"),
        _get_text(element).alias("text"),
        F.transform(F.coalesce(element["annotation"], F.array()), _parse_mention).alias(
            "mentions"
        ),
    )


def _parse_mention(element: Column) -> Column:
    location = F.get(element["location"], 0)
    return F.struct(
        _parse_integer(element["@id"]).alias("annot_id"),
        F.coalesce(_get_infon(element, "type"), F.lit("")).alias("type"),
        F.coalesce(_get_infon(element, "identifier"), F.lit("")).alias("identifier"),
        _get_text(element).alias("orig"),
        count(element["location"]).alias("n_locations"),
        _parse_integer(location["@offset"]).alias("start_offset"),
        _parse_integer(location["@length"]).alias("length"),
    )


def _documents(tree: Column) -> Column:
    return F.get(tree["collection"], 0)["document"]


def _get_infon(element: Column, key: str) -> Column:
    def get_value(infon: Column) -> Column:
        return F.coalesce(text_value(infon["value"]), infon[VALUE], F.lit(""))

    matches = F.filter(element["infon"], lambda infon: infon["@key"] == key)
    return F.get(F.transform(matches, get_value), 0)


def _get_text(element: Column) -> Column:
    return F.coalesce(text_value(F.get(element["text"], 0)), F.lit(""))


def _parse_integer(text: Column) -> Column:
    """Parse an integer, trimming the surrounding whitespace that XML pretty-printers may add."""
    return parse_int64(F.btrim(text, F.lit(" \t\r\n")))
