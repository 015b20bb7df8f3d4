"""Match dictionary terms in document text.

A hit is an exact occurrence of a term with no adjacent ASCII letter or digit. Hits contained in
a longer hit are dropped; partially overlapping hits are kept.
"""

import string
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions.properties import (
    format_properties,
    mention_properties,
    percent_encode,
)
from spanloom.model import (
    CONCEPT_KEY,
    MENTION_SET,
    SPAN_COLUMNS,
    STORED_COLUMNS,
    TYPED_SPAN_COLUMNS,
)
from spanloom.operators.layout import salted_join
from spanloom.operators.segments import (
    NOT_WORD_CHARACTER,
    WORD_CHARACTER,
    explode_segments,
)
from spanloom.operators.text import with_context
from spanloom.scratch import materialize

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# The Aho-Corasick automaton uses about 50 bytes per term character in every Python worker.
MAX_BROADCAST_CHARACTERS = 5_000_000
HIT_SCHEMA = "doc_id STRING, start_offset BIGINT, end_offset BIGINT, term STRING"
_WORD_CHARACTERS = frozenset(string.ascii_letters + string.digits)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_term_matches(
    strings: DataFrame,
    terms: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Return the span and ``term`` of every hit for the ``term`` column of ``terms``.

    A dictionary within the size limit is broadcast, and the text is scanned without a shuffle.
    A larger one is joined to the tokenized text, with the same result.
    """
    strings = strings.select("doc_id", "text").filter(F.col("text").isNotNull())
    terms = terms.select("term").filter(F.col("term") != "").distinct()
    total_characters = terms.agg(F.sum(F.length("term"))).first()[0] or 0
    if ahocorasick is None or not 0 < total_characters <= max_broadcast_characters:
        return _find_by_join(strings, terms)
    broadcast_terms = strings.sparkSession.sparkContext.broadcast(
        terms.toArrow()["term"].to_pylist()
    )
    return strings.mapInArrow(
        lambda batches: _scan(batches, broadcast_terms.value), HIT_SCHEMA
    )


def dictionary_mentions(strings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per hit and distinct concept of its term, with the term as ``orig``."""
    term_concepts = lexicon.select("term", *CONCEPT_KEY).distinct()
    hits = salted_join(find_term_matches(strings, lexicon), term_concepts, ["term"])
    return hits.select(*TYPED_SPAN_COLUMNS, F.col("term").alias("orig"), "identifier")


def as_mention_annotations(mentions: DataFrame) -> DataFrame:
    """Convert hits to stored annotations, numbered in text order. Assumes one text per document."""
    text_order_window = Window.partitionBy("doc_id").orderBy(
        *SPAN_COLUMNS[1:], *CONCEPT_KEY
    )
    orig = F.col("orig")
    identifier = F.col("identifier")
    properties = F.when(
        identifier.isNull(), format_properties(orig=percent_encode(orig))
    )
    return mentions.withColumns(
        {
            "annot_set": F.lit(MENTION_SET),
            "annot_id": (F.row_number().over(text_order_window) - 1).cast("bigint"),
            "other": properties.otherwise(mention_properties(orig, identifier)),
        }
    ).select(*STORED_COLUMNS)


def keep_longest_hits(hits: DataFrame, *tie_breakers: str) -> DataFrame:
    """Drop nested hits and deduplicate identical spans. Assumes one text per document."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start_offset", F.desc("end_offset"), *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn(
            "covered_to",
            F.coalesce(F.max("end_offset").over(preceding_window), F.lit(0)),
        )
        .filter(F.col("end_offset") > F.col("covered_to"))
        .drop("covered_to")
    )


def _scan(
    batches: Iterator[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    for batch in batches:
        hits = [
            (doc_id, *hit)
            for doc_id, text in zip(*batch.to_pydict().values())
            for hit in _scan_text(automaton, text)
        ]
        if hits:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*hits)], [*SPAN_COLUMNS, "term"]
            )


def _scan_text(
    automaton: "ahocorasick.Automaton", text: str
) -> list[tuple[int, int, str]]:
    """Find the longest hits. They are ordered by end, so nested hits are always on top of the stack."""
    hits = []
    for last_index, term in automaton.iter(text):
        start = last_index + 1 - len(term)
        end = last_index + 1
        if (
            text[end : end + 1] in _WORD_CHARACTERS
            or text[start - 1 : start] in _WORD_CHARACTERS
        ):
            continue
        while hits and hits[-1][0] >= start:
            hits.pop()
        if not hits or hits[-1][1] < end:
            hits.append((start, end, term))
    return hits


def _find_by_join(strings: DataFrame, terms: DataFrame) -> DataFrame:
    """Find hits by joining on each term's first token, checking one candidate per term length."""
    token_pattern = f"{WORD_CHARACTER}++|{NOT_WORD_CHARACTER}"
    first_token_index = terms.select(
        F.regexp_extract("term", token_pattern, 0).alias("piece"),
        F.length("term").alias("length"),
    ).distinct()
    start = F.col("piece_end") - F.length("piece")
    tokens = explode_segments(
        strings, F.regexp_extract_all("text", F.lit(token_pattern), 0)
    )
    candidates = (
        salted_join(tokens.drop("piece_no"), first_token_index, ["piece"])
        .select("doc_id", start, start + F.col("length"))
        .toDF(*SPAN_COLUMNS)
    )
    hits = (
        with_context(materialize(candidates), strings, 1)
        .filter(F.col("end_offset") <= F.col("n_chars"))
        .filter(~F.concat("left_text", "right_text").rlike(WORD_CHARACTER))
        .select(*SPAN_COLUMNS, F.col("match_text").alias("term"))
    )
    return keep_longest_hits(
        salted_join(materialize(hits), terms, ["term"], "left_semi")
    )
