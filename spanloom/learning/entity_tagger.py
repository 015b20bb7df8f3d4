"""A dictionary-based named entity recogniser trained on stored mentions.

Training builds two dictionaries: exact surface forms and their *outlines*, word shapes that retain
only punctuation and suffixes. Outlines generalize to unseen names: "BUXG14" has the outline
"AAAA00", and "vamovemide" has "aaaaaamide". They preserve length, so the same matcher can run on
the outline of a document and return correct offsets. An entry is kept if at least
``MIN_PRECISION`` of its matches in the training text are stored mentions of a single type.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus, annotated_strings
from spanloom.learning.holdout import FIRST_TEST_YEAR, Holdout, score
from spanloom.model import ENTITY_TYPES, SPAN_COLUMNS, TYPED_SPAN_COLUMNS
from spanloom.operators.dictionary import find_term_matches, keep_longest_hits
from spanloom.operators.layout import salted_join, spread
from spanloom.operators.operands import union_by_name
from spanloom.operators.selection import with_properties
from spanloom.operators.text import with_text
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

log = logging.getLogger(__name__)

MIN_PRECISION = 0.5

TextTransform = Callable[[Column], Column]


def outline(text: Column) -> Column:
    """Mask letters and digits by character class, keeping lowercase suffixes up to four letters."""
    masking_rules = (
        (r"\p{Ll}(?=\p{Ll}{4}|\p{Ll}{0,3}-?[0-9])", "a"),
        (r"\p{Lu}", "A"),
        ("[0-9]", "0"),
    )
    for pattern, replacement in masking_rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


# Transforms applied before matching, most reliable first.
TEXT_TRANSFORMS: tuple[TextTransform, ...] = (lambda text: text, outline)


def learn_entity_tagger(
    spark: SparkSession, data_dir: str, *, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a tagger, predict mentions for the test documents and log metrics against the store."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    holdout = Holdout.by_year(corpus, first_test_year)
    strings = materialize(
        spread(annotated_strings(root.strings(), corpus.annotations), "doc_id")
    )
    stored_mentions = holdout.of_documents(corpus.mentions(*ENTITY_TYPES), strings)
    mentions = materialize(
        with_properties(stored_mentions, "orig")
        .select(*TYPED_SPAN_COLUMNS, "orig")
        .distinct()
    )
    dictionaries = train_tagger(holdout.training(strings), holdout.training(mentions))
    predictions = materialize(tag(holdout.test(strings), dictionaries))
    log.info(
        "entity tagger: %s",
        score(predictions, holdout.test(mentions), TYPED_SPAN_COLUMNS),
    )
    return predictions


def train_tagger(strings: DataFrame, mentions: DataFrame) -> list[DataFrame]:
    """Build a ``term``/``annot_type`` table per transform from distinct mentions with ``orig``."""
    surface_forms = materialize(mentions.select("orig").distinct())
    dictionaries = []
    for transform in TEXT_TRANSFORMS:
        terms = surface_forms.select(transform(F.col("orig")).alias("term"))
        type_count = F.when(
            F.col("annot_type").isNotNull(), F.struct("count", "annot_type")
        )
        entries = (
            _find_transformed_terms(strings, transform, terms)
            .join(mentions, list(SPAN_COLUMNS), "left")
            .groupBy("term", "annot_type")
            .count()
            .groupBy("term")
            .agg(F.max(type_count).alias("best"), F.sum("count").alias("n_hits"))
            .filter(F.col("best.count") >= MIN_PRECISION * F.col("n_hits"))
        )
        dictionaries.append(materialize(entries.select("term", "best.annot_type")))
    return dictionaries


def tag(strings: DataFrame, dictionaries: list[DataFrame]) -> DataFrame:
    """Return typed spans with their text as ``orig``.

    Overlaps are resolved by longest match, then by transform order.
    """
    matches = union_by_name(
        salted_join(
            _find_transformed_terms(strings, transform, entries), entries, ["term"]
        ).withColumn("view_no", F.lit(priority))
        for priority, (transform, entries) in enumerate(
            zip(TEXT_TRANSFORMS, dictionaries)
        )
    )
    spans = materialize(
        keep_longest_hits(matches, "view_no").select(*TYPED_SPAN_COLUMNS)
    )
    return with_text(spans, strings).select(
        *TYPED_SPAN_COLUMNS, F.col("text").alias("orig")
    )


def _find_transformed_terms(
    strings: DataFrame, transform: TextTransform, terms: DataFrame
) -> DataFrame:
    return find_term_matches(
        strings.withColumn("text", transform(F.col("text"))), terms
    )
