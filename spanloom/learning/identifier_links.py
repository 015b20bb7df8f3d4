"""Entity linking: learn a mapping from surface forms to concept identifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.functions.properties import is_linked
from spanloom.learning.holdout import FIRST_TEST_YEAR, Holdout, Score
from spanloom.model import MENTION_KEY
from spanloom.operators.layout import salted_join
from spanloom.operators.selection import with_properties
from spanloom.scratch import materialize

log = logging.getLogger(__name__)

SURFACE_FORM_COLUMNS = ["annot_type", "orig"]
FEATURE_COLUMNS = ["annot_type", "level", "clue"]

# Feature levels, most specific first: exact form, lowercased alphanumeric form, single word.
EXACT, FOLDED, WORD = range(3)

# Words such as "chronic" occur in many names, so only use those that nearly always map to one ID.
MIN_WORD_SHARE = 0.9


def learn_identifier_links(
    spark: SparkSession, data_dir: str, *, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each test mention with a ``predicted_id``, which is null if no feature matches.

    Logs precision and recall on the linked test mentions.
    """
    corpus = Corpus.read(spark, data_dir)
    holdout = Holdout.by_year(corpus, first_test_year)
    mentions = materialize(
        with_properties(corpus.mentions(), "orig", "identifier")
        .filter(F.col("orig") != "")
        .select(*MENTION_KEY, "orig", "identifier")
        .distinct()
    )
    lookup = materialize(fit_identifier_lookup(holdout.training(mentions)))
    predictions = materialize(
        predict_identifiers(holdout.test(mentions), lookup).drop("orig")
    )
    counts = predictions.filter(is_linked(F.col("identifier"))).agg(
        F.count("predicted_id"),
        F.count("*"),
        F.count_if(F.col("predicted_id") == F.col("identifier")),
    )
    log.info("identifier links: %s", Score(*counts.first()))
    return predictions


def fit_identifier_lookup(mentions: DataFrame) -> DataFrame:
    """Map each feature of linked mentions to its most frequent ID and that ID's ``share``."""
    form_counts = (
        mentions.filter(is_linked(F.col("identifier")))
        .groupBy(*SURFACE_FORM_COLUMNS, "identifier")
        .count()
    )
    frequency = F.col("uses")
    return (
        _explode_features(form_counts)
        .groupBy(*FEATURE_COLUMNS, "identifier")
        .agg(F.sum("count").alias("uses"))
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.min(F.struct(-frequency, "identifier"))["identifier"].alias(
                "predicted_id"
            ),
            (F.max(frequency) / F.sum(frequency)).alias("share"),
        )
        .filter((F.col("level") != WORD) | (F.col("share") >= MIN_WORD_SHARE))
    )


def predict_identifiers(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``predicted_id`` from the most specific matching feature, looking up each form once."""
    form_features = _explode_features(mentions.select(*SURFACE_FORM_COLUMNS).distinct())
    sort_key = F.struct("level", -F.col("share"), -F.length("clue"), "predicted_id")
    links = (
        salted_join(form_features, lookup, FEATURE_COLUMNS)
        .groupBy(*SURFACE_FORM_COLUMNS)
        .agg(F.min(sort_key)["predicted_id"].alias("predicted_id"))
    )
    return salted_join(mentions, links, SURFACE_FORM_COLUMNS, "left")


def _explode_features(surface_forms: DataFrame) -> DataFrame:
    lowercased = F.lower("orig")
    features_by_level = F.array(
        F.array("orig"),
        F.array(F.regexp_replace(lowercased, r"[^\p{L}\p{N}]+", "")),
        F.array_distinct(F.regexp_extract_all(lowercased, F.lit(r"\p{L}{4,}"), 0)),
    )
    return (
        surface_forms.select(
            "*", F.posexplode(features_by_level).alias("level", "clues")
        )
        .withColumn("clue", F.explode("clues"))
        .filter(F.col("clue") != "")
        .drop("clues")
    )
