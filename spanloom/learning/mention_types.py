"""Classify a mention's entity type from its surface form and context."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.learning.classifier import Classifier, features, word_shape
from spanloom.learning.holdout import FIRST_TEST_YEAR, Holdout
from spanloom.model import ENTITY_TYPES, MENTION_KEY
from spanloom.operators.selection import with_properties
from spanloom.operators.text import with_context
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

log = logging.getLogger(__name__)

CONTEXT_WIDTH = 30


def learn_mention_types(
    spark: SparkSession, data_dir: str, *, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each test mention with its ``predicted_type`` and log per-type accuracy."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    holdout = Holdout.by_year(corpus, first_test_year)
    mentions = with_properties(corpus.mentions(*ENTITY_TYPES), "orig").filter(
        F.col("orig") != ""
    )
    distinct_mentions = materialize(mentions.select(*MENTION_KEY, "orig").distinct())
    contexts = with_context(distinct_mentions, root.strings(), CONTEXT_WIDTH)
    dataset = materialize(contexts.select(*MENTION_KEY, "orig", *_context_columns()))

    examples = holdout.training(dataset).select(
        F.col("annot_type").alias("label"), _mention_features()
    )
    classifier = Classifier.train(examples, default=ENTITY_TYPES[0])
    predictions = materialize(
        classifier.predict(
            holdout.test(dataset).select(*MENTION_KEY, _mention_features())
        )
    )
    is_correct = (F.col("predicted") == F.col("annot_type")).cast("int")
    for annot_type, accuracy in (
        predictions.groupBy("annot_type").agg(F.avg(is_correct)).collect()
    ):
        log.info("mention types: accuracy %.3f for %s", accuracy, annot_type)
    return predictions.withColumnRenamed("predicted", "predicted_type")


def _context_columns() -> list[Column]:
    return [
        F.substring_index(F.lower(F.rtrim("left_text")), " ", -2).alias("words_before"),
        F.substring_index(F.lower(F.ltrim("right_text")), " ", 1).alias("word_after"),
    ]


def _mention_features() -> Column:
    """Build features: surface form for known names; suffix, shape and context for unseen ones."""
    form = F.lower("orig")
    return features(
        form=form,
        exact_form=F.col("orig"),
        ending=F.right(form, F.lit(4)),
        shape=word_shape(F.col("orig")),
        long_shape=F.regexp_replace(
            F.regexp_replace("orig", r"\p{L}", "a"), "[0-9]", "0"
        ),
        words_before=F.col("words_before"),
        word_before=F.substring_index("words_before", " ", -1),
        word_after=F.col("word_after"),
    )
