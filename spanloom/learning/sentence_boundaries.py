"""Sentence boundary detection trained on the stored sentence annotations."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus, annotated_strings
from spanloom.learning.classifier import Classifier, features, word_shape
from spanloom.learning.holdout import FIRST_TEST_YEAR, Holdout, score
from spanloom.model import SPAN_COLUMNS
from spanloom.operators.prose import split_sentence_candidates
from spanloom.operators.segments import merge_segments
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

log = logging.getLogger(__name__)


def learn_sentence_boundaries(
    spark: SparkSession, data_dir: str, *, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a splitter, predict sentences for test documents and log metrics against the store."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    holdout = Holdout.by_year(corpus, first_test_year)
    strings = materialize(annotated_strings(root.strings(), corpus.sentences()))
    splitter = train_splitter(holdout.training(strings), corpus.sentences())
    predictions = materialize(split_sentences(holdout.test(strings), splitter))
    ground_truth = holdout.of_documents(corpus.sentences(), holdout.test(strings))
    log.info("sentence boundaries: %s", score(predictions, ground_truth, SPAN_COLUMNS))
    return predictions


def train_splitter(strings: DataFrame, sentences: DataFrame) -> Classifier:
    """Train a classifier on candidate boundaries in ``strings``, using ``sentences`` as labels."""
    boundaries = sentences.select(
        "doc_id", "end_offset", F.lit(True).alias("is_end")
    ).distinct()
    examples = (
        split_sentence_candidates(strings)
        .filter(F.col("next_word").isNotNull())
        .join(boundaries, ["doc_id", "end_offset"], "left")
        .select(F.col("is_end").isNotNull().alias("label"), "last_word", "next_word")
    )
    return Classifier.train(
        materialize(examples).select("label", _boundary_features()), default=True
    )


def split_sentences(strings: DataFrame, splitter: Classifier) -> DataFrame:
    """Split each document into numbered sentence spans that cover all non-whitespace text."""
    candidates = split_sentence_candidates(strings).select(
        *SPAN_COLUMNS, "piece_no", _boundary_features()
    )
    return merge_segments(splitter.predict(candidates), F.col("predicted"))


def _boundary_features() -> Column:
    last_shape = word_shape(F.col("last_word"))
    next_shape = word_shape(F.left("next_word", F.lit(1)))
    return features(
        last_word=F.lower("last_word"),
        next_word=F.col("next_word"),
        next_shape=next_shape,
        shapes=F.concat_ws(
            " ", last_shape, F.least(F.length("last_word"), F.lit(5)), next_shape
        ),
    )
