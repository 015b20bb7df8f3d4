"""Temporal train/test split and evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.operators.layout import salted_join
from spanloom.operators.operands import agreement_counts, membership
from spanloom.scratch import materialize

FIRST_TEST_YEAR = 2018


@dataclass(frozen=True)
class Holdout:
    """A split that tests on documents from a given year on and trains on older or undated ones."""

    test_documents: DataFrame
    large_documents: DataFrame

    @classmethod
    def by_year(cls, corpus: Corpus, first_test_year: int) -> "Holdout":
        """Split a corpus by publication year."""
        test_docs = corpus.years().filter(
            F.col("pub_year").cast("int") >= first_test_year
        )
        return cls(
            materialize(test_docs.select("doc_id")),
            materialize(corpus.large_documents()),
        )

    def training(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the training documents."""
        return salted_join(
            df, self.test_documents, ["doc_id"], "left_anti", self.large_documents
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the test documents."""
        return self.of_documents(df, self.test_documents)

    def of_documents(self, df: DataFrame, documents: DataFrame) -> DataFrame:
        """Filter ``df`` to the given documents."""
        doc_ids = documents.select("doc_id")
        return salted_join(df, doc_ids, ["doc_id"], "left_semi", self.large_documents)


class Score(NamedTuple):
    n_predicted: int
    n_true: int
    n_right: int

    @property
    def precision(self) -> float:
        return self.n_right / max(self.n_predicted, 1)

    @property
    def recall(self) -> float:
        return self.n_right / max(self.n_true, 1)

    @property
    def f1(self) -> float:
        return 2 * self.n_right / max(self.n_predicted + self.n_true, 1)

    def __str__(self) -> str:
        return f"precision {self.precision:.3f}, recall {self.recall:.3f}, F1 {self.f1:.3f}"


def score(predicted: DataFrame, actual: DataFrame, columns: Sequence[str]) -> Score:
    """Score predictions on the distinct values of ``columns``, micro-averaged over documents."""
    counts = membership(predicted, actual, columns).agg(
        *agreement_counts("n_predicted", "n_true")
    )
    return Score(*counts.first())
