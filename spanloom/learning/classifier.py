"""A classifier over named text features, hashed to keep model size independent of the corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 2**17
SMOOTHING = 0.01


def features(**columns: Column) -> Column:
    """Build the ``features`` array of ``name=value`` strings. Null is treated as its own value."""
    pairs = (F.concat_ws("=", F.lit(name), value) for name, value in columns.items())
    return F.array(*pairs).alias("features")


def word_shape(text: Column) -> Column:
    """Collapse runs of uppercase letters to ``A``, lowercase to ``a`` and digits to ``0``."""
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "0")):
        text = F.regexp_replace(text, pattern, replacement)
    return text


@dataclass(frozen=True)
class Classifier:
    """Multinomial naive Bayes classifier, which trains in a single pass over the examples."""

    labels: Sequence
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame, default) -> "Classifier":
        """Fit a low-cardinality ``label`` on ``features``; with no examples, use ``default``."""
        labels = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        if len(labels) < 2:
            return cls(labels or [default], None)
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        estimator = NaiveBayes(
            featuresCol="vector", labelCol="index", smoothing=SMOOTHING
        )
        model = estimator.fit(_hash_features(examples.withColumn("index", label_index)))
        return cls(labels, model.setRawPredictionCol("").setProbabilityCol(""))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and drop ``features``."""
        if self.model is None:
            return df.withColumn("predicted", F.lit(self.labels[0])).drop("features")
        label = F.get(F.lit(list(self.labels)), F.col("prediction").cast("int"))
        scored = self.model.transform(_hash_features(df))
        return scored.withColumn("predicted", label).drop(
            "features", "vector", "prediction"
        )


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=HASHED_FEATURES
    )
    return hashing_tf.transform(df)
