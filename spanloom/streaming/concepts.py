"""Incremental concept counts over the annotation loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.model import CONCEPT_KEY
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot
from spanloom.streaming.batches import FILES_PER_BATCH, run_stream

COUNT_COLUMNS = ("n_mentions", "n_documents")


def stream_concept_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Maintain distinct mention and document counts per concept as loads arrive.

    Duplicates can arrive arbitrarily late, so the state stores the first and last batch timestamp
    of every mention and every (concept, document) pair. A record is new when the two are equal.
    This uses an aggregation rather than ``dropDuplicates`` because partial aggregation combines
    the many occurrences of a common concept in a large document before the shuffle.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    table = root.output(
        "concept_counts",
        "annot_type STRING, identifier STRING, n_mentions BIGINT, n_documents BIGINT",
        key=CONCEPT_KEY,
        bucketed=True,
    )
    mention_or_document = F.array(
        F.struct("start_offset", "end_offset", "annot_id"), F.lit(None)
    )
    occurrences = (
        Corpus(root.stream("annotations", files_per_batch))
        .linked_mentions()
        .withColumn("mention", F.explode(mention_or_document))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*CONCEPT_KEY, "doc_id", "mention")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        increments = materialize(
            batch_df.filter("is_new")
            .groupBy(*CONCEPT_KEY)
            .agg(F.count("mention"), F.count_if(F.col("mention").isNull()))
            .toDF(*CONCEPT_KEY, *COUNT_COLUMNS)
        )
        totals = (
            table.look_up(increments)
            .unionByName(increments)
            .groupBy(*CONCEPT_KEY)
            .sum(*COUNT_COLUMNS)
        )
        table.upsert(totals.toDF(*CONCEPT_KEY, *COUNT_COLUMNS), tag)

    run_stream(occurrences, root, "concept_counts", write_batch, interval, "update")
    return table.read()
