"""Helpers for document DataFrames, and the edge-case rules that all operators share.

* A null ``text`` is treated as an empty string. Texts are never truncated.
* Empty input gives an empty result with the usual schema.
* Operators that process each text independently keep every row, even with a duplicate or null
  ``doc_id``.
* Operators that compare documents need unique ids: see ``deduplicate_by_id``.
* Other columns are never read. When an operator returns its input rows, its result columns
  overwrite columns of the same name and the rest pass through.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.operators.layout import split_by_bloom_filter
from spanloom.scratch import materialize, materialize_with_count

# A join side is broadcast only if its measured in-memory size is within this threshold.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES, _SPAN_BYTES = 48, 32
# The largest Bloom filter that fits the broadcast threshold at one row per word.
SCREEN_WORD_BITS = 19

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


class UniqueDocuments(NamedTuple):
    """Documents with distinct ids, along with their count and total text size in bytes."""

    rows: DataFrame
    n_docs: int
    n_bytes: int

    def texts(self) -> DataFrame:
        """Select only ``doc_id`` and ``text``."""
        return self.rows.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )


def deduplicate_by_id(docs: DataFrame) -> UniqueDocuments:
    """Deduplicate documents to one row per integer ``doc_id``.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. Texts are shuffled only if there are duplicate ids.
    """
    rows = docs.filter(F.col("doc_id").isNotNull())
    id_stats = rows.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    n_docs, max_rows_per_id, n_bytes = id_stats.agg(
        F.count("*"), F.max("n_rows"), F.sum("n_bytes")
    ).first()
    if n_docs and max_rows_per_id > 1:
        row_structs = rows.select("doc_id", "text", F.struct("*").alias("row"))
        max_row = F.max_by("row", F.struct("text", F.to_json("row")))
        rows = row_structs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    return UniqueDocuments(rows, n_docs, n_bytes or 0)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, with ``doc_id``, ``text`` and a 0/1 ``label``.

    Null labels are ignored. If an id has several labels or texts, the maximum is used.
    """
    binary_labels = labels.select(
        "doc_id", (F.col(label).cast("int") > 0).cast("int").alias("label")
    )
    sampled_labels = (
        binary_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.max("text").cast("string").alias("text")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the documents whose id is in ``ids``, or exclude them with ``left_anti``."""
    ids, n_ids = materialize_with_count(ids.select("doc_id"))
    return _join_doc_results(docs, ids, how, n_ids)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` rows into sorted ``spans`` per ``doc_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    sorted_spans = F.sort_array(F.collect_list("span")).cast(SPANS_TYPE)
    return merged.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def with_span_results(
    docs: DataFrame,
    spans: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each document's ``spans`` array.

    A document with no spans gets an empty array, or is dropped by an ``inner`` join.
    """
    temp_col = "spans" + "_" * max(map(len, docs.columns))
    spans = materialize(spans.select("doc_id", F.col("spans").alias(temp_col)))
    n_rows, n_spans = spans.agg(F.count("*"), F.sum(F.size(temp_col))).first()
    joined = _join_doc_results(docs, spans, how, n_rows, n_spans or 0)
    return joined.withColumns(
        build_columns(F.coalesce(temp_col, F.array().cast(SPANS_TYPE)))
    ).drop(temp_col)


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to gaps before, between and after ``spans`` in ``[0, size)``."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], size.cast("bigint"))
    return F.zip_with(
        starts, ends, lambda start, end: func(start.cast("int"), end.cast("int"))
    )


def covered(spans: Column) -> Column:
    """Return the total length of the spans in an array."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _join_doc_results(
    docs: DataFrame, results: DataFrame, how: str, n_rows: int, n_spans: int = 0
) -> DataFrame:
    """Join on ``doc_id``, minimising shuffled text. Sizes affect only the plan, never the output.

    Broadcast ``results`` if it fits the threshold. Otherwise broadcast a Bloom filter of its ids
    and shuffle only the texts that pass it. Skip the filter when there are more ids than bits,
    since it would no longer justify the extra scan.
    """
    if n_rows * _ROW_BYTES + n_spans * _SPAN_BYTES <= BROADCAST_BYTES:
        return docs.join(F.broadcast(results), "doc_id", how)
    # Force a sort-merge join so Spark does not mistake well-compressed texts for the small side.
    hinted_results = results.hint("merge")
    if n_rows > 64 << SCREEN_WORD_BITS:
        return docs.join(hinted_results, "doc_id", how)
    doc_id = F.col("doc_id").cast("bigint")
    candidates, unmatched = split_by_bloom_filter(
        docs, results, doc_id, SCREEN_WORD_BITS
    )
    joined = candidates.join(hinted_results, "doc_id", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)
