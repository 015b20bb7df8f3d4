"""Offset repair for spans that are misaligned with their surface text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.operators.concordance import CONTEXT_COLUMNS
from spanloom.operators.layout import (
    with_columns_evaluated_once,
    find_hot_keys,
    salted_join,
    apply_bloom_filter,
    spread,
)
from spanloom.operators.text import with_context
from spanloom.scratch import materialize

# Most offset errors fall within this radius and are resolved without searching the full text.
LOCAL_SEARCH_RADIUS = 20
SEARCHES_PER_BATCH = 200


def find_nearest_occurrences(spans: DataFrame, strings: DataFrame) -> DataFrame:
    """Return the distinct spans that do not match ``orig``, with ``n_chars`` and ``new_start``.

    ``new_start`` is the start of the nearest occurrence in the document, or null if there is none.
    """
    start = F.col("start_offset")
    end = F.col("end_offset")
    orig = F.col("orig")
    resized = spans.withColumns(
        {"stored_end": end, "end_offset": F.try_add(start, F.length(orig))}
    )
    context = F.concat(*CONTEXT_COLUMNS)
    context_start = F.greatest(start - LOCAL_SEARCH_RADIUS, F.lit(0))
    is_aligned = (F.col("match_text") == orig) & (end == F.col("stored_end"))
    local_start = _nearest_occurrence_start(
        F.struct("orig", "from"),
        context,
        F.reverse(context),
        F.length(context),
        context_start,
    )
    misaligned = materialize(
        with_context(resized, strings, LOCAL_SEARCH_RADIUS)
        .filter(~is_aligned.eqNullSafe(True))
        .withColumn("end_offset", F.col("stored_end"))
        .withColumn("from", F.greatest(F.least(start, "n_chars"), F.lit(0)))
        .withColumn("nearby", context_start + local_start)
        .select(*spans.columns, "n_chars", "from", "nearby")
        .distinct()
    )

    # Spans past the end of a document share a single search if they have the same surface text.
    search_keys = ["doc_id", "orig", "from"]
    unresolved = misaligned.filter(
        F.col("nearby").isNull() & F.col("n_chars").isNotNull()
    )
    search_results = _search_full_text(
        materialize(unresolved.select(*search_keys, "n_chars").distinct()), strings
    )
    resolved = salted_join(misaligned, materialize(search_results), search_keys, "left")
    return resolved.select(
        *spans.columns, "n_chars", F.coalesce("nearby", "far").alias("new_start")
    )


def _search_full_text(searches: DataFrame, strings: DataFrame) -> DataFrame:
    """Return each search with ``far``, the start of the nearest occurrence in the full text.

    Searches are grouped into batches that share one copy of the text. Spark buffers all join
    output for a streamed row in memory, so the sort-merge join streams the batches, not the texts.
    """
    hot_keys = F.broadcast(find_hot_keys(searches, ["doc_id"], SEARCHES_PER_BATCH))
    batch_id = F.pmod(F.hash("orig", "from"), F.coalesce("n_salts", F.lit(1))).alias(
        "bundle"
    )
    texts = apply_bloom_filter(strings.select("doc_id", "text"), searches, "doc_id")
    batches = (
        searches.join(hot_keys, "doc_id", "left")
        .groupBy("doc_id", "n_chars", batch_id)
        .agg(F.collect_list(F.struct("orig", "from")).alias("searches"))
        .join(texts.hint("merge"), "doc_id")
    )
    with_reversed_text = with_columns_evaluated_once(
        spread(batches, "doc_id", "bundle"), backwards=F.reverse("text")
    )

    def resolve_search(search: Column) -> Column:
        match_start = _nearest_occurrence_start(
            search, F.col("text"), F.col("backwards"), F.col("n_chars"), F.lit(0)
        )
        return search.withField("far", match_start)

    return with_reversed_text.select(
        "doc_id", F.inline(F.transform("searches", resolve_search))
    )


def _nearest_occurrence_start(
    search: Column,
    text: Column,
    reversed_text: Column,
    n_chars: Column,
    text_start: Column,
) -> Column:
    """Return the offset in ``text`` of the ``search["orig"]`` match nearest ``search["from"]``."""
    orig = search["orig"]
    target = F.greatest(search["from"] - text_start, F.lit(0))
    max_start = n_chars - F.length(orig)

    def find_substring(substring: Column, source: Column, offset: Column) -> Column:
        return (
            F.nullif(F.position(substring, source, (offset + 1).cast("int")), F.lit(0))
            - 1
        )

    next_match = F.when(target <= max_start, find_substring(orig, text, target))
    previous_match = max_start - find_substring(
        F.reverse(orig), reversed_text, F.greatest(max_start - target, F.lit(0))
    )
    match_starts = F.array_compact(F.array(previous_match, next_match))
    candidates = F.transform(
        match_starts,
        lambda start: F.struct(F.abs(start - target), start.alias("place")),
    )
    return F.when(text.contains(orig), F.array_min(candidates)["place"])
