"""Evaluate a table of any number of saved span searches in a single query plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.model import ANNOTATION_KEY, SPAN_COLUMNS
from spanloom.operators.containment import join_containers
from spanloom.operators.distance import SIDES, build_anchor_zones, cell_bits, join_zones
from spanloom.operators.layout import salted_join
from spanloom.operators.selection import with_properties
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

MATCH_COLUMNS = ("search_id", *SPAN_COLUMNS, "annot_id")


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first match offset per saved search and matching document."""
    root = DataRoot(spark, data_dir)
    return (
        find_search_matches(Corpus(root.annotations()), root.table("saved_searches"))
        .groupBy("search_id", "doc_id")
        .agg(
            F.count("*").alias("n_mentions"),
            F.min("start_offset").alias("first_offset"),
        )
    )


def find_search_matches(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """For each search, return the distinct matching mentions of its ``target_type``.

    Anchors are the mentions of the search's ``anchor_ids``. They are converted to the offset
    ranges in which a match must lie, so candidates are scanned once per search type rather than
    once per search. A search with an unknown operator or a missing argument matches nothing.
    """
    identifiers = F.explode(F.array_distinct("anchor_ids"))
    criteria = searches.withColumn("identifier", identifiers).drop("anchor_ids")
    mentions = with_properties(corpus.mentions(), "identifier").select(
        *ANNOTATION_KEY, "identifier"
    )
    anchors = materialize(
        _join_search_values(mentions, criteria, "identifier").distinct()
    )
    scope_matches = _match_by_scope(
        corpus, criteria.filter(F.col("span_op") == "within"), anchors
    )
    return scope_matches.union(
        _match_by_proximity(corpus, criteria, anchors)
    ).distinct()


def _match_by_scope(
    corpus: Corpus, criteria: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Match ``within`` searches, finding each identifier's scopes once across all searches."""
    spans = corpus.annotations.select(
        *SPAN_COLUMNS, F.col("annot_type").alias("scope_type")
    )
    anchor_scopes = (
        join_containers(
            _join_search_values(anchors, criteria, "identifier", "scope_type"),
            _join_search_values(spans, criteria, "scope_type"),
            by=["scope_type"],
        )
        .select(
            "doc_id",
            "outer_start_offset",
            "outer_end_offset",
            "identifier",
            "scope_type",
        )
        .toDF(*SPAN_COLUMNS, "identifier", "scope_type")
    )
    search_scopes = salted_join(
        anchor_scopes, criteria, ["identifier", "scope_type"]
    ).select(*SPAN_COLUMNS, "search_id", F.col("target_type").alias("annot_type"))
    matches = join_containers(corpus.mentions(), search_scopes, by=["annot_type"])
    return matches.withColumnRenamed("outer_search_id", "search_id").select(
        *MATCH_COLUMNS
    )


def _match_by_proximity(
    corpus: Corpus, criteria: DataFrame, anchors: DataFrame
) -> DataFrame:
    sides = F.filter(
        F.lit(list(SIDES)), lambda side: F.col("span_op").isin(side, "near")
    )
    criteria_by_side = criteria.withColumn("side", F.explode(sides))
    zones = build_anchor_zones(
        salted_join(anchors, criteria_by_side, ["identifier"]),
        ["search_id", "target_type"],
    )
    grids = criteria_by_side.select("target_type", cell_bits(F.col("max_gap"))).toDF(
        "annot_type", "cell_bits"
    )
    candidates = _join_search_values(
        corpus.mentions().select(*ANNOTATION_KEY), grids, "annot_type", "cell_bits"
    )
    is_target_type = F.col("annot_type") == F.col("target_type")
    return join_zones(candidates, zones, "inner", also=is_target_type).select(
        *MATCH_COLUMNS
    )


def _join_search_values(
    rows: DataFrame, criteria: DataFrame, join_key: str, *extra_cols: str
) -> DataFrame:
    """Inner join ``rows`` to the distinct ``(join_key, *extra_cols)`` values in ``criteria``."""
    return salted_join(
        rows, criteria.select(join_key, *extra_cols).distinct(), [join_key]
    )
