"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Documents with identical shingle sets are deduplicated to a single *representative*.
2. Prefix filtering: shingles are sorted by ascending frequency. Two similar sets must share a
   prefix shingle (Bayardo, Ma and Srikant, 2007), so each one is the key of a *block* of documents.
   Shingles that occur only once are dropped, which leaves most documents without any block.
3. Each block is partitioned into tiles of bounded size. Each tile indexes its documents' count
   vectors in an R-tree, and the block's documents probe every tree, a bounded number per task.
4. Candidate pairs that pass the overlap bound are verified against their full shingle sets.

Shingles are compared by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    to_binary_array,
    find_sorted,
    from_binary_array,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from spanloom.llm.components import link_components
from spanloom.llm.count_tree import Boxes, CountTree
from spanloom.llm.documents import UniqueDocuments, deduplicate_by_id, filter_by_ids
from spanloom.llm.repeated_keys import Entries, RepeatedKeys
from spanloom.llm.shingles import ShingleSets
from spanloom.llm.tasks import (
    Batches,
    repartition_by_id,
    iter_sorted_groups,
    apply_text_udf,
)
from spanloom.operators.layout import find_hot_keys, salted_join
from spanloom.scratch import materialize, materialize_with_count

_AVG_BYTES_PER_WORD = 6
_TILE_KEY_COLUMNS = ("block", "tile", "party")
_MEMBER_SCHEMA = "block BIGINT, count INT, doc_id BIGINT, size BIGINT, rest BIGINT"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Sets are built by ``ShingleSets``. A null, empty or blank text has an empty set and is never
    linked. The threshold is inclusive. ``deduplicate_by_id`` reduces the input to one document per
    ``doc_id``. ``n_groups`` and ``tile_size`` affect performance only, not the result.
    """

    docs: DataFrame
    n_words: int = 5
    threshold: float = 0.8
    n_groups: int = 128
    tile_size: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.n_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and n_words must be positive"
            )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest connected id.

        Two passes keep the cost linear for large clusters of near-duplicates. First, only each
        block's pivot (its ``typical`` member) probes the trees. Then only documents outside the
        pivot's class probe, pruning subtrees that contain only their own class.
        """
        edges = self._verified(
            self._apart(F.col("doc_id") == F.col("typical"), F.lit(1))
        )
        classes = link_components(edges.select("doc_id", "other_id"))
        unresolved, n_unresolved = materialize_with_count(self._unsettled(classes))
        if n_unresolved:
            new_edges = self._verified(unresolved)
            classes = link_components(
                classes.union(new_edges.select("doc_id", "other_id"))
            )
        by_representative = classes.withColumnRenamed("doc_id", "representative")
        joined = salted_join(
            self.membership(), by_representative, ["representative"], "left"
        )
        component = F.coalesce("class_id", "representative").alias("component_id")
        return joined.select("doc_id", "n_shingles", component)

    def links(self) -> DataFrame:
        """Return all links between representatives: ``doc_id`` < ``other_id``, and ``jaccard``.

        A cluster of n near-duplicates can have O(n^2) links; ``components`` does not need them all.
        """
        return self._verified(self._apart(F.lit(True), F.col("n_docs")))

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (min id with the same set)."""
        return self._membership

    def without_near_duplicates(self) -> DataFrame:
        """Return the full input row with the smallest ``doc_id`` in each connected component."""
        duplicates = self.components().filter(F.col("doc_id") != F.col("component_id"))
        return filter_by_ids(self._corpus.rows, duplicates, "left_anti")

    @cached_property
    def _corpus(self) -> UniqueDocuments:
        return deduplicate_by_id(self.docs)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _membership(self) -> DataFrame:
        digest_fn = partial(_shingle_set_digests, n_words=self.n_words)
        sets = apply_text_udf(
            self._corpus.texts(), digest_fn, "n_shingles BIGINT, digest BINARY"
        )
        sets = materialize(sets.drop("text"))
        duplicate_sets = (
            sets.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least"), F.count("*").alias("n_docs"))
            .filter(F.col("n_docs") > 1)
        )
        representative = F.coalesce("least", "doc_id").alias("representative")
        joined = salted_join(sets, materialize(duplicate_sets), ["digest"], "left")
        return materialize(joined.select("doc_id", "n_shingles", representative))

    @cached_property
    def _members(self) -> DataFrame:
        """The documents in each block, with the block's ``n_docs`` and pivot (``typical``).

        Blocks with the same documents are deduplicated, keeping that of the rarest shingle. The
        pivot is the member with the fewest shingles that are rarer than the block's shingle.
        """
        prefixes = materialize(self._prefixes())
        member_hashes = [
            F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")).alias(seed) for seed in "ab"
        ]
        pivot_id = F.min(F.struct(F.col("size") - F.col("rest"), "doc_id"))["doc_id"]
        min_size = F.min("size").alias("smallest")
        blocks = (
            prefixes.groupBy("block", "count")
            .agg(
                F.count("*").alias("n_docs"),
                pivot_id.alias("typical"),
                min_size,
                *member_hashes,
            )
            .filter(F.col("n_docs") > 1)
            .groupBy("n_docs", "smallest", "a", "b")
            .agg(F.min(F.struct("count", "block", "typical")).alias("rarest"))
        )
        blocks = materialize(
            blocks.select("rarest.block", "rarest.typical", "n_docs", "smallest")
        )
        overlap, ratio = F.col("rest"), self._ratio
        union = F.col("size") + F.col("smallest") - overlap
        members = salted_join(prefixes.drop("count"), blocks, ["block"])
        return materialize(
            members.filter(overlap * ratio.denominator >= union * ratio.numerator)
        )

    def _prefixes(self) -> DataFrame:
        exchange = RepeatedKeys(self._corpus.n_bytes / _AVG_BYTES_PER_WORD, {})
        shared = exchange.find(
            self._corpus.texts(), partial(_shingle_keys, n_words=self.n_words)
        )
        sets = self._membership.filter(F.col("doc_id") == F.col("representative"))
        sets = sets.select(
            "doc_id", "n_shingles", exchange.task_of(F.col("doc_id")).alias("task")
        )
        ratio = self._ratio

        def select_prefixes(packets: pa.Table, sizes: pa.Table) -> pa.Table:
            return _prefix_rows(
                exchange.entries(packets), sizes.sort_by("doc_id"), ratio
            )

        shared, sets = (
            repartition_by_id(df, exchange.n_tasks, "task") for df in (shared, sets)
        )
        cogrouped = shared.groupBy("task").cogroup(sets.groupBy("task"))
        return cogrouped.applyInArrow(select_prefixes, _MEMBER_SCHEMA)

    @cached_property
    def _points(self) -> DataFrame:
        """The ``counts`` and ``shingles`` of every document that belongs to a block."""
        feature_fn = partial(
            _shingle_set_features, n_words=self.n_words, n_groups=self.n_groups
        )
        docs = filter_by_ids(
            self._corpus.texts(), self._members.select("doc_id").distinct()
        )
        features = apply_text_udf(
            docs, feature_fn, "counts BINARY, shingles ARRAY<BIGINT>"
        )
        return materialize(features.drop("text"))

    def _apart(self, is_probe: Column, n_probes: Column) -> DataFrame:
        """Return all block members, each assigned to its own singleton class."""
        columns = {
            "class_id": F.col("doc_id"),
            "is_probe": is_probe,
            "n_probes": n_probes,
        }
        return self._members.withColumns(columns)

    def _unsettled(self, classes: DataFrame) -> DataFrame:
        """Return non-pivot members of multi-class blocks; those outside the pivot's class probe."""
        members = self._members.join(classes, "doc_id", "left")
        members = materialize(
            members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )
        is_pivot = F.col("doc_id") == F.col("typical")
        mixed_blocks = (
            members.groupBy("block", "class_id")
            .agg(F.count("*").alias("n_members"), F.bool_or(is_pivot).alias("is_main"))
            .groupBy("block")
            .agg(
                F.max(F.when(F.col("is_main"), F.col("class_id"))).alias("main"),
                F.sum(F.when(~F.col("is_main"), F.col("n_members"))).alias("n_probes"),
            )
            .filter(F.col("n_probes") > 0)
        )
        unresolved = salted_join(
            members.filter(~is_pivot), materialize(mixed_blocks), ["block"]
        )
        return unresolved.withColumn(
            "is_probe", ~F.col("class_id").eqNullSafe(F.col("main"))
        )

    def _verified(self, members: DataFrame) -> DataFrame:
        """Return verified links between probes and members of other classes in the same block."""
        pairs = materialize(self._candidates(members))
        sets = self._points.select("doc_id", "shingles")
        doc_ids = pairs.select(
            F.explode(F.array("doc_id", "other_id")).alias("doc_id")
        ).distinct()
        sets, joined = filter_by_ids(sets, doc_ids), pairs
        for key in ("doc_id", "other_id"):
            lookup = sets.toDF(key, f"{key}_set")
            joined = salted_join(
                joined, lookup, [key], hot=find_hot_keys(pairs, [key], self.tile_size)
            )
        overlap = F.size(F.array_intersect("doc_id_set", "other_id_set")).cast("bigint")
        jaccard = overlap / (
            F.size("doc_id_set").cast("bigint") + F.size("other_id_set") - overlap
        )
        scored = materialize(
            joined.select("doc_id", "other_id", jaccard.alias("jaccard"))
        )
        return scored.filter(F.col("jaccard") >= float(self._ratio))

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Find candidate pairs by searching each block's tiles with each probe group (``party``)."""

        def hash_bucket(count_col: str) -> Column:
            return F.pmod(
                F.xxhash64("doc_id"), F.ceil(F.col(count_col) / self.tile_size)
            )

        def all_buckets(count_col: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(count_col) / self.tile_size) - 1)
            )

        columns = ("block", "doc_id", "size", "rest", "class_id")
        indexed = members.select(
            *columns, hash_bucket("n_docs"), all_buckets("n_probes"), F.lit(False)
        )
        probes = members.filter("is_probe").select(
            *columns,
            all_buckets("n_docs").alias("tile"),
            hash_bucket("n_probes").alias("party"),
            "is_probe",
        )
        return (
            probes.union(indexed)
            .join(self._points.select("doc_id", "counts"), "doc_id")
            .repartition(*_TILE_KEY_COLUMNS)
            .sortWithinPartitions(*_TILE_KEY_COLUMNS, "is_probe")
            .mapInArrow(
                partial(_search_tiles, ratio=self._ratio),
                "doc_id BIGINT, other_id BIGINT",
            )
            .distinct()
        )


def _shingle_set_digests(column: pa.Array, n_words: int) -> pa.Array:
    sets = ShingleSets.of(column, n_words)
    digests = to_binary_array(sets.digests(), 2 * np.arange(len(column) + 1))
    return to_struct_array(n_shingles=sets.sizes(), digest=digests)


def _shingle_set_features(column: pa.Array, n_words: int, n_groups: int) -> pa.Array:
    sets = ShingleSets.of(column, n_words)
    return to_struct_array(
        counts=to_binary_array(
            sets.group_counts(n_groups), n_groups * np.arange(len(column) + 1)
        ),
        shingles=to_list_array(sets.hashes.view(np.int64), sets.offsets),
    )


def _shingle_keys(doc_ids: np.ndarray, column: pa.Array, n_words: int) -> Entries:
    sets = ShingleSets.of(column, n_words)
    return {"key": sets.hashes, "doc_id": np.repeat(doc_ids, sets.sizes())}


def _prefix_rows(shared: Entries, sets: pa.Table, ratio: Fraction) -> pa.Table:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``rest`` counts the set's shingles from that one onward, an upper bound on the overlap.
    """
    doc_ids = sets["doc_id"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    doc_idx = find_sorted(doc_ids, shared["doc_id"])
    n_shared = np.bincount(doc_idx[doc_idx >= 0], minlength=len(doc_ids))
    n_shared[n_shared * ratio.denominator < sizes * ratio.numerator] = 0
    rows = np.flatnonzero(np.append(n_shared, 0)[doc_idx])
    rows = rows[np.lexsort([shared["key"][rows], shared["count"][rows], doc_idx[rows]])]
    doc_idx, keys = doc_idx[rows], shared["key"][rows]
    max_overlap = n_shared[doc_idx] - concat_ranges(0, n_shared)
    in_prefix = max_overlap * ratio.denominator >= sizes[doc_idx] * ratio.numerator
    in_prefix[1:] &= (keys[1:] != keys[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    columns = {
        "block": keys[in_prefix],
        "count": shared["count"][rows[in_prefix]].astype(np.int32),
        "doc_id": doc_ids[doc_idx[in_prefix]],
        "size": sizes[doc_idx[in_prefix]],
        "rest": max_overlap[in_prefix],
    }
    return pa.table(columns)


def _search_tiles(batches: Batches, ratio: Fraction) -> Batches:
    """Build an R-tree from each tile's points (sorted first), then stream its probes through it."""
    indexed_tile = None
    for (*tile, is_probe), group in iter_sorted_groups(
        batches, *_TILE_KEY_COLUMNS, "is_probe"
    ):
        if not is_probe:
            points = pa.concat_batches(list(group))
            indexed_tile = tile
            tree = CountTree(_to_bounding_boxes(points))
        elif tile == indexed_tile:
            for probes in group:
                for probe_idx, point_idx in tree.search(
                    _to_bounding_boxes(probes), ratio
                ):
                    pairs = (
                        probes["doc_id"].to_numpy()[probe_idx],
                        points["doc_id"].to_numpy()[point_idx],
                    )
                    yield pa.record_batch(
                        list(np.sort(pairs, axis=0)), ["doc_id", "other_id"]
                    )


def _to_bounding_boxes(batch: pa.RecordBatch) -> Boxes:
    counts = from_binary_array(batch["counts"], np.int32)[0].reshape(len(batch), -1)
    size, max_overlap, classes = (
        batch[name].to_numpy() for name in ("size", "rest", "class_id")
    )
    return Boxes(counts, size, max_overlap, classes, classes)
