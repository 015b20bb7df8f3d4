"""Approximate nearest neighbour search by inner product, using a few stable random projections.

The search follows Sun et al., "SRS" (2014). An extra coordinate maps all vectors onto a sphere,
where a larger inner product means a smaller distance. Under m Gaussian projections, a squared
distance is multiplied by a chi-square variable with m degrees of freedom. A query therefore visits
the leaves of a kd-tree over the projections, nearest first, and scores their vectors. It terminates
once a vector as close as its k-th best would, with the requested confidence, have been projected
closer than the next leaf. Every true neighbour is thus found with at least that probability.

The top of the tree is fitted to a bounded sample and partitions the space into task-sized *cells*.
A query searches its home cell, then only the cells that the termination test does not prune. Their
number depends on the data: few for vectors near a low-dimensional manifold, all for isotropic noise.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from spanloom.llm.kd_tree import KdTree
from spanloom.llm.tasks import Batches, n_parts, repartition_by_id, iter_sorted_groups
from spanloom.scratch import materialize

_QUERIES_AT_ONCE, _COPIES_AT_ONCE = 512, 4_096
_SAMPLE_PER_CELL = 64
_ROUNDING_TOLERANCE = 1e-12
_TIE_BREAKING_NOISE = 1e-9
_ROUTED_SCHEMA = "shard INT, is_query BOOLEAN, vec_id BIGINT, floor DOUBLE"


@dataclass(frozen=True)
class SearchSettings:
    """``confidence`` is the minimum probability of finding a true neighbour; others tune cost."""

    confidence: float = 0.95
    n_projections: int = 8
    leaf_size: int = 32
    cell_size: int = 8_192
    max_sample: int = 500_000
    seed: int = 0


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    projections: np.ndarray


@dataclass(frozen=True)
class _ProjectionSpace:
    """Random projections for vectors whose norm is at most ``max_norm``."""

    directions: np.ndarray
    max_norm: float
    chi_square_limit: float

    def vectors(self, batch: pa.RecordBatch, as_queries: bool) -> _Vectors:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        values = np.zeros((len(batch), len(self.directions) - 1))
        values[parent_indices(lengths), concat_ranges(0, lengths)] = (
            batch["embedding"].flatten().to_numpy()
        )
        scaled = values / (
            np.linalg.norm(values, axis=1)[:, None] if as_queries else self.max_norm
        )
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) * (
            not as_queries
        )
        projections = np.einsum(
            "nd,dm->nm", np.column_stack([scaled, extra_dim]), self.directions
        )
        # Add a tiny jitter so the tree can split large groups of identical vectors across cells.
        ids = batch["vec_id"].to_numpy()
        jitter = mix64(ids)[:, None] / 2.0**64 * _TIE_BREAKING_NOISE
        return _Vectors(ids, values, projections + jitter)

    def squared_reach(self, queries: _Vectors, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius for ``min_scores`` (the termination test)."""
        cosines = min_scores / (np.linalg.norm(queries.values, axis=1) * self.max_norm)
        return self.chi_square_limit * (2 - 2 * cosines + _ROUNDING_TOLERANCE)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, to three decimal places."""

    def cdf(thousandths: int) -> float:
        half_x = thousandths / 2000
        powers = (degrees / 2 + n for n in range(600))
        return sum(
            math.exp(n * math.log(half_x) - half_x - math.lgamma(n + 1)) for n in powers
        )

    return (1 + bisect_left(range(1, 500_000), probability, key=cdf)) / 1000


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows are dropped if the id is null, or the vector is
    null, empty, zero or has a null or non-finite component. For duplicate ids, the greatest vector
    is kept. Shorter vectors are zero-padded. A query with fewer than ``k`` candidates returns them
    all, and an empty input produces no rows.
    """
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    n_vectors, max_norm = vectors.agg(
        F.count("*"), F.max(F.sqrt(_squared_norm()))
    ).first()
    n_dims = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 0
    space = _ProjectionSpace(
        np.random.default_rng(settings.seed).standard_normal(
            (n_dims + 1, settings.n_projections)
        ),
        max_norm or 1.0,
        chi_square_quantile(settings.confidence, settings.n_projections),
    )
    cells = _fit_cells(vectors, n_vectors, space, settings)
    # If the sample limit allows too few cells, hash-partition each cell into several shards.
    per_cell = n_parts(n_vectors, len(cells) * settings.cell_size)

    def assign_shards(df: DataFrame, role: str) -> DataFrame:
        route = partial(
            _route_to_shards, role=role, space=space, cells=cells, per_cell=per_cell
        )
        return df.mapInArrow(
            route, f"{_ROUTED_SCHEMA}, embedding {dict(df.dtypes)['embedding']}"
        )

    def search_shards(routed_queries: DataFrame) -> DataFrame:
        search = partial(_search_shard, space=space, k=k, leaf_size=settings.leaf_size)
        return (
            repartition_by_id(
                index.union(routed_queries), len(cells) * per_cell, "shard"
            )
            .sortWithinPartitions("is_query", "vec_id")
            .mapInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        )

    index = materialize(
        assign_shards(vectors.withColumn("floor", F.lit(-math.inf)), "indexed")
    )
    home_hits = search_shards(
        assign_shards(queries.withColumn("floor", F.lit(-math.inf)), "at_home")
    )
    home_hits = materialize(_rank_top_k(home_hits, k))
    min_scores = (
        home_hits.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    fanout = assign_shards(
        queries.join(min_scores, "vec_id", "left").fillna(-math.inf, "floor"), "abroad"
    )
    return _rank_top_k(home_hits.drop("rank").union(search_shards(fanout)), k)


def _squared_norm() -> Column:
    return F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    has_valid_norm = _squared_norm().between(math.ulp(0), np.finfo(float).max)
    valid = (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(has_valid_norm)
        .dropna()
    )
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_AT_ONCE):
            yield batch[start : start + _QUERIES_AT_ONCE]


def _fit_cells(
    vectors: DataFrame,
    n_vectors: int,
    space: _ProjectionSpace,
    settings: SearchSettings,
) -> KdTree:
    def project(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            yield pa.record_batch(
                {"value": space.vectors(batch, False).projections.ravel()}
            )

    max_cells = n_parts(settings.max_sample, _SAMPLE_PER_CELL)
    n_cells = min(n_parts(n_vectors, settings.cell_size), max_cells)
    modulus = n_parts(n_vectors, n_cells * _SAMPLE_PER_CELL)
    sample = vectors.filter(F.xxhash64("vec_id") % modulus == 0).mapInArrow(
        project, "value DOUBLE"
    )
    points = sample.toArrow()["value"].to_numpy().reshape(-1, settings.n_projections)
    return KdTree.fit(points, n_cells)


def _route_to_shards(
    batches: Batches, role: str, space: _ProjectionSpace, cells: KdTree, per_cell: int
) -> Batches:
    """Route each vector to one shard of its cell, or each query to all its target cells' shards."""
    is_query = role != "indexed"
    for batch in _split_batches(batches):
        vectors = space.vectors(batch, is_query)
        rows = np.arange(len(batch))
        targets = cells.leaves_of(vectors.projections)
        if role == "abroad":
            sq_radii = space.squared_reach(vectors, batch["floor"].to_numpy())
            in_radius = cells.squared_gaps(vectors.projections) <= sq_radii[:, None]
            in_radius[rows, targets] = False
            rows, targets = np.nonzero(in_radius)
        for salt in (
            range(per_cell)
            if is_query
            else [(mix64(vectors.ids) % per_cell).astype(int)]
        ):
            shards = (targets * per_cell + salt).astype(np.int32)
            for start in range(0, len(rows), _COPIES_AT_ONCE):
                chunk = slice(start, start + _COPIES_AT_ONCE)
                routed = batch.select(["vec_id", "floor", "embedding"]).take(
                    rows[chunk]
                )
                routed = routed.add_column(
                    0, "is_query", np.full(len(routed), is_query)
                )
                yield routed.add_column(0, "shard", shards[chunk])


def _search_shard(
    batches: Batches, space: _ProjectionSpace, k: int, leaf_size: int
) -> Batches:
    """Index the shard's vectors (sorted first), then stream query batches through the index."""
    index = None
    for (is_query,), group in iter_sorted_groups(batches, "is_query"):
        if not is_query:
            index = _ShardIndex(space, pa.concat_batches(list(group)), k, leaf_size)
        elif index:
            yield from map(index.search, _split_batches(group))


class _ShardIndex:
    """The lower levels of the kd-tree for one shard, with its vectors sorted by leaf."""

    def __init__(
        self, space: _ProjectionSpace, batch: pa.RecordBatch, k: int, leaf_size: int
    ):
        self._space, self._k = space, k
        vectors = space.vectors(batch, as_queries=False)
        # Among identical vectors, only the first k + 1 can appear in any query's top k.
        as_bytes = vectors.values.view(f"V{vectors.values[0].nbytes}").ravel()
        group_ids = np.unique(as_bytes, return_inverse=True)[1]
        rows = np.argsort(group_ids, kind="stable")[
            concat_ranges(0, np.bincount(group_ids)) <= k
        ]
        self._tree = KdTree.fit(
            vectors.projections[rows], n_parts(len(rows), leaf_size)
        )
        leaves = self._tree.leaves_of(vectors.projections[rows])
        self._offsets = lengths_to_offsets(
            np.bincount(leaves, minlength=len(self._tree))
        )
        rows = rows[np.argsort(leaves, kind="stable")]
        self._ids = vectors.ids[rows]
        self._values = vectors.values[rows]

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Search leaves nearest first, twice as many each step, until the termination test holds."""
        queries = self._space.vectors(batch, True)
        min_scores = batch["floor"].to_numpy().copy()
        sq_dists = self._tree.squared_gaps(queries.projections)
        steps = np.frexp(sq_dists.argsort(axis=1, kind="stable").argsort(axis=1))[1]
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for step in range(steps.max() + 1):
            to_visit = (steps == step) & (
                sq_dists <= self._space.squared_reach(queries, min_scores)[:, None]
            )
            hits = [
                self._verify(
                    leaf, queries, np.flatnonzero(to_visit[:, leaf]), min_scores
                )
                for leaf in np.flatnonzero(to_visit.any(axis=0))
            ]
            query_idx, ids, scores = map(np.concatenate, zip(best, *hits))
            order = np.lexsort([ids, -scores, query_idx])
            ranks = concat_ranges(1, np.diff(run_offsets(query_idx[order])))
            kth = order[ranks == self._k]
            top_k = order[ranks <= self._k]
            min_scores[query_idx[kth]] = scores[kth]
            best = query_idx[top_k], ids[top_k], scores[top_k]
        query_idx, ids, scores = best
        return pa.record_batch(
            {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _verify(
        self,
        leaf: int,
        queries: _Vectors,
        query_idx: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaf's query-vector pairs that meet the query's minimum score.

        Matrix multiplication can round identical rows differently, so pairs are rescored one by one.
        """
        rows = slice(*self._offsets[leaf : leaf + 2])
        query_vecs = queries.values[query_idx]
        tol = (
            _ROUNDING_TOLERANCE * self._space.max_norm * np.abs(query_vecs).sum(axis=1)
        )
        i, j = np.nonzero(
            query_vecs @ self._values[rows].T >= (min_scores[query_idx] - tol)[:, None]
        )
        ids = self._ids[rows][j]
        scores = (query_vecs[i] * self._values[rows][j]).sum(axis=1)
        is_hit = (ids != queries.ids[query_idx[i]]) & (
            scores >= min_scores[query_idx[i]]
        )
        return query_idx[i[is_hit]], ids[is_hit], scores[is_hit]
