"""Connected components of a graph of documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.llm.tasks import Batches, coalesce_batches, n_parts
from spanloom.operators.graph import Graph, connected_components
from spanloom.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 1_000_000


def link_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with its component's minimum id as ``class_id``.

    ``edges`` has two id columns. Each task first contracts a bounded number of edges to star
    graphs. If there is more than one task, the stars are contracted further across the cluster.
    """
    edges, n_edges = materialize_with_count(edges.toDF("first", "second"))
    n_tasks = n_parts(n_edges, edges_per_task)
    stars = edges.repartition(n_tasks).mapInArrow(
        _contract_to_stars, "doc_id BIGINT, class_id BIGINT"
    )
    if n_tasks > 1:
        graph = Graph.from_edges(stars.withColumn("weight", F.lit(1)))
        stars = connected_components(graph).select("node", "group").toDF(*stars.columns)
    return materialize(stars)


def _contract_to_stars(batches: Batches) -> Batches:
    """Run union-find with path compression, rooting each component at its minimum id."""
    for edges in coalesce_batches(batches):
        endpoints = np.stack([edges["first"].to_numpy(), edges["second"].to_numpy()])
        doc_ids, endpoints = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(doc_ids))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"doc_id": doc_ids, "class_id": doc_ids[root]})
