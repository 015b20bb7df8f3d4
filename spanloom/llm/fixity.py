"""A fixity audit of replicated WARC archives using Merkle trees.

Each replica is read once and hashed bottom-up: records, increasingly wide offset ranges, files,
hash buckets of files (the ``shelf`` column), and finally the root. No node has more than a few
thousand children. The audit compares the roots and descends only into branches that differ, so its
cost scales with the amount of corruption rather than the size of the archive.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.llm.tasks import Batches
from spanloom.llm.warc import Archive, read_warc_spans
from spanloom.operators.layout import spread
from spanloom.operators.operands import union_by_name
from spanloom.scratch import materialize

# A node at depth d is keyed by its replica and the first d of these columns.
MERKLE_PATH_COLUMNS = ("shelf", "file", "region", "span", "offset")
N_SHELVES, REGION_BITS, SPAN_BITS = 4_096, 24, 16

_LEAVES_PER_BATCH = 10_000
_LEAF_SCHEMA = (
    "replica STRING, file STRING, offset BIGINT, length BIGINT, digest BINARY, is_sound BOOLEAN, "
    "record_id STRING, target_uri STRING"
)


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees of ``replicas``, stored as one DataFrame of nodes per depth, roots first."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls, spark: SparkSession, replica_dirs: Mapping[str, str]
    ) -> "MerkleForest":
        """Build a tree from each replica's archive directory. An empty replica has no tree."""
        offset = F.col("offset")
        path_columns = {
            "shelf": F.pmod(F.xxhash64("file"), F.lit(N_SHELVES)),
            "region": F.shiftright(offset, REGION_BITS),
            "span": F.shiftright(offset, SPAN_BITS),
        }
        levels = [
            materialize(_read_leaves(spark, replica_dirs).withColumns(path_columns))
        ]
        for depth in reversed(range(len(MERKLE_PATH_COLUMNS))):
            parents = (
                levels[0]
                .groupBy("replica", *MERKLE_PATH_COLUMNS[:depth])
                .agg(_node_digest(MERKLE_PATH_COLUMNS[depth]))
            )
            levels.insert(0, materialize(parents))
        return cls(sorted(replica_dirs), levels)

    def roots(self) -> DataFrame:
        """Return each ``replica`` with the root ``digest`` of all its bytes and file names."""
        return self.levels[0]

    def descent(self) -> list[DataFrame]:
        """Return the nodes compared at each depth: the roots, then children of mismatched nodes."""
        compared = [self.roots()]
        for depth, level in enumerate(self.levels[1:]):
            mismatches = materialize(self._mismatches(compared[-1], depth))
            if mismatches.isEmpty():
                return compared + [level.limit(0) for level in self.levels[depth + 1 :]]
            parent_keys = list(MERKLE_PATH_COLUMNS[:depth])
            compared.append(
                level.join(mismatches, parent_keys, "left_semi")
                if parent_keys
                else level
            )
        return compared

    def audit(self) -> DataFrame:
        """Return one row for each replica that fails the audit at a ``file`` and ``offset``.

        The *consensus* record at a location is the valid one held by the most replicas.
        ``finding`` is one of:

        * ``damaged``: the replica's bytes at that location are not a valid record;
        * ``missing``: a record starts there in another replica, but not in this one;
        * ``moved``: as for ``missing``, but the replica has that record elsewhere in the file;
        * ``altered``: the replica has a valid record that differs from the consensus;
        * ``disputed``: the replica has a valid record, but the vote is tied.

        ``length`` is the length of the replica's own bytes, if any. ``record_id`` and
        ``target_uri`` come from the top-ranked valid record, and ``repair_from`` is the first
        replica with the consensus record, if there is one. Replicas that are all identical produce
        no rows, even if they share the same corruption or are all empty.
        """
        leaves = materialize(self.descent()[-1])
        copies = F.collect_list(F.struct(*leaves.drop(*MERKLE_PATH_COLUMNS).columns))
        mismatches = (
            self._mismatches(leaves, len(MERKLE_PATH_COLUMNS), copies.alias("copies"))
            .select(
                "file",
                "offset",
                "copies",
                _rank_copies_by_votes(F.col("copies")).alias("sound"),
            )
            .withColumn("replica", F.explode(F.lit(list(self.replicas))))
            .withColumn("digest", F.get("sound", 0)["digest"])
        )
        digest_lookup = leaves.select(
            "replica", "file", "digest", F.lit(True).alias("is_elsewhere")
        )
        return _build_findings(
            mismatches.join(
                digest_lookup.distinct(), ["replica", "file", "digest"], "left"
            )
        )

    def _mismatches(
        self, nodes: DataFrame, depth: int, *extra_aggs: Column
    ) -> DataFrame:
        differs = (F.min("digest") != F.max("digest")) | (
            F.count("*") < len(self.replicas)
        )
        return (
            nodes.groupBy(*MERKLE_PATH_COLUMNS[:depth])
            .agg(differs.alias("differs"), *extra_aggs)
            .where("differs")
        )


def _read_leaves(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    archives = {
        name: Archive.at(spark, directory) for name, directory in replica_dirs.items()
    }
    uris = {name: archives[name].uri for name in archives}
    schema = StructType.fromDDL(_LEAF_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        leaves = (
            (row["replica"], row["file"], *warc_span)
            for batch in batches
            for row in batch.to_pylist()
            for warc_span in read_warc_spans(f"{uris[row['replica']]}/{row['file']}")
        )
        while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    files = union_by_name(
        archives[name].files(spark).withColumn("replica", F.lit(name)) for name in uris
    )
    return spread(files, "replica", "file").mapInArrow(read_partition, schema)


def _node_digest(child_key: str) -> Column:
    """Hash a node's sorted child keys and digests, prefixed with byte 1 (leaves use byte 0)."""
    children = F.sort_array(F.collect_list(F.struct(child_key, "digest")))
    return F.unhex(F.sha2(F.concat(F.lit("\x01"), F.to_json(children)), 256)).alias(
        "digest"
    )


def _rank_copies_by_votes(copies: Column) -> Column:
    """Return the valid copies with negated vote counts, so the most common copy sorts first."""

    def with_votes(copy: Column) -> Column:
        votes = F.size(
            F.filter(copies, lambda other: other["digest"] == copy["digest"])
        )
        fields = ("replica", "digest", "record_id", "target_uri")
        return F.struct(
            (-votes).alias("standing"), *(copy[name].alias(name) for name in fields)
        )

    return F.sort_array(
        F.transform(F.filter(copies, lambda copy: copy["is_sound"]), with_votes)
    )


def _build_findings(mismatches: DataFrame) -> DataFrame:
    top_copy = F.get("sound", 0)
    replica_copy = F.get(
        F.filter("copies", lambda copy: copy["replica"] == F.col("replica")), 0
    )
    conflicting_copies = F.filter(
        "sound", lambda copy: copy["digest"] != F.col("digest")
    )
    is_tie = F.exists(
        conflicting_copies, lambda copy: copy["standing"] == top_copy["standing"]
    )
    finding = (
        F.when(~replica_copy["is_sound"], "damaged")
        .when(top_copy.isNull(), None)
        .when(
            replica_copy.isNull(),
            F.nvl2("is_elsewhere", F.lit("moved"), F.lit("missing")),
        )
        .when(is_tie, "disputed")
        .when(replica_copy["digest"] != F.col("digest"), "altered")
    )
    return mismatches.select(
        "replica",
        "file",
        "offset",
        replica_copy["length"].alias("length"),
        finding.alias("finding"),
        top_copy["record_id"].alias("record_id"),
        top_copy["target_uri"].alias("target_uri"),
        F.when(~is_tie, top_copy["replica"]).alias("repair_from"),
    ).where(F.col("finding").isNotNull())
