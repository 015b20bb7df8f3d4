"""Crash-safe output tables that support overwrite, append and upsert.

Plain Parquet has no merge, and overwriting a directory deletes the old rows before the new ones are
durable. So each write goes to a new *layer* directory and is visible only once a commit file lists
it. An interrupted write leaves the table at its last commit, and nothing is ever deleted::

    rows/layer=000000002-9f3a01bc/...   the rows of one write
    keys/layer=000000002-9f3a01bc/...   for an upsert, the keys whose older rows it supersedes
    commits/000000002                   the active layers and recent tags after that write
    latest                              the last commit number, cached to avoid searching for it

Write cost scales with the incoming data, not with the table's size or history: only the last commit
is read, and every few layers of one *tier* are compacted into one layer of the next. Concurrent
writers are not supported.
"""

import json
import operator
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom.operators.layout import salted_join
from spanloom.sources import folders

LAYERS_PER_MERGE = 8
MAX_RETAINED_TAGS = 32
# Number of buckets per layer of a bucketed table, indexed by tier.
BUCKETS_PER_TIER = (1, 8, 64, 512)


class Layer(NamedTuple):
    name: str
    tier: int
    has_rows: bool
    has_keys: bool = False

    @property
    def n_buckets(self) -> int:
        return BUCKETS_PER_TIER[min(self.tier, len(BUCKETS_PER_TIER) - 1)]


class Commit(NamedTuple):
    number: int
    layers: list[Layer]
    tags: list[str]


@dataclass(frozen=True)
class OutputTable:
    """A table at ``path``. A write is skipped if a recent commit has the same idempotency ``tag``.

    A ``bucketed`` table hash-partitions its compacted layers by key, so ``look_up`` can prune them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    many_rows_per_key: bool = False
    bucketed: bool = False
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return folders.exists(self.spark, self._commit_path(1))

    def has(self, tag: str) -> bool:
        """Return whether one of the last ``MAX_RETAINED_TAGS`` tagged writes used ``tag``."""
        return tag in self.last_commit().tags

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 before the first write."""
        if not self.exists():
            return Commit(0, [], [])
        try:
            number = int(folders.read_file(self.spark, f"{self.path}/latest"))
        except (Py4JJavaError, ValueError):
            # A crash can leave the pointer missing or truncated. The commit log is authoritative.
            number = 1
        while folders.exists(self.spark, self._commit_path(number + 1)):
            number += 1
        layers, tags = json.loads(
            folders.read_file(self.spark, self._commit_path(number))
        )
        return Commit(number, [Layer(*layer) for layer in layers], tags)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._rows(self.last_commit().layers)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table that match ``keys``, scanning only their buckets."""
        keys = keys.select(*self.key)
        buckets = [
            row[0]
            for row in keys.select(self._bucket(BUCKETS_PER_TIER[-1]))
            .distinct()
            .collect()
        ]
        df = self._rows(self.last_commit().layers, buckets)
        return df.join(keys.distinct(), list(self.key), "left_semi").select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, tag: str = "") -> "OutputTable":
        """Overwrite the table with ``df``."""
        commit = self.last_commit()
        if tag not in commit.tags:
            self._commit(commit, [self._write_rows(commit, df)], tag)
        return self

    def append(self, df: DataFrame, tag: str = "") -> "OutputTable":
        """Append ``df`` to the table."""
        commit = self.last_commit()
        if tag not in commit.tags:
            self._add(commit, self._write_rows(commit, df), tag)
        return self

    def upsert(
        self, df: DataFrame, tag: str = "", keys: DataFrame | None = None
    ) -> "OutputTable":
        """Replace all rows matching ``keys`` with ``df``. ``keys`` defaults to those in ``df``."""
        commit = self.last_commit()
        if tag not in commit.tags:
            layer = self._write_rows(commit, df)
            keys = self._rows([layer]) if keys is None else keys
            self._add(
                commit, self._with_keys(layer, keys) if commit.layers else layer, tag
            )
        return self

    def compact(self) -> "OutputTable":
        """Rewrite the table as one layer."""
        return self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned layer paths, safe to delete while no job uses the table."""
        active_dirs = {f"layer={layer.name}" for layer in self.last_commit().layers}
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in ("rows", "keys")
            for name in folders.list_folder(self.spark, f"{self.path}/{subdir}")
            if name not in active_dirs
        ]

    def _add(self, commit: Commit, layer: Layer, tag: str) -> None:
        """Commit a new layer and compact full tiers, skipping the potentially huge base layer."""
        commit = self._commit(commit, [*commit.layers, layer], tag)
        while True:
            older, newest = (
                commit.layers[:-LAYERS_PER_MERGE],
                commit.layers[-LAYERS_PER_MERGE:],
            )
            if not older or newest[0].tier > newest[-1].tier:
                return
            merged = self._write_rows(commit, self._rows(newest), newest[-1].tier + 1)
            if upsert_layers := [layer for layer in newest if layer.has_keys]:
                merged = self._with_keys(
                    merged, self._scan("keys", upsert_layers, self.key)
                )
            commit = self._commit(commit, [*older, merged], "")

    def _commit(self, parent: Commit, layers: list[Layer], tag: str) -> Commit:
        tags = [*parent.tags, tag][-MAX_RETAINED_TAGS:] if tag else parent.tags
        number = parent.number + 1
        folders.create_file(
            self.spark, self._commit_path(number), json.dumps([layers, tags])
        )
        folders.write_file(self.spark, f"{self.path}/latest", str(number))
        return Commit(number, layers, tags)

    def _write_rows(self, parent: Commit, df: DataFrame, tier: int = 0) -> Layer:
        layer = Layer(f"{parent.number + 1:09d}-{uuid.uuid4().hex[:8]}", tier, False)
        return layer._replace(
            has_rows=self._write("rows", layer, df.select(*self.schema.names))
        )

    def _with_keys(self, layer: Layer, keys: DataFrame) -> Layer:
        distinct_keys = keys.select(*self.key).distinct()
        return layer._replace(has_keys=self._write("keys", layer, distinct_keys))

    def _write(self, subdir: str, layer: Layer, df: DataFrame) -> bool:
        """Write a layer's rows or keys, and return whether there are any files to read."""
        path = self._folder(subdir, layer)
        partition_cols = self.partition_by if subdir == "rows" else ()
        if self.bucketed:
            df = df.withColumn("bucket", self._bucket(layer.n_buckets))
            partition_cols = (*partition_cols, "bucket")
            df = df.hint("rebalance", "bucket") if layer.tier else df
        df.write.partitionBy(*partition_cols).save(path, self.file_format, lineSep="\n")
        return not partition_cols or folders.has_partitions(self.spark, path)

    def _rows(self, layers: list[Layer], buckets: list[int] | None = None) -> DataFrame:
        data_layers = [layer for layer in layers if layer.has_rows]
        df = self._scan("rows", data_layers, self.schema.names, buckets)
        if upsert_layers := [layer for layer in layers[1:] if layer.has_keys]:
            keys = self._scan("keys", upsert_layers, self.key, buckets)
            latest_upserts = keys.groupBy(*self.key).agg(
                F.max("layer").alias("replaced_in")
            )
            if self.many_rows_per_key:
                df = salted_join(df, latest_upserts, self.key, "left")
            else:
                df = df.join(latest_upserts, list(self.key), "left")
            df = df.filter(F.col("layer") >= F.coalesce("replaced_in", "layer"))
        return df.select(*self.schema.names)

    def _scan(
        self,
        subdir: str,
        layers: list[Layer],
        columns: Sequence[str],
        buckets: list[int] | None = None,
    ) -> DataFrame:
        schema = StructType([self.schema[name] for name in columns]).add(
            "layer", "string"
        )
        if not layers:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        paths = [self._folder(subdir, layer) for layer in layers]
        base_path = f"{self.path}/{subdir}"
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=base_path, lineSep="\n"
        )
        if buckets is not None:
            partition_filters = (
                (F.col("layer") == layer.name)
                & F.col("bucket").isin({bucket % layer.n_buckets for bucket in buckets})
                for layer in layers
            )
            df = df.filter(reduce(operator.or_, partition_filters))
        # Spark reads empty-string partition values back as null.
        return df.fillna("", list(self.partition_by) if subdir == "rows" else [])

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets))

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:09d}"

    def _folder(self, subdir: str, layer: Layer) -> str:
        return f"{self.path}/{subdir}/layer={layer.name}"
