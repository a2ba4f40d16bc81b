"""Upserts on plain Parquet directories, with cost proportional to the change, not the history."""

import math
import uuid
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tapewick.schemas import struct
from tapewick.session import use_concurrent_writers
from tapewick.sources import files
from tapewick.sources.batches import ProgressLog

# Maps each partition to its layer directories, ordered from oldest to newest.
_PartitionLayers = dict[str, list[str]]


class KeyedTable:
    """A single-writer, merge-on-read table where a new row replaces all earlier rows with its key.

    ``partition`` is a short string or number derived from the keys, such as a date. An upsert
    adds a layer to each affected partition, and only partitions with more than ``compact_after``
    layers are compacted into a snapshot. Every write goes to a new directory and is committed
    once a manifest references it, so a failed write is never visible.

    A directory expires when none of the last ``kept_writes`` manifests references it. The writer
    deletes expired directories that it created; ``expired`` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column | None = None,
        compact_after: int = 16,
        kept_writes: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.partition = (F.lit("all") if partition is None else partition).cast(
            "string"
        )
        self.compact_after = compact_after
        self.kept_writes = max(kept_writes, 2)
        self._manifests = ProgressLog(spark, f"{path}/manifests")
        # Maps each path written by this instance to the last commit step that referenced it.
        self._own_paths: dict[str, int] = {}

    @staticmethod
    def stored_schema(spark: SparkSession, path: str) -> StructType | None:
        """Return the schema of the latest commit, or None if there is no table at ``path``."""
        manifest = _read_latest_manifest(spark, path)
        return StructType.fromJson(manifest["schema"]) if manifest else None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return self._last().get("version")

    def next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        latest = self._last()
        version = self.next_version()
        self._commit(
            latest, version, self._write("snapshots", rows, version), changes=None
        )

    def upsert(
        self, rows: DataFrame, version: int, removed: Column | None = None
    ) -> None:
        """Upsert ``rows`` as ``version``; only the latest version may be retried.

        ``rows`` must be unique by key. Rows where ``removed`` is true delete their key instead.
        """
        latest = self._last()
        if latest and version < latest["version"]:
            raise ValueError(
                f"{self.path} is past version {version}; is this another job's table?"
            )
        if latest and version == latest["version"] and latest["changes"] is None:
            raise ValueError(
                f"{self.path} was replaced as version {version}; use a later one"
            )
        base_layers = self._manifest(latest, before=version).get("layers", {})
        changes = self._write("changes", rows, version, removed)
        updated = {
            name: base_layers.get(name, []) + layer for name, layer in changes.items()
        }
        if to_compact := [
            layers for layers in updated.values() if len(layers) > self.compact_after
        ]:
            updated |= {
                name: [] for name, layers in updated.items() if layers in to_compact
            }
            updated |= self._write("snapshots", self._resolved(to_compact), version)
        self._commit(latest, version, base_layers | updated, changes)

    def changed_by(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, which must still be retained."""
        changes = self._manifest(self._last(), before=version + 1)["changes"]
        if changes is None:
            raise ValueError(
                f"{self.path} was replaced as a whole in version {version}"
            )
        return self._resolved(list(changes.values()))

    def read(
        self,
        before: float = math.inf,
        among: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, or time travel to just before a recent version.

        With ``among``, only that DataFrame's keys are merged and other partitions are pruned.
        Pass ``partitions`` if they are already known to skip the extra scan that finds them.
        """
        layers = self._manifest(self._last(), before).get("layers", {})
        if partitions is None and among is not None and len(layers) > 1:
            partitions = {
                name for (name,) in among.select(self.partition).distinct().collect()
            }
        selected_partitions = [
            name for name in layers if partitions is None or name in partitions
        ]
        return self._resolved([layers[name] for name in selected_partitions], among)

    def expired(self) -> list[str]:
        """List directories no retained manifest references; safe to delete while no job writes."""
        last_step = self._last().get("step", -1)
        retained = map(
            self._manifests.get,
            range(max(last_step + 1 - self.kept_writes, 0), last_step + 1),
        )
        referenced = {
            dir_path
            for manifest in retained
            for dir_path in _get_manifest_dirs(manifest)
        }
        stored_dirs = files.glob_paths(
            self.spark, f"{self.path}/{{changes,snapshots}}/*/part=*"
        )
        return [
            path
            for path in stored_dirs
            if "/".join(path.split("/")[-3:]) not in referenced
        ]

    def _resolved(
        self, partitions: list[list[str]], among: DataFrame | None = None
    ) -> DataFrame:
        """Merge the layers of the given partitions. Single-layer partitions need no shuffle."""

        def read_layers(dirs: Collection[str]) -> DataFrame:
            schema = struct(*self.schema, _version=LongType(), _removed=BooleanType())
            if not dirs:
                return files.create_empty_df(self.spark, schema)
            df = self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{d}" for d in dirs)
            )
            return df if among is None else self._with_keys_of(df, among)

        single_layer_dirs = [layers[0] for layers in partitions if len(layers) == 1]
        multi_layer_dirs = [
            layer for layers in partitions if len(layers) > 1 for layer in layers
        ]
        dfs = (
            [read_layers(single_layer_dirs)]
            if single_layer_dirs or not multi_layer_dirs
            else []
        )
        if multi_layer_dirs:
            changes_df = read_layers(
                [d for d in multi_layer_dirs if d.startswith("changes")]
            )
            values = F.struct(
                *(name for name in changes_df.columns if name not in self.keys)
            )
            latest_df = changes_df.groupBy(*self.keys).agg(
                F.max_by(values, "_version").alias("row")
            )
            dfs.append(latest_df.select(*self.keys, "row.*"))
            if snapshot_dirs := [
                d for d in multi_layer_dirs if d.startswith("snapshots")
            ]:
                dfs.append(
                    self._without_keys_of(read_layers(snapshot_dirs), changes_df)
                )
        return (
            reduce(DataFrame.unionByName, dfs)
            .filter("NOT _removed")
            .select(self.schema.names)
        )

    def _without_keys_of(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.join(keys_df, self.keys, "left_anti")

    def _with_keys_of(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.join(keys_df.select(self.keys), self.keys, "left_semi")

    def _write(
        self,
        layer_type: str,
        rows: DataFrame,
        version: int,
        removed: Column | None = None,
    ) -> _PartitionLayers:
        batch_dir = f"{layer_type}/batch={version}-{uuid.uuid4().hex[:12]}"
        versioned_df = rows.select(
            *self.schema.names,
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if removed is None else removed).alias("_removed"),
            self.partition.alias("part"),
        )
        with use_concurrent_writers(rows.sparkSession):
            files.parquet_writer(versioned_df).partitionBy("part").save(
                f"{self.path}/{batch_dir}"
            )
        partition_dirs = files.glob_paths(self.spark, f"{self.path}/{batch_dir}/part=*")
        names = [path.rpartition("=")[2] for path in partition_dirs]
        self._own_paths |= dict.fromkeys(
            [batch_dir, *(f"{batch_dir}/part={n}" for n in names)], -1
        )
        return {name: [f"{batch_dir}/part={name}"] for name in names}

    def _commit(
        self,
        latest: dict,
        version: int,
        layers: _PartitionLayers,
        changes: _PartitionLayers | None,
    ) -> None:
        step = latest.get("step", -1) + 1
        manifest = {"version": version, "layers": layers, "changes": changes}
        self._manifests.record(step, schema=self.schema.jsonValue(), **manifest)
        # Retain the previous version's data no matter how often this version is retried.
        referenced = _get_manifest_dirs(manifest) | _get_manifest_dirs(
            self._manifest(latest, before=version)
        )
        referenced |= {dir_path.rpartition("/")[0] for dir_path in referenced}
        self._own_paths |= dict.fromkeys(referenced & self._own_paths.keys(), step)
        self._own_paths[self._manifests.file(step).removeprefix(f"{self.path}/")] = step
        for rel_path, last_referenced_step in list(self._own_paths.items()):
            if last_referenced_step <= step - self.kept_writes:
                filesystem, path = files.resolve_hadoop_path(
                    self.spark, f"{self.path}/{rel_path}"
                )
                filesystem.delete(path, True)
                del self._own_paths[rel_path]

    def _last(self) -> dict:
        return _read_latest_manifest(self.spark, self.path)

    def _manifest(self, manifest: dict, before: float) -> dict:
        """Search back from ``manifest`` for the latest manifest with a version below ``before``."""
        while manifest and manifest["version"] >= before:
            step = manifest["step"] - 1
            if not (manifest := self._manifests.get(step)) and step >= 0:
                raise ValueError(
                    f"{self.path} no longer holds the versions before {before}"
                )
        return manifest


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    manifest = ProgressLog(spark, f"{path}/manifests").last()
    if not manifest and files.has_glob_match(
        spark, f"{path}/{{changes/after-*,snapshots/*/part-*}}"
    ):
        raise ValueError(
            f"{path} has the unpartitioned layout of version 0.1; build it anew"
        )
    return manifest


def _get_manifest_dirs(manifest: dict) -> set[str]:
    layer_lists = [
        *manifest.get("layers", {}).values(),
        *(manifest.get("changes") or {}).values(),
    ]
    return {dir_path for layers in layer_lists for dir_path in layers}
