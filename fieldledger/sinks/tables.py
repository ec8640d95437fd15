"""A Parquet table that supports atomic upserts by key.

Plain Spark has no ``MERGE`` for Parquet. If a table format that supports it is available, only this
class needs to be replaced.
"""

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger import storage
from fieldledger.errors import IncompleteOutputError
from fieldledger.operators.joins import spread_join
from fieldledger.operators.ordering import latest_per_key
from fieldledger.operators.sizes import fits_broadcast, estimate_input_bytes
from fieldledger.session import default_settings

MAX_LAYERS = 16

# Large layers are hash-bucketed by key into at most MAX_BUCKETS buckets of roughly BUCKET_BYTES each.
BUCKET_BYTES, MAX_BUCKETS = 32 * 1024**2, 2**16

# Partitions below this size are better coalesced, so they are not reused as buckets.
MIN_PARTITION_BYTES = 1024**2

_BUCKET_COLUMN = "key_bucket"

# Name prefix for layers whose buckets match the partitions of a shuffle by key.
_SHUFFLED_MARKER = "shuffled_"

# Without this, Spark sorts each task's rows by bucket even when they all belong to the same one.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class KeyedTable:
    """A merge-on-read table: a base layer plus one delta layer per upsert, holding only the changed keys.

    Each write goes to a new directory and takes effect when its versioned commit file is renamed into
    place in ``commits``, so an interrupted write leaves the table unchanged. The newest layers are
    compacted once ``max_layers`` is exceeded. Concurrent writers are not supported.

    Opening the table ``as_of`` an earlier version continues from that version and ignores later writes.
    This lets one table's commit act as the commit point for other tables too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_layers: int = MAX_LAYERS,
        as_of: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_layers = max_layers
        commits = [
            name
            for name in storage.list_names(spark, f"{path}/commits")
            if name.endswith(".json")
        ]
        self._newest = int(commits[-1].removesuffix(".json")) if commits else 0
        commit = storage.read_record(
            spark, self._commit_path(self._newest if as_of is None else as_of)
        )
        self._commit = commit or {"version": 0, "layers": [], "notes": {}}

    @property
    def version(self) -> int:
        """The current commit version, or 0 if there is none."""
        return self._commit["version"]

    @property
    def notes(self) -> dict:
        """Custom commit metadata, with the latest value recorded for each key."""
        return self._commit["notes"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        if not self.version:
            raise IncompleteOutputError(f"nothing has been stored in {self.path}")
        return self._combine([self._scan(layer) for layer in self._commit["layers"]])

    def read_for(self, updates_df: DataFrame) -> DataFrame | None:
        """Return a superset of the current rows with a key in ``updates_df``, or ``None`` before the first write.

        Only the buckets for those keys are scanned. If the keys are small enough to broadcast, a semi
        join also filters the scan so that other rows in those buckets are never shuffled.
        """
        if not self.version:
            return None
        key_hash = self._key_hash(self._schema)
        key_hashes_df = updates_df.select(key_hash.alias("_wanted"))
        buckets = {
            hash_fn: self._buckets_of(updates_df, hash_fn)
            for hash_fn in set(map(_get_hash_function, self._commit["layers"]))
        }
        layer_dfs = [
            self._scan(layer, buckets[_get_hash_function(layer)])
            for layer in self._commit["layers"]
        ]
        if fits_broadcast(key_hashes_df):
            layer_dfs = [
                df.join(key_hashes_df.distinct(), key_hash == F.col("_wanted"), "semi")
                for df in layer_dfs
            ]
        return self._combine(layer_dfs)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``. Duplicate keys are allowed."""
        self._record([self._write(rows)], rows.schema, notes)

    def upsert(self, rows: DataFrame, *, key_partitions: int = 1, **notes) -> DataFrame:
        """Upsert ``rows`` (one per key), replacing all existing rows with those keys. Return the rows as written.

        If ``rows`` is large and already shuffled by key into ``key_partitions`` partitions, they are reused as buckets.
        """
        schema = self._schema if self.version else rows.schema
        layers = [
            *self._commit["layers"],
            self._write(rows.select(*schema.names), key_partitions),
        ]
        self._record(
            self._fold(layers) if len(layers) > self.max_layers else layers,
            schema,
            notes,
        )
        return self._scan(layers[-1])

    def unused_folders(self) -> list[str]:
        """List layer directories not referenced by the current version, for a retention job to delete."""
        layers = storage.list_names(self.spark, f"{self.path}/layers")
        return [
            self._folder(layer)
            for layer in layers
            if layer not in self._commit["layers"]
        ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._commit["schema"])

    def _folder(self, layer: str) -> str:
        return f"{self.path}/layers/{layer}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _key_hash(
        self, schema: StructType, hash_fn: Callable[..., Column] = F.xxhash64
    ) -> Column:
        return hash_fn(*(F.col(name).cast(schema[name].dataType) for name in self.keys))

    def _buckets_of(
        self, updates_df: DataFrame, hash_fn: Callable[..., Column]
    ) -> list[int]:
        """Return bucket IDs for the update keys, modulo the LCM of the bucket counts of layers using ``hash_fn``."""
        num_buckets = math.lcm(
            *(
                _parse_bucket_count(layer)
                for layer in self._commit["layers"]
                if _get_hash_function(layer) is hash_fn
            )
        )
        buckets_df = updates_df.select(
            F.pmod(self._key_hash(self._schema, hash_fn), F.lit(num_buckets))
        ).distinct()
        return [bucket for (bucket,) in buckets_df.collect()] if num_buckets > 1 else []

    def _scan(self, layer: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a layer, optionally pruned to ``buckets``, which may be based on any multiple of its bucket count."""
        reader = self.spark.read.schema(self._schema)
        layer_path = self._folder(layer)
        num_buckets = _parse_bucket_count(layer)
        if buckets is None or num_buckets == 1:
            return reader.parquet(layer_path, recursiveFileLookup=True)
        bucket_dirs = {
            f"{_BUCKET_COLUMN}={bucket % num_buckets}" for bucket in buckets
        } & set(storage.list_names(self.spark, layer_path))
        return reader.parquet(*(f"{layer_path}/{name}" for name in sorted(bucket_dirs)))

    def _write(self, rows: DataFrame, key_partitions: int = 1) -> str:
        """Write a layer and return its name. Large layers are rewritten in buckets unless partitions can be reused."""
        if key_partitions > 1 and estimate_input_bytes(rows) >= max(
            BUCKET_BYTES, key_partitions * MIN_PARTITION_BYTES
        ):
            return self._write_partitions(rows, key_partitions)
        layer_id = uuid.uuid4().hex
        rows.write.parquet(self._folder(layer_id))
        num_buckets = min(
            2
            ** (
                storage.get_folder_size(self.spark, self._folder(layer_id))
                // BUCKET_BYTES
            ).bit_length(),
            MAX_BUCKETS,
        )
        if num_buckets == 1:
            return layer_id
        unbucketed_df = self.spark.read.schema(rows.schema).parquet(
            self._folder(layer_id)
        )
        bucketed_df = unbucketed_df.withColumn(
            _BUCKET_COLUMN, F.pmod(self._key_hash(rows.schema), F.lit(num_buckets))
        )
        bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(self._folder(f"{layer_id}-{num_buckets}"))
        filesystem, hadoop_path = storage.locate(self.spark, self._folder(layer_id))
        filesystem.delete(hadoop_path, True)
        return f"{layer_id}-{num_buckets}"

    def _write_partitions(self, rows: DataFrame, num_buckets: int) -> str:
        """Write ``rows`` bucketed by Spark's shuffle hash, so that each task writes one bucket."""
        layer = f"{_SHUFFLED_MARKER}{uuid.uuid4().hex}-{num_buckets}"
        bucketed_df = rows.withColumn(
            _BUCKET_COLUMN,
            F.pmod(
                self._key_hash(rows.schema, _get_hash_function(layer)),
                F.lit(num_buckets),
            ),
        )
        with default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(self._folder(layer))
        return layer

    def _record(self, layers: list[str], schema: StructType, notes: dict) -> None:
        version = self._newest + 1
        commit = {
            "version": version,
            "layers": layers,
            "notes": self.notes | notes,
            "schema": schema.jsonValue(),
        }
        temp_path = f"{self.path}/commits/{layers[-1]}.draft"
        storage.write_record(self.spark, temp_path, commit)
        storage.move(self.spark, temp_path, self._commit_path(version))
        self._commit, self._newest = commit, version

    def _fold(self, layers: list[str]) -> list[str]:
        """Compact the newest layers into one.

        Start at the oldest layer that is no larger than all newer ones combined, or else merge just
        the last two, so that a large base is rarely rewritten.
        """
        sizes = [
            storage.get_folder_size(self.spark, self._folder(layer)) for layer in layers
        ]
        start = next(
            (i for i in range(len(layers) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(layers) - 2,
        )
        return [
            *layers[:start],
            self._write(self._combine([self._scan(layer) for layer in layers[start:]])),
        ]

    def _combine(self, layer_dfs: list[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)),
        )
        # Wrap the keys in a struct to make the join null-safe.
        join_key = F.struct(*self.keys).alias("_key")
        unchanged_df = spread_join(
            base_df.select("*", join_key), changes_df.select(join_key), "_key", "anti"
        )
        latest_df = (
            latest_per_key(changes_df, self.keys, ["_layer"])
            if len(delta_dfs) > 1
            else changes_df
        )
        return unchanged_df.select(*base_df.columns).union(
            latest_df.select(*base_df.columns)
        )


class KeyedLog(KeyedTable):
    """A keyed table that appends new rows instead of replacing rows with the same key."""

    def _combine(self, layer_dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, layer_dfs)


def _get_hash_function(layer: str) -> Callable[..., Column]:
    """Return the hash function used to bucket a layer. ``F.hash`` matches Spark's shuffle partitioning."""
    return F.hash if layer.startswith(_SHUFFLED_MARKER) else F.xxhash64


def _parse_bucket_count(layer: str) -> int:
    """Parse the bucket count from the layer name's suffix, defaulting to 1 for unbucketed layers."""
    return int(layer.partition("-")[2] or 1)
