"""A keyed merge-on-read Parquet table whose upsert cost scales with the update, not the table.

Each upsert appends a *layer* containing only the changed keys, and reads take each key from the
newest layer that has it. Small layers are compacted periodically to keep reads cheap.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.plans.broadcasts import is_broadcastable
from thermofleet.plans.joins import null_safe_join
from thermofleet.plans.sieve import KeyBloomFilter
from thermofleet.plans.workspace import materialize
from thermofleet.sources.storage import Storage
from thermofleet.sources.versions import VersionLog

BUCKETS_CONFIG_KEY = "spark.thermofleet.tableBuckets"
MOST_LAYERS = 8

# Below this size, shuffling a layer is faster than building a Bloom filter for it.
LARGE_LAYER_BYTES = 4 * 2**20

_BUCKET, _LAYER = "_bucket", "_layer"
_MIN_BUCKETS = 8


class StoredTable:
    """A table in which an upsert replaces all rows that share their ``keys`` with an incoming row.

    Each layer is hash-partitioned into a fixed number of buckets by ``cluster_by`` and sorted by
    key. Rows with equal keys must have the same ``cluster_by`` value. Cluster by a value shared
    within an update, such as the week, so that it reads few buckets. Key matching is null-safe.
    Every update is atomic and can carry a ``step`` number so that a restarted job can skip it.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], cluster_by: Column
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._log = VersionLog(spark, path)
        default_buckets = max(spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
        configured_buckets = int(
            spark.conf.get(BUCKETS_CONFIG_KEY, None) or default_buckets
        )
        self._bucket_count = self._current("buckets") or configured_buckets
        self._bucket = F.pmod(F.xxhash64(cluster_by), F.lit(self._bucket_count))

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._log.current is not None

    def has_step(self, step: int) -> bool:
        """Return whether the update with this step number has been applied."""
        return any(start <= step <= end for start, end in self._current("steps") or [])

    def read(self, first_layer: int = 0) -> DataFrame:
        """Read a snapshot of the current rows from ``first_layer`` on, unaffected by later updates."""
        return read_layers(self._spark, self._log, first_layer)

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``join_keys`` (default: the table's keys).

        The scan is pruned to the buckets of ``rows`` and to the range of their first join key.
        For a large table, only candidate matches are shuffled.
        """
        join_keys = list(join_keys or self.keys)
        lookup_df = materialize(
            rows.select(*join_keys, self._bucket.alias(_BUCKET)).distinct()
        )
        return self._look_up(lookup_df, join_keys)

    def put(self, rows: DataFrame, step: int | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys."""
        layers = [*(self._current("layers") or []), self._write_layer(rows)]
        entry = {
            "format": "parquet",
            "schema": rows.schema.jsonValue(),
            "keys": self.keys,
            "buckets": self._bucket_count,
            "steps": _add_step_to_ranges(self._current("steps") or [], step),
        }
        self._commit(entry, layers)
        if (
            len(sizes := [layer["bytes"] for layer in self._current("layers")])
            > MOST_LAYERS
        ):
            # Size-tiered compaction: defer rewriting a layer until newer ones add up to its size.
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(next(candidates, len(sizes) - 2))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step: int,
    ) -> None:
        """Combine updates with matching stored rows using ``merge_fn`` and upsert, once per step.

        ``updates_df`` is evaluated more than once, so materialize it if it is expensive.
        """
        if not self.exists():
            self.put(merge_fn(updates_df), step)
        elif not self.has_step(step):
            lookup_df = updates_df.select(*self.keys, self._bucket.alias(_BUCKET))
            existing_df = self._look_up(lookup_df, self.keys).select(
                *updates_df.columns
            )
            self.put(merge_fn(updates_df.unionByName(existing_df)), step)

    def compact(self, first_layer: int = 0) -> None:
        """Compact ``first_layer`` and all newer layers into one, dropping superseded rows."""
        compacted_layer = self._write_layer(
            read_layers(self._spark, self._log, first_layer)
        )
        self._commit(
            self._log.current, [*self._current("layers")[:first_layer], compacted_layer]
        )

    def _look_up(self, wanted: DataFrame, join_keys: list[str]) -> DataFrame:
        first_key = F.col(join_keys[0])
        buckets, min_key, max_key, row_count = wanted.agg(
            F.collect_set(_BUCKET), F.min(first_key), F.max(first_key), F.count("*")
        ).first()
        in_range = first_key.between(min_key, max_key) | first_key.isNull()
        bloom_filter = None
        if any(
            layer["bytes"] >= LARGE_LAYER_BYTES
            for layer in self._current("layers") or []
        ):
            schema = StructType.fromJson(self._current("schema"))
            cast_keys = (
                F.col(key).try_cast(schema[key].dataType).alias(key)
                for key in join_keys
            )
            bloom_filter = KeyBloomFilter(wanted.select(*cast_keys), row_count)
        candidates_df = read_layers(
            self._spark, self._log, 0, set(buckets), in_range, bloom_filter
        )
        # Keys compress so well on disk that Spark would otherwise broadcast millions of them.
        wanted = wanted if is_broadcastable(wanted, row_count) else wanted.hint("merge")
        return null_safe_join(candidates_df, wanted, join_keys, "left_semi")

    def _write_layer(self, rows: DataFrame) -> dict:
        folder = self._log.new_folder()
        path = self._log.locate(folder)
        bucketed_df = rows.withColumns(
            {_LAYER: F.lit(self._log.next_number), _BUCKET: self._bucket}
        )
        sorted_df = bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, *self.keys
        )
        sorted_df.write.partitionBy(_BUCKET).parquet(path)
        storage = Storage(self._spark, path)
        folders = [
            f"{folder}/{name}" for name in storage.matches(f"{path}/{_BUCKET}=*")
        ]
        return {"folders": folders, "bytes": storage.size()}

    def _commit(self, entry: dict, layers: list[dict]) -> None:
        layers = [layer for layer in layers if layer["folders"]]
        folders = [folder for layer in layers for folder in layer["folders"]]
        self._log.commit(entry | {"layers": layers, "folders": folders})

    def _current(self, field: str):
        return (self._log.current or {}).get(field)


def read_layers(
    spark: SparkSession,
    log: VersionLog,
    first_layer: int = 0,
    buckets: Collection[int] | None = None,
    where: Column | str = "true",
    sieve: KeyBloomFilter | None = None,
) -> DataFrame:
    """Read a stored table's current rows, optionally filtered by bucket and by a key predicate.

    If ``sieve``, a Bloom filter on key columns, is given, only its possible matches are returned.
    """
    entry = log.current_entry()
    schema = StructType.fromJson(entry["schema"]).add(_LAYER, "integer")
    layers = entry["layers"][first_layer:]
    keys = entry["keys"]

    def scan_layers(selected_layers: list[dict]) -> DataFrame:
        folders = [
            log.locate(folder)
            for layer in selected_layers
            for folder in layer["folders"]
            if buckets is None or int(folder.rpartition("=")[2]) in buckets
        ]
        df = spark.read.load(folders, "parquet", schema).filter(where)
        return sieve.caught(df) if sieve else df

    def merge_layers(selected_layers: list[dict]) -> DataFrame:
        if len(selected_layers) < 2:
            return scan_layers(selected_layers)
        # The base layer supersedes nothing, so only the keys of the newer layers are aggregated.
        newer_df = scan_layers(selected_layers[1:])
        if not sieve and selected_layers[0]["bytes"] >= LARGE_LAYER_BYTES:
            return _anti_join_keys(
                scan_layers(selected_layers[:1]), newer_df.select(*keys)
            ).unionByName(merge_layers(selected_layers[1:]))
        latest_layer_df = newer_df.groupBy(*keys).agg(F.max(_LAYER).alias("_newest"))
        joined_df = null_safe_join(
            scan_layers(selected_layers), latest_layer_df, keys, "left"
        )
        return joined_df.filter(f"{_LAYER} = coalesce(_newest, {_LAYER})").drop(
            "_newest"
        )

    return merge_layers(layers).drop(_LAYER)


def _anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``keys``, using a Bloom filter to shuffle only possible matches."""
    bloom_filter = KeyBloomFilter(keys, keys.count())
    false_positives_df = null_safe_join(
        bloom_filter.caught(rows), keys.hint("merge"), keys.columns, "left_anti"
    )
    return bloom_filter.passed(rows).unionByName(false_positives_df)


def _add_step_to_ranges(ranges: list[list[int]], step: int | None) -> list[list[int]]:
    """Add a step to the applied ranges, merging adjacent ones so a stream's steps form one range."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges if step is None else [*ranges, [step, step]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
