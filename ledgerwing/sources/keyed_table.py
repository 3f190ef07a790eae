"""A versioned Parquet table with one row per key, updated by merging partial aggregates.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses data if the job fails
mid-write. Every write therefore goes to a new directory and then commits a small versioned manifest
listing the active directories. Commits are atomic, so readers never see a partial write. The table
assumes a single writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named, quote
from ledgerwing.operators.combine import require_same_schema
from ledgerwing.session import settings
from ledgerwing.sources import storage

log = logging.getLogger(__name__)

BROADCAST_THRESHOLD_BYTES = 4 << 20
_PARTITION_COLUMN = "partition"
# Opening a file has a fixed cost regardless of row count, so parallelize even small compactions.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of the schema, merge rules, partition paths, and pending and applied batches."""

    schema: dict
    rules: dict[str, str]
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    pending: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)


def _version_file(path: str, number: int) -> str:
    return f"{path}/versions/{number:012d}.json"


def _load_latest_version(
    spark: SparkSession, path: str, last_seen: int = 0
) -> _TableVersion | None:
    """Load the latest manifest, or return None if there is none.

    Probes forward from ``last_seen`` if possible, since the full listing grows with every write.
    """
    if last_seen and storage.exists(spark, _version_file(path, last_seen)):
        while storage.exists(spark, _version_file(path, last_seen + 1)):
            last_seen += 1
        return _TableVersion(
            **json.loads(storage.read_text(spark, _version_file(path, last_seen)))
        )
    names = storage.children(spark, f"{path}/versions")
    latest = max((name for name in names if name.endswith(".json")), default=None)
    return latest and _TableVersion(
        **json.loads(storage.read_text(spark, f"{path}/versions/{latest}"))
    )


def _read_snapshot(
    spark: SparkSession, path: str, version: _TableVersion, partitions: Iterable[str]
) -> DataFrame:
    """Read the given partitions and all pending batches, merged to one row per key."""
    df = _read_data_files(spark, path, version, partitions)
    return _merge_by_key(df, version) if version.pending else df


def _read_data_files(
    spark: SparkSession, path: str, version: _TableVersion, partitions: Iterable[str]
) -> DataFrame:
    schema = StructType.fromJson(version.schema)
    data_dirs = [
        *(version.folders[partition] for partition in partitions),
        *version.pending,
    ]
    with storage.driver_side_listing(spark):
        return spark.read.schema(schema).parquet(
            *(f"{path}/{data_dir}" for data_dir in data_dirs)
        )


def _merge_by_key(df: DataFrame, version: _TableVersion) -> DataFrame:
    schema = df.schema
    keys = [named(name) for name in schema.names if name not in version.rules]
    agg_exprs = (
        F.call_function(rule, named(n)).alias(n) for n, rule in version.rules.items()
    )
    merged_df = df.groupBy(*keys).agg(*agg_exprs)
    return merged_df.select(
        *(named(column.name).cast(column.dataType) for column in schema)
    )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by another job."""
    version = _load_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been merged into {path}")
    return _read_snapshot(spark, path, version, version.folders)


@dataclass(eq=False)
class KeyedTable:
    """A merge-on-read table at ``path``.

    ``partition`` is a coarse-grained expression over the keys, such as a day. ``rules`` maps each
    value column to the aggregate function that merges it, such as 'sum' or 'max'. All other
    columns are keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rules: Mapping[str, str]
    partition: Column
    _seen: int = field(default=0, init=False, repr=False)
    _opened: tuple[_TableVersion, DataFrame] | None = field(
        default=None, init=False, repr=False
    )

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result is isolated from later writes."""
        version = self._current()
        df = self._all_stored(version)
        return _merge_by_key(df, version) if version.pending else df

    def last_changed(self) -> DataFrame | None:
        """Return the current rows for the last batch's keys, with ``is_new`` flagging inserts.

        A broadcast semi join drops all other rows during the scan, so they are never shuffled or
        merged. Returns None if the batch has been compacted or is too large to broadcast.
        """
        version = self._current()
        if not version.pending:
            return None
        batch_dir = f"{self.path}/{version.pending[-1]}"
        if storage.size(self.spark, batch_dir) > BROADCAST_THRESHOLD_BYTES:
            return None
        df = self._all_stored(version)
        keys = [quote(name) for name in df.columns if name not in version.rules]
        batch_df = self.spark.read.schema(df.schema).parquet(batch_dir).alias("batch")
        in_batch = F.col("_metadata.file_path").contains(version.pending[-1])
        flagged_df = df.withColumn("is_new", in_batch).alias("stored")
        join_condition = F.expr(
            " AND ".join(f"stored.{key} <=> batch.{key}" for key in keys)
        )
        matched_df = flagged_df.join(F.broadcast(batch_df), join_condition, "semi")
        return _merge_by_key(
            matched_df, replace(version, rules=version.rules | {"is_new": "bool_and"})
        )

    def applied(self) -> dict[str, int]:
        """Return the last applied batch ID for each source."""
        return self._current().applied

    def add(self, updates_df: DataFrame, batch_ids: Mapping[str, int]) -> bool:
        """Upsert partial aggregates from source batches, at a cost independent of table size.

        The updates are stored as a pending batch and merged on read until :meth:`fold` compacts
        them. Returns False without writing if every source is already at or past its batch ID.
        """
        version = self._current()
        require_same_schema(StructType.fromJson(version.schema), updates_df.schema)
        if all(
            version.applied.get(source, -1) >= batch_id
            for source, batch_id in batch_ids.items()
        ):
            log.warning("%s already holds what was offered; skipping it", self.path)
            return False
        batch_dir = f"data/{uuid.uuid4().hex}/batch"
        updates_df.write.parquet(f"{self.path}/{batch_dir}")
        self._publish(
            replace(
                version,
                pending=[*version.pending, batch_dir],
                applied=version.applied | batch_ids,
            )
        )
        return True

    def fold(self) -> None:
        """Compact pending batches by rewriting the affected partitions with one row per key.

        A small partition becomes one file, and a large one is written by multiple tasks.
        """
        version = self._current()
        if not version.pending:
            return
        updates_df = _read_snapshot(self.spark, self.path, version, [])
        affected = {
            row[0] for row in updates_df.select(self._label()).distinct().collect()
        }
        merged_df = _read_snapshot(
            self.spark, self.path, version, sorted(affected & version.folders.keys())
        )
        output_dir = f"data/{uuid.uuid4().hex}"
        rebalanced_df = merged_df.select("*", self._label()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        with settings(self.spark, _MAX_PARALLELISM_SETTINGS):
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{output_dir}"
            )
        partition_dirs = version.folders | {
            value: f"{output_dir}/{_PARTITION_COLUMN}={value}" for value in affected
        }
        self._publish(replace(version, folders=partition_dirs, pending=[]))

    def superseded_folders(self) -> list[str]:
        """List data directories that the current version does not reference.

        A retention job may delete them once no write or read of an older snapshot is in progress.
        """
        version = self._current()
        active_dirs = {*version.folders.values(), *version.pending}
        all_dirs = (
            f"data/{write_id}/{name}"
            for write_id in storage.children(self.spark, f"{self.path}/data")
            for name in storage.children(self.spark, f"{self.path}/data/{write_id}")
            if not name.startswith("_")
        )
        return [
            f"{self.path}/{data_dir}"
            for data_dir in all_dirs
            if data_dir not in active_dirs
        ]

    def _all_stored(self, version: _TableVersion) -> DataFrame:
        """Return all unmerged rows of a version.

        Versions are immutable, so the DataFrame is memoized to avoid repeated file listings.
        """
        cached = self._opened
        if cached is None or cached[0] != version:
            cached = version, _read_data_files(
                self.spark, self.path, version, version.folders
            )
            self._opened = cached
        return cached[1]

    def _current(self) -> _TableVersion:
        initial_version = _TableVersion(self.schema.jsonValue(), dict(self.rules))
        version = (
            _load_latest_version(self.spark, self.path, self._seen) or initial_version
        )
        self._seen = version.number
        return version

    def _publish(self, version: _TableVersion) -> None:
        next_version = replace(version, number=version.number + 1)
        version_file = _version_file(self.path, next_version.number)
        storage.publish_text(self.spark, version_file, json.dumps(asdict(next_version)))

    def _label(self) -> Column:
        """Return the partition value as a string sanitized for use in a directory name."""
        sanitized = F.regexp_replace(self.partition.cast("string"), r"[^\w-]|\A\z", "_")
        return F.coalesce(sanitized, F.lit("_")).alias(_PARTITION_COLUMN)
