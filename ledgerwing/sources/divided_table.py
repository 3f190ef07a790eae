"""A Parquet table with one partition directory per value of a string key.

Spark's native partitioning conflates null and the empty string, and file systems may be
case-insensitive or limit name length. Directories are therefore named by the key's SHA-256 digest,
and the key column is kept in the data files.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named
from ledgerwing.sources import storage
from ledgerwing.sources.tables import write_partitioned

_FOLDER, _NO_KEY = "key_sha256", "none"


@dataclass(frozen=True)
class DividedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by key digest."""

    spark: SparkSession
    path: str
    schema: StructType | str

    @classmethod
    def write(cls, df: DataFrame, key: str, path: str) -> "DividedTable":
        """Write a new table. Each file holds a single key, and a skewed key spans several files."""
        partition_expr = F.coalesce(F.sha2(named(key), 256), F.lit(_NO_KEY))
        write_partitioned(df, path, _FOLDER, partition_expr, key)
        return cls(df.sparkSession, path, df.schema)

    def read(self) -> DataFrame:
        """Read all partitions."""
        with storage.driver_side_listing(self.spark):
            reader = self.spark.read.schema(self.schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(self.path)

    def read_key(self, value: str | None) -> DataFrame:
        """Read the rows for an exact key, if any, without listing or scanning other partitions."""
        digest = (
            _NO_KEY if value is None else hashlib.sha256(value.encode()).hexdigest()
        )
        partition_dir = f"{self.path}/{_FOLDER}={digest}"
        paths = [partition_dir] if storage.exists(self.spark, partition_dir) else []
        return self.spark.read.schema(self.schema).parquet(*paths)
