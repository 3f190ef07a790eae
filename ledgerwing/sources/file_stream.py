"""Format-independent helpers for Structured Streaming file sources."""

import time
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerwing.session import CHECKPOINT_MANAGER_SETTINGS, settings
from ledgerwing.sources import storage

# By default Spark silently skips files more than a week older than the newest one it has seen,
# which can affect files restored from a backup.
_MAX_FILE_AGE = "36500d"
# The default minimum split size is 4 MB, so a daily file would leave most cores idle.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that processes each new file once, with an optional per-batch file limit."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def micro_batch_settings(
    spark: SparkSession, checkpoint_root: str
) -> AbstractContextManager:
    """Temporarily tune the session for small micro-batches checkpointed under ``checkpoint_root``.

    Micro-batches run sequentially, so their fixed overhead adds up. Values already set on the
    session take precedence.
    """
    is_local = (
        storage.resolve_hadoop_path(spark, checkpoint_root)[0].getUri().getScheme()
        == "file"
    )
    defaults = _SMALL_SPLIT_SETTINGS | (CHECKPOINT_MANAGER_SETTINGS if is_local else {})
    return settings(
        spark, {key: spark.conf.get(key, None) or defaults[key] for key in defaults}
    )


def set_mtimes_in_path_order(
    spark: SparkSession, path: str, order_matters: bool
) -> None:
    """Set modification times on newly written files so that a stream reads them in path order.

    Object stores do not support this, which raises ``OSError`` only if ``order_matters`` is set.
    """
    with storage.driver_side_listing(spark):
        files = sorted(
            spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
        )
    mtimes_set = storage.set_modification_times(
        spark, list(map(unquote, files)), int(time.time()) - len(files)
    )
    if order_matters and not mtimes_set:
        raise OSError(
            f"The files in {path} cannot be put in order, as their times cannot be set"
        )
