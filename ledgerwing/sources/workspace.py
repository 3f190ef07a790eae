"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job keeps between its steps goes there, so that losing an executor loses no data.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.session import is_local_mode, shuffle_cleanup
from ledgerwing.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "LEDGERWING_LOCAL_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, making it the checkpoint directory if none is set.

    It may be left unconfigured only in local mode, where it falls back to
    ``$LEDGERWING_LOCAL_DIR``, then to a subdirectory of the SQL warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(
            LOCAL_DIR_ENV_VAR, f"{warehouse_dir}/ledgerwing-work"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_path(
    spark: SparkSession, purpose: str, path: str | None = None
) -> str:
    """Return an unused path for persistent output: ``path``, or one in the shared directory."""
    if path and storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already; name a new folder")
    return path or f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete only that directory on exit."""
    scratch_dir = resolve_output_path(spark, purpose)
    fs, hadoop_path = storage.resolve_hadoop_path(spark, scratch_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the new folder {scratch_dir}")
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, fixing its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    with shuffle_cleanup(df.sparkSession):
        return df.select("*").checkpoint()
