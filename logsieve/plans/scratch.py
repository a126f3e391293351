"""Scratch folders and intermediate results under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from logsieve.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors, deleted when the application exits."""
    return create_managed_folder(spark, purpose).path


def create_managed_folder(spark: SparkSession, purpose: str) -> Folder:
    """Like `create_scratch_folder`, but return a `Folder` whose contents can be deleted early."""
    folder = _new_folder(spark, purpose)
    folder.create_temporary()
    return folder


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Like `create_scratch_folder`, but delete the folder when the `with` block exits."""
    return _new_folder(spark, purpose).created_for_now()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate lineage, with a checkpoint that survives executor loss."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet to get compression and column pruning."""
    return stored_in(
        create_scratch_folder(rows.sparkSession, purpose), rows, compression
    )


def stored_in(
    folder: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Like `stored`, but write to the given empty folder, such as a `temporary_folder`."""
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _new_folder(spark: SparkSession, purpose: str) -> Folder:
    return Folder(
        spark, f"{_get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, under the configured root.

    The root may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="logsieve-"))
    return sc.getCheckpointDir()
