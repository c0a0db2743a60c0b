"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pollmood.sources.filesystem import Folder
from pollmood.sources.tables import read_parquet


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pollmood-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(
        spark, f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_new()
    folder.remove(at_exit=True)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted on application exit, and return its location."""
    return _create_folder(spark, prefix).location


class ScratchTable:
    """A DataFrame eagerly materialized to a new shared folder.

    As a context manager, it returns the DataFrame and deletes the folder on exit. The table passed as `replacing` is
    deleted as soon as the new one has been written.
    """

    def __init__(self, df: DataFrame, replacing: "ScratchTable | None" = None):
        self._folder = _create_folder(df.sparkSession, "step")
        df.write.mode("append").parquet(self._folder.location)
        self.rows = read_parquet(df.sparkSession, self._folder.location, df.schema)
        if replacing:
            replacing.free()

    def free(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.free()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table that is kept until application exit, and read it back.

    This truncates the lineage like `checkpoint()`. It also enables column pruning downstream and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    return ScratchTable(df).rows
