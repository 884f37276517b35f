"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from edumart.storage.files import Folder, NewFolder


def create_scratch_folder(spark: SparkSession) -> NewFolder:
    """A fresh folder below `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="edumart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_child("edumart-")


class Scratch:
    """Scratch storage for intermediate results. When used as a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving Spark size statistics."""
        path = self._folder.new_child("step-").path
        df.write.parquet(path)
        return self._folder.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` via `Scratch.keep` without cleanup, for when a returned DataFrame still reads the files."""
    return Scratch(df.sparkSession).keep(df)
