"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.files import Files


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the Spark application exits."""
    parent = shared_folder(spark)
    return Files(spark, parent).new_temporary_folder(parent, "ledgerloom")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet table supports column pruning and gives accurate sizes for join planning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
