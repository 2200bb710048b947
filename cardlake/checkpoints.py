"""The session's checkpoint folder, where jobs keep what they materialize.

On a cluster the folder is ``spark.checkpoint.dir``, shared by every executor.
Only in local mode, when no folder is set, does the library choose a
temporary one itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is not None:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from Parquet files below the checkpoint folder.

    Like a checkpoint it cuts the lineage, but its columns are compressed, and a
    later scan reads only those it needs.
    """
    path = f"{checkpoint_folder(df.sparkSession).rstrip('/')}/cardlake/copy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
