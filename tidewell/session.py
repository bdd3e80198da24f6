"""Where jobs keep checkpoints and intermediate tables.

Iterative jobs cut their lineage by writing a table, and streaming jobs keep offsets and
state in a checkpoint.  Both must live in storage every executor and a restarted driver
can reach, so they go under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "tidewell"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``).  In local mode, where
    the driver's disk is the only disk, an unset folder is replaced by a fresh one.
    """
    folder = _configured_checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
            "so checkpoints and intermediate tables survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="tidewell-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_folder(spark)}/{PACKAGE_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    This is how jobs cut lineage: the result is a plain scan with exact size statistics,
    it survives executor loss, and later stages do not recompute its inputs.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def default_state_partitions(spark: SparkSession) -> int:
    """Partitions of streaming state: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
