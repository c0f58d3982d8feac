"""Session helpers: where a job may write its intermediate and output tables.

Jobs write only below a shared folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be on shared storage
(HDFS, object store), never a machine-local temporary folder; a local session
without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset.

    The setting is read from the session.  Only a local-mode session without
    one gets a new folder; a cluster session without one is an error, since
    a local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        configured = tempfile.mkdtemp(prefix="sitepulse-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/sitepulse/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    This cuts the lineage (a lost executor costs no recomputation of what came before) and
    gives the optimizer the table's true size, by which it picks broadcast or shuffled joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observed(metrics: Observation) -> dict:
    """The values of ``metrics`` once their query has run; none if Spark left out a part that it found to be empty."""
    try:
        return metrics.get
    except Py4JJavaError:
        return {}


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a large run: shuffle partitions sized so each holds about
    ``partition_bytes`` of input (at least two per core), adaptive execution to
    coalesce small partitions and split skewed ones, and scan splits of the same size.

    Pass the result to ``SparkSession.builder.config(map=...)`` or set each key on the session.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
