"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins with
# measured sizes (broadcasting only what is measured to be small), coalesces
# small shuffle partitions and splits skewed join partitions.  Runtime Bloom
# filters drop rows without a partner before a large join shuffles them; the
# filter has at most 8 MB and tells about seven million keys apart.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Aims at ``target_bytes`` of shuffled data per partition so that every
    partition sorts in executor memory without heavy spilling; adaptive
    execution then merges partitions that turn out small.  For 100 TB of
    exports this gives about 400,000 partitions, so a large cluster should
    rather raise ``target_bytes`` (and executor memory) than go far above
    that count.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "tillroll", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep lineage-cutting checkpoints and intermediate tables there.  The
    folder must be on storage every executor can reach (HDFS, object store);
    it is never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # scratch folder serves, and is recorded as the session's setting.
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Sets ``folder`` as checkpoint folder only when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written to a new folder in the shared folder, and read back.

    Ends the lineage like a checkpoint, so a lost executor costs a re-read
    and not a recomputation.  Unlike a checkpoint, the result carries no
    partitioning: a later join shuffles it for itself, which lets adaptive
    execution split skewed keys.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
