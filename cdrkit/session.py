"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # iterative jobs checkpoint every round; drop those files once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Feed records and CSV exports are GBK; Spark only accepts that charset with
    # the Java charset table enabled.
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, app: str = "cdrkit", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, local_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are set only where given, so that a job keeps
    what ``spark-submit`` or the running session says. Without either, Spark runs locally.
    In local mode every task runs inside the driver JVM, so its heap is the only
    memory setting that matters; ``local_memory`` sizes it (Spark's default is
    1 GB). It only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app)
    conf = dict(DEFAULT_CONF)
    if master is not None:
        conf["spark.master"] = master
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    if master.startswith("local") if master else not submitted:
        conf["spark.driver.memory"] = local_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def enable_gbk(spark: SparkSession) -> None:
    """Let ``decode``/``encode`` use GBK and turn undecodable bytes into U+FFFD.

    With the legacy coding-error action, a malformed byte sequence decodes to the
    replacement character instead of failing the task, which lets feed jobs route
    such records to a rejects table. GBK itself cannot encode U+FFFD, so its
    presence in a decoded field proves the bytes were not valid GBK.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. Only a local-mode
    session without that setting gets a fresh private folder, so a job never
    writes to a machine-local path on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cdrkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/cdrkit/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))


MB = 1 << 20


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB,
                 broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of input on ``total_cores`` cores.

    * Scans split into ``partition_bytes`` pieces; the first shuffle starts with
      about one partition per ``partition_bytes`` of input (at least two per
      core) and AQE coalesces what turns out smaller.
    * Skewed join partitions (a hot subscriber or cell) are split by AQE once they
      exceed five times the median and twice the target size.
    * Sides under ``broadcast_bytes`` (measured at run time) are broadcast.
    * Streaming state lives in RocksDB, off the JVM heap.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_cluster_conf(spark: SparkSession, input_bytes: int, total_cores: int, **kwargs) -> dict[str, str]:
    """Apply :func:`cluster_conf` to a running session; returns what was applied.

    The shuffle partition count is always set (its default of 200 says nothing
    about the input); other values only where the session has not set them.
    """
    applied = {}
    for key, value in cluster_conf(input_bytes, total_cores, **kwargs).items():
        if spark.conf.get(key, None) in (None, "") or key in ("spark.sql.shuffle.partitions",):
            try:
                spark.conf.set(key, value)
                applied[key] = value
            except Exception:  # static settings can only be given when the session starts
                continue
    return applied
