"""Session settings and shared storage locations.

Jobs never pick a machine-local folder themselves: stored tables, models and
stream progress go under the workspace (``tabflow.workspace`` or, when unset,
the SQL warehouse or else ``spark.checkpoint.dir``), which on a cluster must be
set to shared storage. Only where an unset workspace can't be written to, a session
uses its own checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
import warnings

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

WORKSPACE_KEY = "tabflow.workspace"
#: Where a session without that setting keeps its results, once it has been tried.
TRIED_KEY = "tabflow.workspace.tried"


def build_session(master: str | None = None, app_name: str = "tabflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution stays on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming de-duplication state grows with the keys seen; keep it in RocksDB, not the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_warehouse() -> str | None:
    """Where Spark puts a warehouse that is not set; unknown once the folder the process works in was deleted."""
    try:
        return os.path.join(os.getcwd(), "spark-warehouse")
    except FileNotFoundError:
        return None


def workspace(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream progress.

    An unset warehouse lies where the process was started, a folder that executors may neither
    see nor write to; then the checkpoint folder, which they must share anyway, is used if there is one.
    """
    root = spark.conf.get(WORKSPACE_KEY, None)
    if not root:
        shared = spark.conf.get("spark.sql.warehouse.dir")
        if shared.removeprefix("file:").rstrip("/") == default_warehouse():
            checkpoints = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoints and not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set {WORKSPACE_KEY} to a folder that all executors share")
            shared = checkpoints or shared
        root = os.path.join(shared, "tabflow")
    return root.rstrip("/")


def can_store(spark: SparkSession, root: str) -> bool:
    """Whether executors can write below ``root`` and the session can read it back."""
    path = f"{root}/sessions/{uuid.uuid4().hex}"
    try:
        spark.range(1).write.parquet(path)
        return spark.read.schema("id long").parquet(path).count() == 1
    except (Py4JError, PySparkException):
        return False


def usable_workspace(spark: SparkSession) -> str:
    """The workspace, or a folder of this session's own where the workspace can't be written to.

    Without a setting, everyone on the cluster shares one workspace, and it belongs to whoever stored
    a result first. Others then keep theirs in the folder that Spark makes for each session in
    ``spark.checkpoint.dir``. A workspace that is set is always used.
    """
    if spark.conf.get(WORKSPACE_KEY, None):
        return workspace(spark)
    root = spark.conf.get(TRIED_KEY, None)
    if not root:
        root, own = workspace(spark), spark.sparkContext.getCheckpointDir()
        if own and not can_store(spark, root):
            warnings.warn(f"{root} can't be written to; this session keeps its results in {own}. Set {WORKSPACE_KEY} to find them again later.")
            root = f"{own}/tabflow"
        spark.conf.set(TRIED_KEY, root)
    return root


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([usable_workspace(spark), *parts])
