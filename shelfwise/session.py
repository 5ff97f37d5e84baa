"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing, skew
# join splitting, broadcast conversion at runtime), UTC session time, and
# removal of checkpoint files once nothing refers to them any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "shelfwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it so that lost
    executors do not lose work.  On a local master without the setting a
    fresh temporary folder is taken, since there the local disk is shared by
    every task; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            configured = tempfile.mkdtemp(prefix="shelfwise-")
        sc.setCheckpointDir(configured)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one output of one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Writes ``df`` to the shared checkpoint folder and returns a frame reading it.

    Used where a result is read more than once or where a nondeterministic
    step (a range partitioning) must be fixed: later stages read the stored
    rows instead of recomputing the lineage, and the stored rows survive lost
    executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
