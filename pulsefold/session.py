"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC time, adaptive execution (runtime partition
# coalescing, size-checked broadcast of small sides, skew-join splitting) and
# the RocksDB state store that the stateful streaming operators require.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for k, v in SESSION_CONF.items():
        if k == "spark.sql.streaming.stateStore.providerClass":
            # Only settable before the first stateful query; keep an explicit choice.
            try:
                spark.conf.set(k, v)
            except Exception:
                pass
            continue
        spark.conf.set(k, v)
    return spark


def local_session(master: str = "local[8]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for tests and timing runs."""
    b = (
        SparkSession.builder.master(master)
        .appName("pulsefold")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    On a cluster the folder must be named by that setting (a machine-local
    folder would not survive a lost executor).  A local-mode session without
    it gets a fresh folder of its own, recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        import tempfile

        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        root = tempfile.mkdtemp(prefix="pulsefold-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df, dealt: bool = False):
    """Compute ``df`` once, for a plan that reads it from several branches.

    The rows are written to the shared checkpoint folder and the lineage is
    cut there, so a lost executor costs a re-read, not a re-computation.

    With ``dealt``, Spark keeps in mind by which keys ``df`` was repartitioned: later joins,
    windows and groupings by these keys leave the rows where they are. Adaptive plans
    don't pass this on, so ``df`` is planned without.
    """
    sc, conf = df.sparkSession.sparkContext, df.sparkSession.conf
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    if not dealt:
        return df.checkpoint(eager=True)
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
