"""Session helpers: a tuned SparkSession builder and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC dates, AQE for runtime re-planning (partition
#: coalescing, skew-join splitting, broadcast conversion by measured size), and ANSI
#: mode left on so bad casts fail loudly unless a query opts into ``try_cast``.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "salelift", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as the cluster configures it.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).  Jobs
    never invent a machine-local folder: on a cluster every executor must see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
    return root.rstrip("/")


def reuse(df):
    """Materialise a DataFrame that several actions will read.

    With a shared checkpoint folder the data is written there and the lineage cut
    (reliable checkpoint, survives lost executors); otherwise it is cached.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return df.checkpoint(eager=True)
    return df.cache()
