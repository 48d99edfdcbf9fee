"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured small) and splits skewed
# shuffle partitions; the session clock is UTC so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "pricelens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    under this folder, which every executor can reach. It must be set by
    whoever starts the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once, kept in a fresh folder under the checkpoint root.

    Unlike a checkpoint's rows they are kept compressed by column, in a fraction of the space.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Partitions that tables are spread over before CPU-heavy parsing; unset leaves them as scanned.
PARSE_PARTITIONS = "spark.pricelens.parsePartitions"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a scan over as many partitions as the session's ``PARSE_PARTITIONS`` names.

    Large tables arrive in many splits and need no shuffle before they are parsed, so
    without the setting nothing moves. Set it where tables are single files of one row
    group, which one task would otherwise parse alone.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
