"""Session helpers: a local session for tests and the checkpoint folder lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume.

    ANSI mode stays on (Spark's default), so overflows and bad casts fail
    loudly; time zone is pinned to UTC, although all order timestamps are
    ``timestamp_ntz`` and never shift.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("chandlery")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Jobs that cut lineage or keep streaming state write
    there, so on a cluster it must be storage every executor can reach, and
    a missing setting is an error. A local session (one machine, as in tests)
    without the setting gets a fresh scratch folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs that checkpoint"
            )
        import tempfile

        configured = tempfile.mkdtemp(prefix="chandlery-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder, so a lost executor does not recompute the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under the checkpoint location where jobs write their own tables."""
    return checkpoint_dir(spark).rstrip("/") + "/chandlery"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's own tables for one input (keyed by a digest of the
    input path, so runs over different inputs never mix)."""
    import hashlib

    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"
