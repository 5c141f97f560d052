"""Session settings and the warehouse location.

Jobs read and write plain Parquet. Written tables live under a warehouse
root taken from the session: ``ledgerline.warehouse.dir`` when set, else a
``ledgerline`` folder inside ``spark.checkpoint.dir`` (the shared folder a
cluster names for checkpoints). Nothing is written to machine-local
temporary folders by the library.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerline.warehouse.dir"

# Settings the jobs assume: UTC session clock (audit times are UTC), ANSI
# mode as Spark ships it, adaptive execution for skew and partition sizing,
# and dynamic partition overwrite so a rebuild replaces only its months.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for tools and tests."""
    builder = SparkSession.builder.master(master).appName("ledgerline")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the settings jobs depend on for correctness (clock and overwrite mode)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode (tests, a laptop),
    a fresh folder is made for this session and set as its checkpoint
    folder. On a cluster an unset folder stays unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if _is_local(spark):
        import tempfile

        local = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    return None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables; fails when the session names none."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"no warehouse: set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return shared.rstrip("/") + "/ledgerline"


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """A warehouse namespace for tables derived from one landed folder.

    Loads from different landed folders never mix in one keyed table.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/w{tag}"
