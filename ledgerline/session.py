"""Session settings the warehouse jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, ANSI arithmetic, adaptive execution
# with skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Run wide stages as several generated functions where one would be too long.

    The JVM never compiles a function of more than 8,000 bytes but interprets it,
    which takes several times as long.  Spark's own limit is far higher.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for a job's tables and stream checkpoints: ``<checkpoint dir>/<name>``.

    The cluster's shared checkpoint folder is used when the session names
    one.  A local session without one gets a fresh folder of its own, which
    becomes the session's checkpoint folder; a cluster session without one
    is an error, since a machine-local folder would not survive the loss of
    that machine.
    """
    base = checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse jobs")
        import tempfile
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/{name}"
