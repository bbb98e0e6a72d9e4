"""Session helpers: a UTC session, the shared work folder and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "sensorlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session pinned to UTC with adaptive execution on.

    Times in messages without an offset are UTC, and every calendar column this
    library derives is a UTC date, so the session zone is pinned as well to make
    displayed timestamps agree with them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set on a local master, as in tests, a fresh local folder is made
    and registered as the checkpoint folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="sensorlake-")
        if context is not None:
            context.setCheckpointDir(configured)
    return configured.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there.

    For results that are read more than once: nothing is lost with an executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/sensorlake/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def message_partitions(spark: SparkSession) -> int | None:
    """The setting ``spark.sensorlake.messagePartitions``, or None where it is unset.

    Parsing JSON costs far more CPU than moving its bytes, so a topic kept in fewer files (or
    row groups) than there are cores is worth dealing out before parsing.  Whoever runs the
    job knows the layout and decides; unset, tasks follow the files.
    """
    value = spark.conf.get("spark.sensorlake.messagePartitions", None)
    return int(value) if value else None


def read_messages(spark: SparkSession, data_dir: str, name: str):
    """Read a table of JSON messages, dealt out as ``message_partitions`` says."""
    rows, partitions = read_table(spark, data_dir, name), message_partitions(spark)
    return rows.repartition(partitions) if partitions else rows
