"""Session helpers: a local session for tests and scripts, and per-run work folders.

Jobs that need intermediate tables (stream targets, compacted copies, mart databases) put them under the
shared folder named by ``spark.checkpoint.dir``. On a cluster that setting names a shared file system
(HDFS, object store), so every executor sees the same files. A folder is only invented when the setting
is absent, which happens in local test sessions.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "martkit") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``, or what ``setCheckpointDir`` named.

    A fresh local folder is made only for a local session that names none; a cluster session must name
    a shared folder, since executors on other machines could not see a local one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on the cluster's shared file system")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/martkit-work/{label}-{uuid.uuid4().hex[:12]}"


_CONF_LOCK = threading.Lock()
# For each setting now held by open blocks: how many blocks, and the value before the first of them.
_HELD: dict[str, tuple[int, str | None]] = {}


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore the previous values afterwards.

    Blocks of parallel threads may overlap if they set the same values: the last to end restores them.
    """
    with _CONF_LOCK:
        for key, value in settings.items():
            blocks, before = _HELD.get(key, (0, spark.conf.get(key, None)))
            _HELD[key] = blocks + 1, before
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in settings:
                blocks, before = _HELD.pop(key)
                if blocks > 1:
                    _HELD[key] = blocks - 1, before
                elif before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, before)


def literal_rows(spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[object]], types: Sequence[str] | None = None):
    """A small DataFrame of literal rows built inside the JVM (no Python worker, no RDD).

    For parameter tables such as a list of names or patterns, whose size is fixed by the call.
    """
    from pyspark.sql import functions as F

    if not rows:
        schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types or ["string"] * len(columns)))
        return spark.createDataFrame([], schema)
    structs = []
    for row in rows:
        fields = []
        for i, (name, value) in enumerate(zip(columns, row)):
            lit = F.lit(value)
            if types is not None:
                lit = lit.cast(types[i])
            fields.append(lit.alias(name))
        structs.append(F.struct(*fields))
    return spark.range(1).select(F.inline(F.array(*structs)))
