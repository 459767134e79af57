"""Session settings and shared storage locations.

The jobs rely on a few session settings: UTC as the session time zone,
adaptive query execution for runtime re-planning and skew splitting, and the
RocksDB state store for stateful streams.  ``configure`` applies them to an
existing session; ``create_session`` builds one, locally or under spark-submit.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Counting the rows of a state store costs RocksDB a read for every write.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
#: A stream keeps the number it first started with.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    STATE_STORE: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a running session."""
    for key, value in SESSION_SETTINGS.items():
        if key == STATE_STORE:
            # The provider cannot change under a running stream; set it only once.
            if spark.conf.get(key, None) == value:
                continue
        spark.conf.set(key, value)
    return spark


@contextmanager
def rocksdb_state(spark: SparkSession, partitions: int = 0) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, without counting its rows.

    The state has at least so many ``partitions``, or the session's own number.  A
    stream copies the session's settings when it starts, so the session gets its
    own back at once.
    """
    wanted = {STATE_STORE: SESSION_SETTINGS[STATE_STORE], COUNT_STATE_ROWS: "false"}
    if partitions > int(spark.conf.get(STATE_PARTITIONS)):
        wanted[STATE_PARTITIONS] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_session(
    master: str | None = None,
    app_name: str = "smokesignal",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Master, partition count and checkpoint folder are only set when given, so
    a submitted job keeps those of its cluster.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.checkpoint.dir": checkpoint_dir,
    }
    given = {key: str(value) for key, value in settings.items() if value is not None}
    for key, value in {**SESSION_SETTINGS, **given, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and tables written to cut a long lineage go here,
    because every executor of a cluster can reach it.  The setting must be
    made by whoever runs the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/smokesignal/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches of a plan: Spark
    would otherwise compute it twice.  The files sit in the folder named by
    ``spark.checkpoint.dir``, so a lost executor does not force the lineage
    to be recomputed; Parquet keeps the write and the reread columnar.
    """
    path = new_work_dir(df.sparkSession, "lineage")
    df.write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    _written[id(written)] = (weakref.ref(written), path)
    return written


_written: dict[int, tuple[weakref.ref, str]] = {}


def discard(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that nothing reads any more."""
    for table in tables:
        kept, path = _written.pop(id(table), (None, None))
        if kept is None or kept() is not table:
            continue
        delete_folder(table.sparkSession, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system; only for folders this run wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a glob pattern; none where nothing was written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])
