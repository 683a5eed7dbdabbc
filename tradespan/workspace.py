"""Shared storage for intermediate results, so that jobs can recover from executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_warehouse_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the Spark warehouse for tables that must survive cleanup of the shared directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tradespan/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back to truncate its lineage.

    Unlike ``DataFrame.checkpoint``, this compresses the data and gives the optimiser accurate size statistics.
    Checkpoints inherit size estimates, which grow across iterative joins until planning takes longer than execution.
    Inside a ``Scratch`` context, the table is deleted when the context exits.
    """
    return _write(frame, _current_scratch.get())


class Scratch:
    """Context manager that deletes only its own temporary data on exit, including tables written by ``materialize``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        return self

    def new_folder(self, prefix: str) -> str:
        """Return a unique path that is deleted when the context exits."""
        self._made.append(new_folder(self._spark, prefix))
        return self._made[-1]

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialise a result that remains available after this context exits."""
        return _write(frame, self._outer)

    def replace_all(self, frame: DataFrame) -> DataFrame:
        """Materialise the next iteration's state, then delete all earlier tables owned by this context."""
        n_previous = len(self._made)
        state_df = _write(frame, self)
        self._remove_oldest(n_previous)
        return state_df

    def __exit__(self, *_) -> None:
        _current_scratch.set(self._outer)
        self._remove_oldest(len(self._made))

    def _remove_oldest(self, count: int) -> None:
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        paths_to_delete, self._made = self._made[:count], self._made[count:]
        for path in paths_to_delete:
            hadoop_path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write(frame: DataFrame, scratch: Scratch | None) -> DataFrame:
    path = (
        new_folder(frame.sparkSession, "step")
        if scratch is None
        else scratch.new_folder("step")
    )
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@cache
def _get_process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tradespan-")
