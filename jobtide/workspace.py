"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.files import Folder

T = TypeVar("T")

_scratch_dir_name = contextvars.ContextVar(
    "scratch", default=f"scratch-{uuid.uuid4().hex}"
)

# Maps each DataFrame materialized by this process to its path relative to the shared root.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="jobtide-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the library's root in the shared directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/jobtide"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for the output of one job run."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back with ``read_session`` (its own session by default).

    The result is computed once, has no lineage and survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts the result only if it is under the broadcast threshold.
    """
    spark = read_session or df.sparkSession
    relative_path = f"{_scratch_dir_name.get()}/{uuid.uuid4().hex}"
    path = f"{get_shared_root(spark)}/{relative_path}"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _written[materialized_df] = relative_path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if relative_path := _written.pop(df, None):
            Folder(df.sparkSession, get_shared_root(df.sparkSession)).remove(
                relative_path
            )


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the ``previous_df`` it was computed from."""
    materialized_df = materialize(next_df)
    release_materialized(previous_df)
    return materialized_df


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Materialize into a new scratch directory that is deleted on exit. Results must be saved elsewhere by then."""
    root = Folder(spark, get_shared_root(spark))
    dir_name = f"scratch-{uuid.uuid4().hex}"
    token = _scratch_dir_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_dir_name.reset(token)
        root.remove(dir_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
