"""Spark runtime utilities for shared storage, checkpointing and named job steps."""

from __future__ import annotations

import atexit
import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

log = logging.getLogger("reviewlake")

_FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="reviewlake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Force AQE skew join optimization even if it adds a shuffle, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_SPLIT, None) is None:
        spark.conf.set(_FORCE_SKEW_SPLIT, True)
    return spark


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss.

    The checkpoint files are registered for cleanup once no plan references them, so they do not
    accumulate in streaming jobs.
    """
    spark = enable_skew_join_optimization(df.sparkSession)
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    if spark.conf.get(_CLEAN_CHECKPOINTS, None) is None:
        cleaner = spark._jsc.sc().cleaner()
        rdd = checkpointed_df._jdf.logicalPlan().rdd()
        if cleaner.isDefined():
            cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
    return checkpointed_df


def is_small(df: DataFrame) -> bool:
    """Return whether scanning a stored or checkpointed table uses at most half the cores."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small(df) else df


def rebalance_partitions(
    cached_df: DataFrame, min_rows: int = 20_000, rows_per_task: int = 500_000
) -> DataFrame:
    """Coalesce the small partitions of a cached DataFrame, shuffling only if it is skewed."""
    partition_sizes = cached_df.groupBy(F.spark_partition_id()).count()
    total_rows, max_rows = partition_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    parallelism = cached_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_rows // rows_per_task)
    is_skewed = max_rows > max(min_rows, 2 * total_rows / parallelism)
    return (
        cached_df.repartition(num_partitions)
        if is_skewed
        else cached_df.coalesce(num_partitions)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class ConvergenceError(RuntimeError):
    """Raised instead of returning an unconverged result when a fit hits its iteration limit."""


class StepFailedError(RuntimeError):
    """Raised when a job step fails; ``step`` is its name and ``__cause__`` the original error."""

    def __init__(self, name: str, cause: BaseException):
        super().__init__(f"step '{name}' failed: {cause}")
        self.step = name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log a step's duration and wrap failures with its nested path, e.g. ``silver/dim_wine``."""
    start = time.monotonic()
    try:
        yield
    except StepFailedError as inner:
        raise StepFailedError(
            f"{name}/{inner.step}", inner.__cause__
        ) from inner.__cause__
    except Exception as error:
        raise StepFailedError(name, error) from error
    log.info("%s done in %.1f s", name, time.monotonic() - start)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently, wait for all, and return their results by name."""

    def run_step(name: str) -> T:
        with step(name):
            return steps[name]()

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}
