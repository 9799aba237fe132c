"""Stage intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketlab.sources.paths import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="basketlab-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` and MLlib's iterative algorithms use the shared folder."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{_get_work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame that reads them back.

    This truncates the lineage and lets several plans reuse the result. It also gives the optimizer
    the actual size, so a small result is broadcast before the other side of a join is shuffled.
    The returned DataFrame is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    scratch_folder = _scope_folder.get()
    path = (
        f"{scratch_folder}/{uuid.uuid4().hex}"
        if scratch_folder
        else new_work_folder(spark, "intermediate")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context.

    Results must be written elsewhere before the context exits.
    """
    with StoragePath(spark, _get_work_root(spark)).temporary_subfolder() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_work_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/basketlab"
