"""Where jobs keep what they write: stores, models, checkpoints.

Jobs that write tables or models put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names a
shared filesystem that every executor can reach. The folder is read from the
session. Only a local-mode session without one gets a folder of this
machine, since there every task runs in the same process.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders that this process made, the only ones it may delete.
_made: set[str] = set()
#: Folders of the tables staged since temporary_tables() was entered.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Uses the ``spark.checkpoint.dir`` setting, else the SparkContext's
    checkpoint directory. Raises if neither is set (outside local mode), since
    writing to a machine-local folder would lose data when an executor is lost.
    Jobs assume one writer per materialised mart or model at a time.
    """
    sc = spark.sparkContext
    # The configured folder itself, not the per-application subfolder that
    # SparkContext.getCheckpointDir() adds, so saved models and materialised
    # marts are found again by later applications.
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        # A local session runs every task in this one process, so a folder of
        # this machine is shared by all of them.
        root = tempfile.mkdtemp(prefix="larder-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running jobs that write."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    folder = f"{checkpoint_root(spark)}/larder/{job}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder of run_folder(), or one inside it, through its file system.

    Refuses any folder that this process did not make.
    """
    if not any(folder == made or folder.startswith(f"{made}/") for made in _made) or ".." in folder.split("/"):
        raise ValueError(f"{folder} was not made by this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``staged`` writes within the block when it ends.

    For jobs whose result no longer reads them by then: it has been written or
    collected.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for folder in folders:
            discard(spark, folder)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has completed a write to ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def staged(df, job: str):
    """Write ``df`` to a fresh table in the run folder and read it back.

    Used where a wide, expensive-to-derive table (parsed JSON, typed text
    cells) feeds several passes: each pass then scans plain Parquet columns,
    and the lineage is cut, so a lost executor re-reads files instead of
    recomputing the parse. Within ``temporary_tables`` the table goes when the
    block ends; else it stays for whoever reads the result.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    path = f"{folder}/table"
    if (temporary := _temporary.get()) is not None:
        temporary.append(folder)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
