"""Keyed tables on plain files that can be replaced, upserted and resumed.

A :class:`VersionedTable` keeps its rows in ``n_slices`` slices, each slice
chosen by a hash of the key. Every change writes new files for the slices it
touches into a fresh ``data/c<commit>`` folder and only then appends one row
per slice to a small commit log. Readers take, per slice, the folder of the
latest logged commit. This gives:

* no job ever overwrites the files it reads (the old version stays whole);
* a crash before the log append leaves the table unchanged, so a retry is safe;
* a change that touches one slice rewrites one slice, not the whole table;
* named progress tags (``epoch:5``, ``slice:12``) let restarted jobs skip work
  that was already committed.

One writer at a time is assumed. The commit log holds one row per slice and
commit, so it grows with the number of commits, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "commit BIGINT, slice INT, path STRING, tag STRING, mode STRING"


def slice_of(key: Column, n_slices: int) -> Column:
    """Slice index 0..n-1 of a key, from a 64-bit hash of the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(n_slices)).cast("int")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, key: str | None = None, n_slices: int = 1):
        if n_slices > 1 and key is None:
            raise ValueError("a sliced table needs a key")
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.n_slices = n_slices
        # This object is the table's only writer, so the log read once stays
        # current as long as every change goes through it.
        self._cache: list[tuple] | None = None

    # ----- log -----------------------------------------------------------
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> list:
        if self._cache is None:
            try:
                self._cache = [
                    tuple(r) for r in self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).collect()
                ]
            except AnalysisException:
                self._cache = []
        return [dict(zip(("commit", "slice", "path", "tag", "mode"), r)) for r in self._cache]

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        if self._cache is not None:
            self._cache.extend(rows)

    def state(self, tag: str | None = None) -> dict[int, list[str]]:
        """Current folders of each slice: the last replacement and the appends after it.

        With ``tag``, as they were after the commit that carries it.
        """
        current: dict[int, list[str]] = {}
        last = min((r["commit"] for r in self._log() if r["tag"] == tag), default=-1) if tag else self.last_commit()
        for r in sorted((r for r in self._log() if r["commit"] <= last), key=lambda r: r["commit"]):
            s = r["slice"]
            if s is None:
                continue
            if r["mode"] == "append":
                current.setdefault(s, [])
                if r["path"]:
                    current[s].append(r["path"])
            else:
                current[s] = [r["path"]] if r["path"] else []
        return current

    def exists(self) -> bool:
        return bool(self.state())

    def tags(self) -> set[str]:
        return {r["tag"] for r in self._log() if r["tag"]}

    def last_commit(self) -> int:
        log = self._log()
        return max((r["commit"] for r in log), default=-1)

    # ----- read ----------------------------------------------------------
    def read(self, slices: list[int] | None = None, schema: str | None = None, tag: str | None = None) -> DataFrame:
        """The table's rows, of some slices or after a tagged commit if asked."""
        st = self.state(tag)
        if not st:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        wanted = range(self.n_slices) if slices is None else slices
        paths = sorted({p for s in wanted for p in st.get(s, [])})
        if not paths:
            any_path = next((p for ps in st.values() for p in ps), None)
            if any_path is None:
                if schema is None:
                    raise FileNotFoundError(f"table {self.root} is empty and has no schema")
                return self.spark.createDataFrame([], schema)
            return self.spark.read.parquet(any_path).limit(0)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # ----- write ---------------------------------------------------------
    def commit(self, df: DataFrame, tag: str | None = None, slices: list[int] | None = None,
               tags: dict[int, str] | None = None) -> int:
        """Write ``df`` as the new content of ``slices`` (all slices when None).

        Rows must belong to the given slices (with one target slice this is
        the caller's promise, not checked). ``tags`` gives slices tags of their own; all
        are published at once. Returns the commit number.
        """
        tags = tags or {}
        commit = self.last_commit() + 1
        folder = f"{self.root}/data/c{commit:08d}"
        targets = list(range(self.n_slices)) if slices is None else sorted(set(slices))
        if self.n_slices == 1:
            df.write.mode("overwrite").parquet(folder)
            rows = [(commit, 0, folder, tags.get(0, tag), "replace")]
        elif len(targets) == 1:
            # One slice: write its folder directly; an empty result still
            # leaves a readable, schema-only folder.
            path = f"{folder}/_slice={targets[0]}"
            df.write.mode("overwrite").parquet(path)
            rows = [(commit, targets[0], path, tags.get(targets[0], tag), "replace")]
        else:
            tagged = df.withColumn("_slice", slice_of(F.col(self.key), self.n_slices)).hint("rebalance", "_slice")
            tagged.write.mode("overwrite").partitionBy("_slice").parquet(folder)
            written = self._written_slices(folder)
            stray = written - set(targets)
            if stray:
                raise ValueError(f"rows for slices {sorted(stray)} outside the committed slices")
            rows = [(commit, s, f"{folder}/_slice={s}" if s in written else None, tags.get(s, tag), "replace") for s in targets]
        self._append_log(rows)
        return commit

    def _written_slices(self, folder: str) -> set[int]:
        try:
            return {r[0] for r in self.spark.read.parquet(folder).select(F.col("_slice").cast("int")).distinct().collect()}
        except AnalysisException:
            return set()

    def mark(self, *tags: str) -> None:
        """Log progress tags without changing any slice."""
        self._append_log([(self.last_commit() + 1, None, None, tag, "mark") for tag in tags])

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Add the rows of ``df`` without rewriting what is stored (unsliced tables only)."""
        if self.n_slices != 1:
            raise ValueError("append is for unsliced tables")
        commit = self.last_commit() + 1
        folder = f"{self.root}/data/c{commit:08d}"
        df.write.mode("overwrite").parquet(folder)
        self._append_log([(commit, 0, folder, tag, "append")])
        return commit


def upsert(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``changes`` plus the stored rows whose key they do not name.

    ``changes`` must hold at most one row per key. Both sides shuffle once on
    the key; the anti join keeps untouched rows as they are.
    """
    kept = stored.join(changes.select(key).hint("merge"), key, "left_anti")
    return kept.unionByName(changes.select(*stored.columns))
