"""A keyed store that takes changes without touching the rows it holds.

Rows lie in a table bucketed by key. Changes go to a second table with the same
buckets, so reading joins the two bucket by bucket: neither side is shuffled, and
an upsert writes as much as it brings. When many changes have gathered, they
are merged into a new bucketed table.

A log row, written last, publishes each change. What a stopped writer left
behind carries an unpublished name and is never read. One writer at a time is
assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.utils import AnalysisException

BUCKETS = 32
#: Published changes from which the store is merged.
MANY_CHANGES = 50
LOG_SCHEMA = "number BIGINT, kind STRING, name STRING, tag STRING"


class BucketedStore:
    """Rows of ``schema`` with at most one row per ``key``; other sessions open it by its folder."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.schema = StructType([f for f in schema])
        self.buckets = buckets

    # ----- log ------------------------------------------------------------
    def _log(self) -> list:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log").collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r.number)

    def _publish(self, kind: str, name: str, tag: str | None) -> None:
        number = max((r.number for r in self._log()), default=-1) + 1
        self.spark.createDataFrame([(number, kind, name, tag)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def exists(self) -> bool:
        return bool(self._log())

    def tags(self) -> set[str]:
        return {r.tag for r in self._log() if r.tag}

    def _state(self) -> tuple[str, list]:
        """Where the rows lie, and the changes published since they were written."""
        log = self._log()
        at = max((i for i, r in enumerate(log) if r.kind == "rows"), default=None)
        if at is None:
            raise FileNotFoundError(f"store {self.folder} holds nothing yet")
        return log[at].name, log[at + 1 :]

    # ----- tables -----------------------------------------------------------
    def _table(self, path: str, schema: StructType) -> str:
        """The catalog's name of the bucketed table at ``path``: only the catalog knows of buckets."""
        name = f"larder_store_{hashlib.sha1(path.encode()).hexdigest()[:20]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING PARQUET "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        return name

    def _changes(self) -> str:
        return self._table(f"{self.folder}/changes", StructType([*self.schema]).add("_name", StringType()).add("_number", LongType()))

    def _insert(self, rows: DataFrame, table: str) -> None:
        # One task for each bucket, so that each gets one file.
        rows.repartition(self.buckets, F.col(self.key)).write.insertInto(table)

    # ----- changes ------------------------------------------------------------
    def load(self, rows: DataFrame, tag: str | None = None) -> None:
        """Make ``rows`` the whole content."""
        path = f"{self.folder}/rows/{uuid.uuid4().hex}"
        self._insert(rows.select(*self.schema.names), self._table(path, self.schema))
        self._publish("rows", path, tag)

    def branch(self, folder: str) -> BucketedStore:
        """A store of its own in ``folder`` that starts with this one's loaded rows, without copying them."""
        path, changes = self._state()
        if changes:
            raise ValueError("merge the changes first")
        new = BucketedStore(self.spark, folder, self.key, self.schema, self.buckets)
        new._publish("rows", path, None)
        return new

    def upsert(self, changes: DataFrame, tag: str | None = None) -> None:
        """Insert new keys and replace the rows of known ones. ``changes`` has one row per key."""
        name, number = uuid.uuid4().hex, len(self._log())
        rows = changes.select(*self.schema.names, F.lit(name).alias("_name"), F.lit(number).cast("long").alias("_number"))
        self._insert(rows, self._changes())
        self._publish("change", name, tag)
        if len(self._state()[1]) > MANY_CHANGES:
            self.load(self.read())

    def read(self) -> DataFrame:
        """The current rows."""
        path, published = self._state()
        rows = self.spark.table(self._table(path, self.schema))
        if not published:
            return rows
        changes = self.spark.table(self._changes()).where(F.col("_name").isin([r.name for r in published]))
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.names), "_number").alias("_new"))
        merged = rows.select(self.key, F.struct(*self.schema.names).alias("_old")).join(latest, self.key, "full_outer")
        return merged.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")
