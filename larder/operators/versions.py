"""Product versions in the catalogue export.

The export holds one row per exported product version. Codes are compared
after trimming outer white space; rows with a null or blank code belong to no
product. The latest version of a code is the row with the greatest
``last_modified_datetime``, then the greatest ``rev``, then the greatest
``product_name`` in binary order (null lowest).

Reductions per code use ``groupBy`` with ``max`` over a struct that leads with
the ordering fields. That aggregate is partial: each map task folds its own
rows first, so even a code holding a third of all rows never gathers its rows
in one task, unlike a window with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.codes import code_status, trimmed_code
from larder.operators.cleaning import cast_double, q
from larder.workspace import staged

ORDER_FIELDS = ("last_modified_datetime", "rev", "product_name")
#: Bits that mark repeated codes by their hash: 4 MB, whatever the number of codes.
CODE_BITS = 1 << 25


def with_code(df: DataFrame, code: str = "code") -> DataFrame:
    """Rows with a non-blank code, the code trimmed."""
    t = trimmed_code(q(code))
    return df.where(t != "").withColumn(code, t)


def version_key(df: DataFrame) -> Column:
    """Struct that orders rows from oldest to latest version, whole row last."""
    rest = [c for c in df.columns if c not in ORDER_FIELDS]
    return F.struct(*[q(c) for c in ORDER_FIELDS], F.struct(*[q(c) for c in rest]).alias("_row"))


def latest_versions(df: DataFrame, code: str = "code", with_count: bool = False) -> DataFrame:
    """One row per code: the full latest version (plus ``versions`` if asked)."""
    keyed = with_code(df, code)
    aggs = [F.max(version_key(keyed)).alias("_latest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    g = keyed.groupBy(code).agg(*aggs)
    cols = [F.col(f"_latest.{c}").alias(c) for c in ORDER_FIELDS] + [
        F.col(f"_latest._row.`{c}`").alias(c) for c in df.columns if c not in ORDER_FIELDS and c != code
    ]
    out = g.select(F.col(code), *cols, *(["versions"] if with_count else []))
    return out.select(*[q(c) for c in df.columns], *(["versions"] if with_count else []))


def duplicate_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """Codes with more than one row: rows, distinct versions, first and last change."""
    return (
        with_code(df, code)
        .groupBy(code)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("last_modified_t").alias("versions"),
            F.min("last_modified_datetime").alias("first_modified"),
            F.max("last_modified_datetime").alias("last_modified"),
        )
        .where(F.col("rows") > 1)
    )


def invalid_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """Rows whose code is null, blank or not all digits, with ``reason``."""
    s = code_status(q(code))
    return df.withColumn("reason", s).where(F.col("reason") != "valid")


def key_status(df: DataFrame, code: str = "code") -> DataFrame:
    """Every row with its trimmed code and status: keyed, duplicate or missing.

    Only the codes that occur more than once are joined back. Rows without a
    code get keys of their own that match none of them (codes are trimmed and
    these start with a space), so that they spread over the tasks of the join.
    """
    t = trimmed_code(q(code))
    missing = t.isNull() | (t == "")
    apart = F.concat(F.lit(" "), F.pmod(F.xxhash64(*[q(c) for c in df.columns]), F.lit(100_003)).cast("string"))
    rows = df.withColumn("_key", F.when(missing, apart).otherwise(t))
    repeated = with_code(df.select(q(code)), code).groupBy(q(code).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    status = F.when(F.col("_key").startswith(" "), "missing").when(F.col("_n").isNull(), "keyed").otherwise("duplicate")
    # The codes are looked up, not merged: whole rows would have to be sorted for that.
    return rows.join(repeated.hint("shuffle_hash"), "_key", "left").withColumn("status", status).withColumn(code, t).drop("_key", "_n")


def apart_by_code(df: DataFrame, code: str = "code") -> tuple[DataFrame, DataFrame]:
    """Rows whose code surely occurs in no other row, the code trimmed, and all other rows as they are.

    Repeated codes set bits by their hash, and every task gets all bits, so the first rows are
    told apart where they lie, without a shuffle. All rows of a repeated code are among the others, with
    rows without a code and the few whose code shares a bit with a repeated one.
    """
    t = trimmed_code(q(code))
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(CODE_BITS)) + 1
    repeated = with_code(df.select(q(code)), code).groupBy(q(code)).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(bit(q(code)).alias("_bit"))
    bits = repeated.groupBy(F.bitmap_bucket_number("_bit").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    rows = df.withColumn("_part", F.bitmap_bucket_number(bit(t))).join(F.broadcast(staged(bits, "repeated_codes")), "_part", "left")
    at = F.bitmap_bit_position(bit(t))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    alone = F.coalesce((t != "") & (F.coalesce(F.getbit(byte, (at % 8).cast("int")), F.lit(0)) == 0), F.lit(False))
    return rows.where(alone).select(*map(q, df.columns)).withColumn(code, t), rows.where(~alone).select(*map(q, df.columns))


def value_changes(df: DataFrame, columns: Sequence[str], code: str = "code", time: str = "last_modified_datetime") -> DataFrame:
    """Every value that differs from the one in the version just before.

    Rows of one code and time are one version, whose value is the greatest
    number among them, null if there is none. Returns (code, changed_at,
    column_name, value_before, value_after).

    Versions are sorted in ranges, not in one group for each code, so a code with
    very many versions spreads over tasks; the first version of a range meets
    the last one of the range before.
    """
    rows = with_code(df.select(q(code), q(time).alias("at"), *map(q, columns)), code).withColumnRenamed(code, "code")
    several = rows.groupBy("code").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").select("code")
    numbers = cast_double(rows.join(several, "code", "left_semi"), columns)
    greatest = [F.max(F.nanvl(q(c), F.lit(None).cast("double"))).alias(c) for c in columns]
    versions = numbers.groupBy("code", "at").agg(*greatest).select("code", "at", F.array(*map(q, columns)).alias("values"))
    ranges = staged(versions.repartitionByRange("code", "at").withColumn("part", F.spark_partition_id()), "versions")
    here = F.struct("code", "at", "values")
    ends = ranges.groupBy("part").agg(F.max_by(here, F.struct("code", "at")).alias("last"))
    # One row for each range: a small table.
    ends = F.broadcast(ends.select("part", F.lag("last").over(Window.orderBy("part")).alias("before_part")))
    before = F.lag(here).over(Window.partitionBy("part").orderBy("code", "at"))
    pairs = ranges.withColumn("before", before).join(ends, "part").withColumn("before", F.coalesce("before", "before_part"))
    names = F.array(*map(F.lit, columns))
    cells = F.arrays_zip(names.alias("column_name"), F.col("before.values").alias("value_before"), F.col("values").alias("value_after"))
    changed = F.filter(cells, lambda c: ~c["value_before"].eqNullSafe(c["value_after"]))
    return pairs.where(F.col("before.code") == F.col("code")).select("code", F.col("at").alias("changed_at"), F.inline(changed)).toDF(
        "code", "changed_at", "column_name", "value_before", "value_after"
    )
