"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text turned into Python objects at a time; one text may be larger.
SLICE_BYTES = 4 << 20

#: Maps A-Z to a-z and every ASCII byte that is no letter or digit to a space.
#: Bytes of 128 and above, which spell all other characters in UTF-8, stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs without ASCII white space."""
    return text.lower().split()


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
        size += length or 0
        if size >= SLICE_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def raw_texts(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    return batch.column(text).cast(pa.binary()).to_pylist()


def map_texts(
    docs: DataFrame,
    prepare: Callable[[], Callable[[list[bytes | None]], list[pa.Array]]],
    results: StructType,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from each text, without a shuffle.

    `prepare` runs once per task and returns a function from a list of UTF-8
    texts (None for null) to one Arrow array per field of `results`. `keep`
    names the input columns to carry along, all by default; a carried column
    named like a result (in any case) gives way to the result.
    """
    taken = {f.name.lower() for f in results}
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names = [f.name for f in kept]
    schema = StructType([*(StructField(f.name, f.dataType) for f in kept), *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                made = compute(raw_texts(part, text))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *made], schema.names)

    return docs.select(*dict.fromkeys([*(f"`{n}`" for n in names), f"`{text}`"])).mapInArrow(run, schema)
