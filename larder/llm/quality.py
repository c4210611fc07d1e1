"""Quality of texts by how well good and bad examples help to compress them.

Two zstandard dictionaries are built, one from good and one from bad texts. A
text like the good ones gets smaller with the first. The difference of its sizes,
relative to its length, becomes a probability by a logistic curve fitted to
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.llm.labelled import fit_logistic, held_out, sample
from larder.llm.texts import map_texts
from larder.workspace import staged

#: Labelled documents of each label that the model learns from, at most.
SAMPLE_DOCS = 6000
#: Parts of a sampled document, of PART_CHARS each, that a dictionary may learn.
SAMPLE_PARTS = 4
PART_CHARS = 1000
DICTIONARY_BYTES = 256 << 10
#: Texts are compressed in pieces, each with the dictionary alone to refer to.
PIECE_BYTES = 1024
LEVEL = 3
#: Documents from this score on are kept.
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (None where a label has no examples) and the logistic curve."""

    good: bytes | None
    bad: bytes | None
    slope: float = 0.0
    constant: float = 0.0


def _dictionary(texts: list[bytes]) -> bytes | None:
    """A trained dictionary, or the texts themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES] or None


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False)


def size_difference(model: QualityModel):
    """A function from a text to (size with bad - size with good) / length."""
    if model.good is None or model.bad is None:
        return lambda text: 0.0
    good, bad = _compressor(model.good).compress, _compressor(model.bad).compress

    def difference(text: bytes | None) -> float:
        total = 0
        for i in range(0, len(text or b""), PIECE_BYTES):
            piece = text[i : i + PIECE_BYTES]
            total += len(bad(piece)) - len(good(piece))
        return total / max(1, len(text or b""))

    return difference


def _map_difference(docs: DataFrame, model: QualityModel, name: str, text: str, keep: list[str] | None) -> DataFrame:
    def prepare():
        difference = size_difference(model)
        return lambda texts: [pa.array([difference(t) for t in texts], pa.float64())]

    return map_texts(docs, prepare, StructType([StructField(name, DoubleType())]), text, keep)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from up to SAMPLE_DOCS documents of each label that are not held out.

    The curve is fitted to differences by dictionaries from the other half of the
    documents, so it sees them as it will see new texts.
    """
    chosen = sample(docs.select("doc_id", F.col(text).alias("text")), labels.select("doc_id", F.col(label).alias("label")), "label", SAMPLE_DOCS)
    # Written once: the steps below read it three times, and finding it takes a pass over all documents.
    chosen = staged(chosen.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))), "quality")
    length = F.length("text")
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLE_PARTS - 1)),
        lambda i: F.substring("text", (i * F.greatest(length - PART_CHARS, F.lit(0)) / (SAMPLE_PARTS - 1)).cast("int") + 1, F.lit(PART_CHARS)),
    )
    rows = sorted(chosen.select("doc_id", "half", "label", F.explode(F.array_distinct(spread)).alias("part")).where("part != ''").collect())

    def dictionaries(halves: tuple[int, ...]) -> QualityModel:
        return QualityModel(*(_dictionary([r.part.encode() for r in rows if r.half in halves and r.label == v]) for v in (1, 0)))

    seen = []
    for half in (0, 1):
        unseen = chosen.where(F.col("half") == half)
        seen += _map_difference(unseen, dictionaries((1 - half,)), "difference", "text", ["label"]).collect()
    x = np.array([[r.difference, 1.0] for r in seen]).reshape(-1, 2)
    y = np.array([float(r.label) for r in seen])
    slope, constant = fit_logistic(x, y) if len(seen) else (0.0, 0.0)
    if 0 < y.sum() < len(y):
        # Labels are sampled evenly, as far as they go; add the log odds of the corpus instead.
        counts = dict(map(tuple, labels.where(~held_out()).groupBy(label).count().collect()))
        constant += np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    model = dictionaries((0, 1))
    return QualityModel(model.good, model.bad, float(slope), float(constant))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that a text is good.

    Only the text counts. Null and empty texts get the score of texts that both
    dictionaries compress alike; so do all texts if one label had no examples.
    """
    scored = _map_difference(docs, model, "score", text, keep)
    return scored.withColumn("score", 1 / (1 + F.exp(-(F.col("score") * model.slope + model.constant))))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that score KEEP_SCORE or more, with their columns as they were."""
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), F.col(text).alias("text"))
    scored = score_quality(rows, train(docs, labels, text), keep=["doc"])
    return scored.where(F.col("score") >= KEEP_SCORE).select("doc.*")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: whether it was held out, its quality score and the decision."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
