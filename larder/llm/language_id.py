"""Language of whole texts, by a recurrent network that labels every byte.

The network reads a text in both directions and gives each byte the odds of
each language; their mean over the text is the document's. It learns from a
bounded sample of documents whose language is known, the same number for each
language, and knows no words or alphabets beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from larder.llm.bidirectional import STRETCH, ByteLabeller
from larder.llm.labelled import held_out
from larder.llm.texts import map_texts

#: Documents of each language that the network learns from, about and at most,
#: and stretches taken from each, spread over its text.
SAMPLE_DOCS = 800
MOST_DOCS = 1200
STRETCHES = 4
#: The most frequent languages are learned, up to this many.
LANGUAGES = 200
#: Steps of learning, each on 128 stretches of the sample.
STEPS = 250
#: Language of a text without letters.
UNKNOWN = "und"
#: One part in so many, and which, is held out.
PARTS, PART = 3, 1


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteLabeller

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for each text; UNKNOWN and 0 if it has no letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        read = [t if t and has_letter(t) else b"" for t in texts]
        odds = self.network.pooled(read)
        best = odds.argmax(axis=1).tolist()
        named = [self.languages[b] if t else UNKNOWN for b, t in zip(best, read)]
        return named, np.clip(odds.max(axis=1), 0, 1).tolist()


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text holds a letter of any alphabet."""
    return text.upper() != text.lower() or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "ignore")))


def _sample(docs: DataFrame, text: str, lang: str) -> list:
    """Stretches of some documents of each language, the same ones on every run.

    Documents are chosen by a hash of their id, with odds that make about
    SAMPLE_DOCS of each language. No more than MOST_DOCS for each count, which
    matters only where very many rows share an id.
    """
    counts = docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n"))
    # At most LANGUAGES rows, so every task can hold them.
    learned = F.broadcast(counts.orderBy(F.desc("n"), "lang").limit(LANGUAGES))
    mixed = F.xxhash64(F.col("doc_id").cast("string"))
    parts = 1 << 40
    held = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: (i * F.length("text") / STRETCHES).cast("int")))
    some = (
        docs.select("doc_id", F.col(lang).alias("lang"), F.col(text).alias("text"))
        .join(learned, "lang")
        .where(F.length("text") > 0)
        .where(F.pmod(mixed, F.lit(parts)) * F.col("n") < F.lit(float(parts) * SAMPLE_DOCS))
        .select("lang", mixed.alias("mixed"), F.transform(held, lambda at: F.substring(F.col("text"), at + 1, F.lit(STRETCH))).alias("stretches"))
    )
    few = some.limit(MOST_DOCS * LANGUAGES).collect()
    return sorted(few, key=lambda r: (r.lang, r.mixed, r.stretches))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages that `lang` names; rows without one, or without text, don't count."""
    taken: dict[str, int] = {}
    stretches, labels = [], []
    for row in _sample(docs, text, lang):
        taken[row.lang] = taken.get(row.lang, 0) + 1
        if taken[row.lang] <= MOST_DOCS:
            for stretch in row.stretches:
                stretches.append(stretch.encode()[:STRETCH].ljust(STRETCH, b"\0"))
                labels.append(len(taken) - 1)
    network = ByteLabeller.new(len(taken))
    if len(taken) > 1:
        network.train(np.frombuffer(b"".join(stretches), np.uint8).reshape(-1, STRETCH).T, np.array(labels), STEPS)
    return LanguageModel(list(taken), network)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and lang_score, the language of each whole text and its probability.

    A null or empty text, or one without a letter, has the language UNKNOWN and
    score 0. Every document is judged by its text alone, so repeated rows agree.
    Input columns of these names give way. `keep` names the columns to carry.
    """

    def prepare():
        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            named, scores = model.predict(texts)
            return [pa.array(named, pa.string()), pa.array(scores, pa.float64())]

        return compute

    return map_texts(docs, prepare, StructType([StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]), text, keep)


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    apart = F.coalesce(held_out(parts=PARTS, part=PART), F.lit(False))
    found = label_languages(docs, train(docs.where(~apart)), keep=["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
