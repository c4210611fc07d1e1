"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each linear model sees the words
that tell most about its category, a few measures of the text's surface, and the
probabilities of the categories before it. In training those come from models
that have not seen the document (out of fold), so that a later model learns to
trust them no more than they deserve.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from larder.llm.labelled import fit_logistic, held_out, sample
from larder.llm.texts import alphanumeric_words, map_texts

#: Labelled documents with and without the last category that the chain learns from, at most of each.
SAMPLE_DOCS = 5000
#: Words that each model looks at.
TELLING_WORDS = 250
#: Longer words also count by their first bytes, which inflected forms share.
STEM_BYTES = 6
FOLDS = 3
#: Strength of the pull of weights towards 0.
RIDGE = 0.5
#: Names bytes as characters, since a beginning may end within a character.
BYTES = "latin-1"
SURFACE = ("length", "capitals", "signs", "repeats")

LETTERS = np.zeros(256, np.int8)
LETTERS[65:91] = 1
LETTERS[33:48] = LETTERS[58:65] = LETTERS[91:97] = LETTERS[123:127] = 2


def terms(words: list[bytes]) -> set[bytes]:
    """Distinct words, and beginnings of longer words with a star."""
    distinct = set(words)
    return distinct | {w[:STEM_BYTES] + b"*" for w in distinct if len(w) > STEM_BYTES}


def surface(text: bytes, words: list[bytes]) -> list[float]:
    """Length, share of capitals and of punctuation, and share of repeated words."""
    capitals, signs = np.bincount(LETTERS[np.frombuffer(text, np.uint8)], minlength=3)[1:].tolist()
    size = max(1, len(text))
    return [np.log1p(len(words)) / 10, capitals / size, signs / size, 1 - len(set(words)) / max(1, len(words))]


@dataclass(frozen=True)
class Link:
    """One model of the chain."""

    category: str
    words: dict[bytes, float]
    surface: list[float]
    earlier: list[float]
    constant: float

    def probability(self, terms: set[bytes], surface: list[float], earlier: list[float]) -> float:
        total = self.constant + sum(self.words[w] for w in self.words.keys() & terms)
        total += sum(a * b for a, b in zip(self.surface, surface)) + sum(a * b for a, b in zip(self.earlier, earlier))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


@dataclass
class Chain:
    links: list[Link] = field(default_factory=list)

    def predict(self, text: bytes | None) -> list[float]:
        words = alphanumeric_words(text or b"")
        present, measures, found = terms(words), surface(text or b"", words), []
        for link in self.links:
            found.append(link.probability(present, measures, found))
        return found


def _telling_words(rows: DataFrame, category: str) -> list[bytes]:
    """Words whose documents differ most in the category from all documents."""
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum(category), F.lit(0))).first()
    if not 0 < positive < n:
        return []
    share = positive / n
    counts = rows.select(category, F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("k"))
    spread = F.sqrt(F.col("n") * share * (1 - share) + 1)
    best = counts.where("n >= 3").orderBy(F.desc(F.abs(F.col("k") - F.col("n") * share) / spread), "word").limit(TELLING_WORDS)
    return [r.word.encode(BYTES) for r in best.collect()]


def train(docs: DataFrame, labels: DataFrame, categories: list[str], text: str = "text") -> Chain:
    """Learn a chain for the 0/1 columns `categories` of `labels`, in that order.

    At most SAMPLE_DOCS documents with and without the last category are read, and none
    that are held out. Rows with a null category don't count. A category with
    one value only is predicted as its smoothed share.
    """
    whole = labels.select("doc_id", *categories).dropna()
    chosen = sample(docs.select("doc_id", F.col(text).alias("text")), whole, categories[-1], SAMPLE_DOCS)

    def prepare():
        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            words = [alphanumeric_words(t or b"") for t in texts]
            measures = [surface(t or b"", w) for t, w in zip(texts, words)]
            return [pa.array([[w.decode(BYTES) for w in terms(ws)] for ws in words], pa.list_(pa.string())), pa.array(measures, pa.list_(pa.float64()))]

        return compute

    made = StructType([StructField("words", ArrayType(StringType())), StructField("surface", ArrayType(DoubleType()))])
    rows = map_texts(chosen, prepare, made, "text", ["doc_id", *categories]).cache()
    telling = [_telling_words(rows, c) for c in categories]
    every = sorted({w for words in telling for w in words})
    seen = rows.select("doc_id", *categories, "surface", F.array_intersect("words", F.lit([w.decode(BYTES) for w in every]).cast("array<string>")).alias("words"))
    found = sorted(seen.collect(), key=lambda r: r.doc_id)
    rows.unpersist()
    column = {w: i for i, w in enumerate(every)}
    present = np.zeros((len(found), len(every)))
    for i, r in enumerate(found):
        present[i, [column[w.encode(BYTES)] for w in r.words]] = 1
    measures = np.array([r.surface for r in found]).reshape(-1, len(SURFACE))
    fold = np.arange(len(found)) % FOLDS
    # Documents with the last category are sampled apart; weigh them as in the corpus.
    counts = dict(map(tuple, whole.where(~held_out()).groupBy(categories[-1]).count().collect()))
    last = np.array([r[categories[-1]] for r in found], float)
    rarer = {v: counts.get(v, 0) / max(1, (last == v).sum()) for v in (0, 1)}
    weight = np.where(last == 1, rarer[1], rarer[0]) / max(rarer.values(), default=1) if len(found) else last
    chain, earlier = Chain(), np.zeros((len(found), 0))
    for category, words in zip(categories, telling):
        y = np.array([r[category] for r in found], float)
        x = np.hstack((present[:, [column[w] for w in words]], measures, earlier, np.ones((len(found), 1))))
        if 0 < y.sum() < len(y):
            unseen = np.zeros(len(y))
            for k in range(FOLDS):
                w = fit_logistic(x[fold != k], y[fold != k], RIDGE, weight=weight[fold != k])
                unseen[fold == k] = 1 / (1 + np.exp(-np.clip(x[fold == k] @ w, -30, 30)))
            w = fit_logistic(x, y, RIDGE, weight=weight)
        else:
            share = (y.sum() + 0.5) / (len(y) + 1)
            unseen, w = np.full(len(y), share), np.zeros(x.shape[1])
            w[-1] = np.log(share / (1 - share))
        a, b = len(words), len(words) + len(SURFACE)
        chain.links.append(Link(category, dict(zip(words, w[:a].tolist())), w[a:b].tolist(), w[b:-1].tolist(), float(w[-1])))
        earlier = np.hstack((earlier, unseen[:, None]))
    return chain


def score_categories(docs: DataFrame, chain: Chain, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the probability of each category, as a column named after it.

    Whole texts count; null is empty. Input columns of these names give way.
    """

    def prepare():
        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            return [pa.array(column, pa.float64()) for column in zip(*map(chain.predict, texts))]

        return compute

    return map_texts(docs, prepare, StructType([StructField(link.category, DoubleType()) for link in chain.links]), text, keep)


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its toxicity score and decision, and the score of low quality.

    The labels mark toxic and low-quality texts. Low quality comes first in the
    chain, since the damaged words of such texts hide toxic ones.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", (1 - F.col("quality")).cast("int").alias("low_quality"), F.col("toxic").cast("int"))
    scored = score_categories(docs, train(docs, labels, ["low_quality", "toxic"]), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxic").alias("score"), (F.col("toxic") >= 0.5).cast("int").alias("predicted"), "low_quality"
    )
