"""Bounded samples of labelled documents, and logistic regression, for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Documents that classifiers never learn from: one part in `parts` by CRC-32 of the id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """Up to `most` documents of each value (0, 1) of a label, with the columns of `labels`.

    The choice is by hash of the id, so reruns agree. Labels are cut down before
    they meet the texts: the join is with a small table.
    """
    known = labels.where(F.col(doc_id).isNotNull() & ~held_out(doc_id)).dropDuplicates([doc_id])
    mixed = F.xxhash64(F.col(doc_id).cast("long"))
    some = [known.where(F.col(label) == value).orderBy(mixed, doc_id).limit(most) for value in (0, 1)]
    return docs.join(F.broadcast(some[0].unionAll(some[1])), doc_id)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 50, weight: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression on few columns, by Newton steps; `weight` is of rows."""
    w = np.zeros(x.shape[1])
    weight = np.ones(len(y)) if weight is None else weight
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (weight * (y - p)) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
