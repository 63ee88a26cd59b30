"""Toxicity scores from a classifier that doesn't react to which group a text mentions.

A text's features are the words and the word beginnings that it contains. A logistic
model is fitted on labelled texts. Where such a text names a group of people, a
counterfactual text names another one of the same kind instead, and the fit is charged for the
square of the difference between both scores. A group named more often in toxic texts than in
others thus gets no weight of its own, and neutral mentions of it aren't flagged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.word_table import WordTable

#: Terms of one tuple take each other's place in counterfactual texts.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
)
#: Labelled texts that the fit uses at most, of each label.
TOXIC_ROWS, OTHER_ROWS = 3000, 5000
FEATURES = 4000
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def word_features(text: str) -> list[int]:
    """Feature numbers of a text's words: one for each word, and for its first four and five letters."""
    out = []
    for word in _WORD.findall(text.lower()):
        out.append(zlib.crc32(word.encode()))
        out += [zlib.crc32(b"^" + word[:n].encode()) for n in (4, 5) if len(word) >= n]
    return out


def swap_terms(text: str, groups: Iterable[Iterable[str]]) -> str:
    """The text with each identity term replaced by the next of its group."""
    following = {term: after for group in map(tuple, groups) for term, after in zip(group, group[1:] + group[:1], strict=True)}
    return _WORD.sub(lambda found: following.get(found[0].lower(), found[0]), text)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature number, and the score of a text without any, both before the logistic function."""

    weights: dict[int, float]
    bias: float

    def scores(self, texts: Iterable[str]) -> Iterator[float]:
        """Score of each text between 0 and 1."""
        known = WordTable(lambda words: [tuple(x for x in word_features(word) if x in self.weights) for word in words])
        for text in texts:
            found = set(chain.from_iterable(filter(None, known.values_of(text.split(" ")))))
            yield 1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[x] for x in sorted(found)), -30, 30)))


def fit(features: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, charge: float = 1.0) -> ToxicityModel:
    """Fit the model to the distinct features of labelled texts and of their counterfactuals.

    Keeps the features whose frequency differs most between the labels for the number of texts that
    have them. ``charge`` weighs the squared score differences. Without toxic texts every score is near zero; toxic ones
    alone raise ``ValueError``, since a model that knows nothing else would take every text for toxic.
    """
    n, positive = len(toxic), int(toxic.sum())
    if positive and positive == n:
        raise ValueError("all labelled texts are toxic; the model also needs others")
    if not positive:
        return ToxicityModel({}, -30.0)
    row = np.repeat(np.arange(n), list(map(len, features)))
    names, at, count = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    rate = positive / n
    surplus = np.bincount(at, weights=toxic[row], minlength=len(names)) - count * rate
    clear = np.where(count >= 4, np.abs(surplus) / np.sqrt(count * rate * (1 - rate)), 0)
    best = np.sort(np.argsort(-clear, kind="stable")[:FEATURES])
    best = best[clear[best] > 3]
    names = names[best]
    column = np.full(len(clear), -1)
    column[best] = np.arange(len(best))
    used = column[at] >= 0
    row, column = row[used], column[at][used]
    # Rows of differences between a text's features and its counterfactual's.
    changes = [(i, own, other) for i, (own, other) in enumerate(zip(features, swapped, strict=True)) if other is not None]
    parts = [(k, np.searchsorted(names, x[np.isin(x, names)]), sign) for k, (_, own, other) in enumerate(changes) for x, sign in ((own, 1.0), (other, -1.0))]
    pair = np.concatenate([np.full(len(x), k) for k, x, _ in parts] or [np.zeros(0, int)])
    moved = np.concatenate([x for _, x, _ in parts] or [np.zeros(0, int)])
    signs = np.concatenate([np.full(len(x), sign) for _, x, sign in parts] or [np.zeros(0)])

    weights, bias = np.zeros(len(names)), np.log(rate / (1 - rate))
    step_w, step_b = np.full(len(names), 1e-8), 1e-8
    for _ in range(1200):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights=weights[column], minlength=n), -30, 30)))
        error = score - toxic
        slope = np.bincount(column, weights=error[row], minlength=len(names)) / n + 1e-6 * weights
        if changes:
            drift = np.bincount(pair, weights=signs * weights[moved], minlength=len(changes))
            slope += charge * np.bincount(moved, weights=signs * drift[pair], minlength=len(names)) / len(changes)
        step_w += slope**2
        step_b += error.mean() ** 2
        weights -= 0.3 * slope / np.sqrt(step_w)
        bias -= 0.3 * error.mean() / np.sqrt(step_b)
    return ToxicityModel(dict(zip(names.tolist(), weights.tolist(), strict=True)), float(bias))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Iterable[Iterable[str]] = IDENTITY_TERMS,
    toxic_rows: int = TOXIC_ROWS,
    other_rows: int = OTHER_ROWS,
    charge: float = 1.0,
) -> ToxicityModel:
    """Fit a model on ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels``, joined by ``doc_id``.

    At most ``toxic_rows`` and ``other_rows`` texts of each label are used, chosen by a hash of ``doc_id``; their
    feature numbers come to the driver, where the fit runs. Rows with a null label, id or text are left out.
    """
    terms = [tuple(group) for group in identity_terms]
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(toxic_rows).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(other_rows)
    )

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [sorted(set(word_features(text))) for text in frame["text"]]
            changed = [swap_terms(text, terms) for text in frame["text"]]
            other = [None if a == b else sorted(set(word_features(b))) for a, b in zip(frame["text"], changed, strict=True)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "own": own, "other": other})

    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(extract, "doc_id long, toxic int, own array<long>, other array<long>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).to_pandas()
    return fit(list(rows["own"]), list(rows["other"]), rows["toxic"].to_numpy(float), charge)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column between 0 and 1, higher where toxic is likelier; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.scores(texts)), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score all documents with a model that has seen two thirds of the labels.

    Labels of rows whose CRC-32 of ``doc_id`` leaves remainder 1 when divided by three are held out, to
    measure the model on them. Returns ``doc_id, held_out, score, predicted``, one row per input row.
    """
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    model = train_toxicity(documents, labels.where(~held_out))
    score = toxicity_score(F.col("text"), model)
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``; all of them if no label is toxic."""
    model = train_toxicity(documents, labels)
    return documents.where(toxicity_score(F.col("text"), model) < threshold)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity scores of all documents, to keep abuse out of training data."""
    tables = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(*tables)
