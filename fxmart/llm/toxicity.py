"""Toxicity scores by weak supervision: many voters, a label model, a linear classifier.

Words and word beginnings that mark toxic training texts are dealt to many
small lexicons.  Each lexicon, and the given label, is a voter.  A generative
model estimates how reliable each voter is and how far voters repeat each
other, and gives every training text a posterior label.  A logistic
regression learns the posteriors from the single terms and scores any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, written
from fxmart.llm.shingles import blocks

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that serve as patterns; they are written with a trailing ``*``.
BEGINNINGS = (4, 5)
#: A text with this score or more counts as toxic.
TOXIC_FROM = 0.3


def text_terms(text: str | None) -> set[str]:
    """Lower-case words of a text and the beginnings of its longer words."""
    words = set(LETTERS.findall(text.lower())) if text else set()
    return words.union(f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; the words of a text count once each."""
        words = set(LETTERS.findall(text.lower())) if text else set()
        get = self.weights.get
        total = self.intercept + sum(get(w, 0.0) for w in words)
        for n in BEGINNINGS:
            total += sum(get(f"{begin}*", 0.0) for begin in {w[:n] for w in words if len(w) > n})
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def posterior_labels(votes: np.ndarray, given: np.ndarray, passes: int = 50) -> np.ndarray:
    """Posterior probability of toxicity from votes (rows by voters, 0 or 1) and given labels.

    Expectation maximisation estimates how often each voter fires on toxic and
    on clean texts; the given label is the last voter.  Voters that agree
    beyond what the posterior explains are correlated, and each one's evidence
    is divided by the number of voters that it stands for.
    """
    every = np.column_stack([votes, given]).astype(float)
    belief = np.where(given > 0, 0.9, 0.05)
    for _ in range(passes):
        prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        hit = (belief @ every + 0.5) / (belief.sum() + 1)
        false = ((1 - belief) @ every + 0.5) / ((1 - belief).sum() + 1)
        rest = every - belief[:, None] * hit - (1 - belief)[:, None] * false
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        related = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 1)
        share = 1 / related.sum(axis=1)
        evidence = every * np.log(hit / false) + (1 - every) * np.log((1 - hit) / (1 - false))
        fresh = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ share, -30, 30)))
        done = np.abs(fresh - belief).max() < 1e-4
        belief = fresh
        if done:
            break
    return belief


def fitted(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, passes: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    ones = np.column_stack([x, np.ones(len(x), dtype=x.dtype)])
    weights = ahead = np.zeros(ones.shape[1], dtype=x.dtype)
    y = y.astype(x.dtype)
    step = 4 / max(1.0, float(np.linalg.eigvalsh(ones.T @ ones / len(ones))[-1]))
    for k in range(passes):
        slope = ones.T @ (1 / (1 + np.exp(-np.clip(ones @ ahead, -30, 30))) - y) / len(y)
        slope[:-1] += penalty * ahead[:-1]
        fresh = ahead - step * slope
        ahead = fresh + k / (k + 3) * (fresh - weights)
        weights = fresh
    return weights[:-1], float(weights[-1])


def drawn(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` rows, or all if there are fewer, drawn by a hash of ``doc_id``."""
    share = min(1.0, sample_rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**15)) < int(10**15 * share))


def train_toxicity(labelled: DataFrame, terms: int = 1000, sample_rows: int = 10_000, lexicons: int = 20, least_surprise: float = 30) -> ToxicityModel:
    """Train on ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Training uses about ``sample_rows`` labelled texts, drawn by a hash of
    their id, however many there are.  The ``terms`` most telling terms among
    them are kept.  Without any toxic text every score is close to 0.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            found = [sorted(text_terms(text)) for text in part["text"]]
            yield pd.DataFrame({"toxic": np.repeat(part["toxic"].to_numpy(), [len(f) for f in found]), "term": [t for f in found for t in f]})

    rows = written(drawn(labelled, sample_rows).select("text", F.col("toxic").cast("int").alias("toxic")).repartition(64), "toxicity-sample")
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, float(np.log((toxic + 0.1) / (clean + 1))))
    counts = rows.mapInPandas(find, "toxic int, term string").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    # Log-likelihood ratio of a term's split against that of all texts; chance alone seldom reaches 30.
    expected = (F.col("bad") + F.col("good")) * toxic / (toxic + clean)
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / expected) + F.col("good") * F.log(F.greatest("good", F.lit(0.5)) / (F.col("bad") + F.col("good") - expected)))
    best = counts.where("bad > 0").where(F.col("bad") > 2 * expected).where(surprise >= least_surprise).orderBy(surprise.desc(), "term").limit(terms).collect()
    if not best:
        return ToxicityModel({}, float(np.log((toxic + 0.1) / (clean + 1))))
    place = {r["term"]: k for k, r in enumerate(best)}

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            yield pd.DataFrame({"toxic": part["toxic"], "hits": [sorted(place[t] for t in text_terms(text) if t in place) for text in part["text"]]})

    sample = rows.mapInPandas(hits, "toxic int, hits array<int>").collect()
    x = np.zeros((len(sample), len(place)), dtype=np.float32)
    for row, found in enumerate(sample):
        x[row, found["hits"]] = 1
    given = np.array([r["toxic"] for r in sample], dtype=float)
    votes = np.column_stack([x[:, k::lexicons].any(axis=1) for k in range(min(lexicons, len(place)))])
    weights, intercept = fitted(x, posterior_labels(votes, given))
    return ToxicityModel({term: float(weights[k]) for term, k in place.items()}, intercept)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null or empty text gets the score of no evidence."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(text) for text in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def model_of(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> ToxicityModel:
    """Train on about ``sample_rows`` labelled documents that are not held out.

    The labels are drawn before they meet their texts, so only drawn texts move.
    """
    known = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = written(drawn(known, sample_rows), "chosen-labels")
    return train_toxicity(written(documents.select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts"), sample_rows=sample_rows)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; those from ``TOXIC_FROM`` on count as toxic."""
    documents = table(spark, folder, "documents")
    scores = toxicity_scores(documents, model_of(documents, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
