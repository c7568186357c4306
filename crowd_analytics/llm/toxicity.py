"""Toxicity scores from averaged subword embeddings and a linear softmax, trained together.

Every word is a bag of its character n-grams, so a misspelt insult shares most of its vectors with the
spelling seen in training. A text is read in passages of a few words: each passage averages the
embeddings of its n-grams, and the most toxic passage decides, so that one insult counts as much in a
long document as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.text import LOWER, SPACE, fold_of, portions, row_of

BUCKETS = 1 << 16
SHORTEST, LONGEST = 3, 6
WORDS_PER_PASSAGE = 8
DECAY = 1e-5


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte 3- to 6-grams within words (with their edges), the passage of each, and the row of each passage.

    A text without a gram has one passage without grams.
    """
    row = row_of(bounds)
    x = np.where(SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    gap = x == 32
    first = np.zeros(len(x), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = ~gap & (np.r_[True, gap[:-1]] | first)
    word = np.cumsum(starts)
    before = np.r_[0, word][bounds[:-1]]
    passage = np.maximum(word - before[row] - 1, 0) // WORDS_PER_PASSAGE
    per_row = np.maximum(-(-(np.r_[0, word][bounds[1:]] - before) // WORDS_PER_PASSAGE), 1)
    offset = np.r_[0, np.cumsum(per_row)]
    passage += offset[row]
    grams, places = [], []
    gaps = np.r_[0, np.cumsum(gap)]
    gram = x.copy()
    for n in range(2, LONGEST + 1):
        gram = gram[:-1] * np.uint32(16777619) ^ x[n - 1:]
        m = len(gram)
        if n < SHORTEST or not m:
            continue
        # one text, and no gap but at the ends
        whole = (row[:m] == row[n - 1:]) & (gaps[n - 1:n - 1 + m] == gaps[1:1 + m])
        grams.append((((gram[whole] ^ np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16))
        places.append(passage[1:1 + m][whole])
    rows = np.repeat(np.arange(len(per_row)), per_row)
    if not grams:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64), rows
    return np.concatenate(grams), np.concatenate(places), rows


@dataclass
class ToxicityModel:
    """``weight`` is each bucket's embedding times the difference of the softmax columns; ``prior`` stands in for
    passages without n-grams."""

    weight: np.ndarray
    bias: float
    prior: float

    def logits(self, gram: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
        """The logit of each of ``n`` passages."""
        size = np.bincount(place, minlength=n)
        mean = np.bincount(place, self.weight[gram], minlength=n) / np.maximum(size, 1)
        return np.where(size > 0, mean + self.bias, self.prior)

    def worst(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The logit of each text's most toxic passage, and that passage's n-grams."""
        gram, place, rows = subwords(data, bounds)
        logits = self.logits(gram, place, len(rows))
        last = np.searchsorted(rows, np.arange(len(bounds) - 1), side="right") - 1
        best = np.lexsort((logits, rows))[last]
        chosen = np.zeros(len(rows), bool)
        chosen[best] = True
        gram, place = gram[chosen[place]], place[chosen[place]]
        order = np.argsort(place, kind="stable")
        return logits[best], np.split(gram[order], np.searchsorted(place[order], best[1:]))

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        gram, place, rows = subwords(data, bounds)
        logits = self.logits(gram, place, len(rows))
        first = np.searchsorted(rows, np.arange(len(bounds) - 1))
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logits, first), -30, 30)))


class Trainer:
    """Embeddings and softmax columns, trained together with Adam; a text counts by its most toxic passage."""

    def __init__(self, prior: float, width: int = 8, rate: float = 0.05):
        draw = np.random.default_rng(0)
        self.params = [draw.normal(0, 0.1, (BUCKETS, width)), draw.normal(0, 0.1, (width, 2)), np.zeros(2)]
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]
        self.prior, self.rate, self.steps = prior, rate, 0

    def model(self) -> ToxicityModel:
        embed, soft, bias = self.params
        return ToxicityModel(embed @ (soft[:, 1] - soft[:, 0]), float(bias[1] - bias[0]), self.prior)

    def fit(self, passages: list[np.ndarray], text: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """``passages`` holds n-grams, ``text`` the text of each passage, ``labels`` 0 or 1 per text."""
        size = np.array([len(p) for p in passages])
        gram, place = np.concatenate(passages), np.repeat(np.arange(len(passages)), size)
        last = np.cumsum(np.bincount(text, minlength=len(labels))) - 1
        for _ in range(steps):
            now = self.model()
            logit = now.logits(gram, place, len(passages))
            best = np.lexsort((logit, text))[last]
            error = (1 / (1 + np.exp(-np.clip(logit[best], -30, 30))) - labels) / len(labels)
            chosen = np.full(len(passages), -1)
            chosen[best] = np.arange(len(best))
            used = chosen[place] >= 0
            self.step(gram[used], chosen[place[used]], np.maximum(size[best], 1), np.stack([-error, error], axis=1))

    def step(self, gram: np.ndarray, text: np.ndarray, size: np.ndarray, delta: np.ndarray) -> None:
        embed, soft, _ = self.params
        width = range(embed.shape[1])
        mean = np.stack([np.bincount(text, embed[gram, k], minlength=len(size)) for k in width], 1) / size[:, None]
        back = (delta @ soft.T) / size[:, None]
        to_embed = np.stack([np.bincount(gram, back[text, k], minlength=BUCKETS) for k in width], 1)
        self.steps += 1
        for p, g, (m, v) in zip(self.params, [to_embed + DECAY * embed, mean.T @ delta, delta.sum(0)], self.moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, rounds: int = 4) -> ToxicityModel:
    """Fit the model on about ``max_rows`` labelled documents (docs: doc_id, text; labels: doc_id, toxic).

    Rows are picked by a hash of their id. Word parts that are more frequent in toxic texts give a first
    model. In each round the tasks send the passage of every text that looks most toxic so far, and the
    driver goes on training with all passages seen: a few hundred numbers per text and round.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    share = max_rows / max(known.count(), 1)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    joined = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "toxic", "text")
    sample = joined.persist(StorageLevel.DISK_ONLY)
    try:
        return train_on(sample, rounds)
    finally:
        sample.unpersist()


def train_on(sample: DataFrame, rounds: int) -> ToxicityModel:
    def spread(batches):
        found = np.zeros((2, BUCKETS + 1))
        for rows, data, bounds in portions(batches):
            gram, place, passage_row = subwords(data, bounds)
            pairs = np.unique(passage_row[place] * BUCKETS + gram)
            toxic = rows.column("toxic").to_numpy()
            for k in (0, 1):
                found[k, :BUCKETS] += np.bincount((pairs % BUCKETS)[toxic[pairs // BUCKETS] == k], minlength=BUCKETS)
                found[k, BUCKETS] += (toxic == k).sum()
        yield pa.record_batch([pa.array([found.tobytes()], pa.binary())], ["found"])

    parts = sample.mapInArrow(spread, "found binary").toLocalIterator()
    found = sum((np.frombuffer(r["found"]).reshape(2, -1) for r in parts), np.zeros((2, BUCKETS + 1)))
    texts = found[:, BUCKETS]
    prior = float(np.log((texts[1] + 0.5) / (texts[0] + 0.5)))
    if not texts.all():
        return ToxicityModel(np.zeros(BUCKETS), prior, prior)
    rates = np.log((found[:, :BUCKETS] + 0.5) / (texts[:, None] + 1))
    model, trainer = ToxicityModel(rates[1] - rates[0], prior, prior), Trainer(prior)
    passages, text, labels = [], [], {}
    for _ in range(rounds):
        def worst(batches, model=model):
            for rows, data, bounds in portions(batches):
                grams = pa.array([g.tobytes() for g in model.worst(data, bounds)[1]], pa.binary())
                yield pa.record_batch([rows.column("doc_id"), rows.column("toxic"), grams], ["doc_id", "toxic", "grams"])

        for r in sample.mapInArrow(worst, "doc_id long, toxic int, grams binary").collect():
            labels[r["doc_id"]] = r["toxic"]
            passages.append(np.frombuffer(r["grams"], np.uint16))
            text.append(r["doc_id"])
        ids = np.array(sorted(labels))
        order = np.argsort(text, kind="stable")
        trainer.fit([passages[i] for i in order], np.searchsorted(ids, np.array(text)[order]),
                    np.array([labels[i] for i in ids], float), steps=40)
        model = trainer.model()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from ``threshold`` up) of every whole text; null text is empty."""
    def score(batches):
        for rows, data, bounds in portions(batches):
            yield pa.record_batch([rows.column("doc_id"), pa.array(model.score(data, bounds))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Scores of every document from a model that never saw the labels of fold ``held``, with that fold marked."""
    model = learn_toxicity(docs, labels.filter(fold_of(F.col("doc_id"), folds) != held))
    return score_toxicity(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == held).alias("held_out"), "score", "predicted")
