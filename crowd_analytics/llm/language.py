"""Language identification in two steps: the language family first, then the language within it.

Texts become counts of hashed byte n-grams. One linear separator per family picks the family; within
it, a linear support vector machine for every pair of languages votes, so that closely related
languages are told apart only by what distinguishes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.llm.text import LOWER, fold_of, portions, row_of

UNDETERMINED = "und"

# Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "indo-aryan": ["hi", "bn", "ur", "mr", "gu", "pa", "ne", "si"],
    "semitic": ["ar", "he", "mt", "am"],
    "dravidian": ["ta", "te", "kn", "ml"],
}

DIMENSIONS = 4096

# How much less usual (nats per n-gram) than any labelled text of a language a text in it may be.
SLACK = 1.0

# Letters stay (lower case), everything else in ASCII counts as a space.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: damped counts of hashed byte 1-, 2- and 3-grams, scaled to length 1, and a constant."""
    x = LETTERS[data].astype(np.uint32)
    row = row_of(bounds)
    total = np.zeros((len(bounds) - 1) * DIMENSIONS)
    gram = np.zeros(len(x), np.uint32)
    for n in (1, 2, 3):
        gram = gram[:len(x) - n + 1] * np.uint32(257) + x[n - 1:] + np.uint32(n)
        slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
        same = row[:len(gram)] == row[n - 1:]
        total += np.bincount((row[:len(gram)] * DIMENSIONS + slot)[same], minlength=len(total))
    counts = np.sqrt(total).reshape(-1, DIMENSIONS)
    norm = np.linalg.norm(counts, axis=1, keepdims=True)
    return np.hstack([counts / np.maximum(norm, 1), np.ones((len(counts), 1))])


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 20.0, passes: int = 20) -> np.ndarray:
    """Weights that separate labels +1 and -1 with the hinge loss, by dual coordinate descent."""
    order, w, a, norm = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(len(y)), (x * x).sum(1)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            new = min(max(a[i] - (y[i] * (x[i] @ w) - 1) / norm[i], 0.0), cost)
            if new != a[i]:
                w += (new - a[i]) * y[i] * x[i]
                a[i] = new
    return w


@dataclass
class LanguageModel:
    """Families with their languages, and the separators of families and of language pairs."""

    families: list[str] = field(default_factory=list)
    languages: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    gram_costs: np.ndarray | None = None
    highest_costs: np.ndarray | None = None

    @classmethod
    def fit(cls, x: np.ndarray, labels: list[str]) -> LanguageModel:
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
        family = np.array([family_of.get(code, code) for code in labels], dtype=object)
        lang = np.array(labels, dtype=object)
        model = cls(sorted(set(family)))
        model.languages = {f: sorted(set(lang[family == f])) for f in model.families}
        if len(model.families) > 1:
            model.family_weights = np.stack(
                [linear_svm(x, np.where(family == f, 1.0, -1.0)) for f in model.families], axis=1)
        for f in model.families:
            for a, b in combinations(model.languages[f], 2):
                rows = (lang == a) | (lang == b)
                model.pair_weights[a, b] = linear_svm(x[rows], np.where(lang[rows] == a, 1.0, -1.0))
        if len(x):
            shares = x[:, :-1] ** 2  # of each n-gram in a text
            own = [shares[lang == code] for code in sorted(set(lang))]
            model.gram_costs = np.stack([-np.log(rows.mean(axis=0) + 1e-6) for rows in own], axis=1)
            model.highest_costs = np.array([(rows @ c).max() for rows, c in zip(own, model.gram_costs.T)]) + SLACK
        return model

    def likely(self, x: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """Whether the n-grams of each row are about as usual in its language as those of the labelled texts in it."""
        place = np.searchsorted(sorted(code for codes in self.languages.values() for code in codes), lang.astype(str))
        costs = x[:, :-1] ** 2 @ self.gram_costs
        return costs[np.arange(len(x)), place] <= self.highest_costs[place]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each row."""
        n = len(x)
        lang, score = np.full(n, UNDETERMINED, dtype=object), np.zeros(n)
        if not self.families:
            return lang, score
        if self.family_weights is None:
            family, sure = np.zeros(n, int), np.ones(n)
        else:
            margins = x @ self.family_weights
            family = margins.argmax(axis=1)
            sure = logistic(margins[np.arange(n), family])
        for k, name in enumerate(self.families):
            rows, codes = np.flatnonzero(family == k), self.languages[name]
            votes = np.zeros((len(rows), len(codes)))
            for (a, b), w in self.pair_weights.items():
                if a in codes:
                    first = logistic(x[rows] @ w)
                    votes[:, codes.index(a)] += first
                    votes[:, codes.index(b)] += 1 - first
            best = votes.argmax(axis=1)
            lang[rows] = np.array(codes, dtype=object)[best]
            share = votes[np.arange(len(rows)), best] / (len(codes) - 1) if len(codes) > 1 else 1.0
            score[rows] = sure[rows] * share
        return lang, score


def logistic(margin: np.ndarray) -> np.ndarray:
    """A margin as a probability; a text on the margin of the training rows (1) gets 0.95."""
    return 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))


def learn_languages(docs: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit the model on the labelled rows of ``docs`` (columns doc_id, text, lang).

    About ``rows_per_language`` texts of each language are used, picked by a hash of text and id;
    rows without text or label are passed over. Only their n-gram counts reach the driver.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {r["lang"]: rows_per_language / r["n"]
              for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return LanguageModel()
    share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) / 1_000_000

    def count(batches):
        for rows, data, bounds in portions(batches, most_rows=512):
            x = features(data, bounds).astype(np.float32)
            yield pa.record_batch([rows.column("lang"), pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "x"])

    rows = known.filter(draw < share).select("lang", "text").mapInArrow(count, "lang string, x binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows]).astype(float) if rows else np.zeros((0, 1))
    return LanguageModel.fit(x, [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score: the language of every whole text and how sure the model is (0 to 1).

    ``und`` with score 0 where the text is null, has no letter, or the model knows no language.
    """
    def label(batches):
        for rows, data, bounds in portions(batches, most_rows=512):
            lang, score = model.predict(features(data, bounds))
            none = ~rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            lang[none], score[none] = UNDETERMINED, 0.0
            yield pa.record_batch([rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, column: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a letter and is likely in the language that the model finds for it.

    A ``column`` of that name is added for the language. A model that knows no language cannot judge, so
    every text with a letter stays, as ``und``.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if column:
        lettered = lettered.withColumn(column, F.lit(UNDETERMINED))
    if not model.families:
        return lettered

    def keep(batches):
        for rows, data, bounds in portions(batches, most_rows=512):
            x = features(data, bounds)
            lang, _ = model.predict(x)
            if column:
                rows = rows.set_column(rows.schema.get_field_index(column), column, pa.array(lang, pa.string()))
            yield rows.filter(pa.array(model.likely(x, lang)))

    return lettered.mapInArrow(keep, lettered.schema)


def held_out_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predictions for every document from a model that never saw fold 0, with that fold marked."""
    model = learn_languages(docs.filter(fold_of(F.col("doc_id"), folds) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == 0).alias("held_out"), "lang_pred", "score")
