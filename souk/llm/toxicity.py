"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word stems is learned from labelled texts: a stem belongs to it if toxic texts
hold it so much oftener than others that chance is an unlikely reason. Gradient-boosted trees
then weigh how densely such stems stand, how near to words that address the reader, and
the rates of capitals, marks and disguised spellings. An isotonic curve, fitted on texts that
neither the lexicon nor the trees have seen, turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import stored

#: Labelled texts to learn from; of more, as many are drawn by a hash of their id.
MOST_LABELLED = 30_000
#: Stems kept, the surest first.
MOST_STEMS = 5_000
STEM_LENGTHS = (4, 5, 6)
LEAST_TEXTS = 4
LEAST_LOG_ODDS = 1.0
NEAR_WORDS = 5
THRESHOLD = 0.7
#: Parts in ten of the labelled texts for lexicon, trees and calibration.
PARTS = {"lexicon": (0, 5), "trees": (5, 8), "curve": (8, 10)}

FEATURES = ("log_words", "hits_per_word", "hits", "strongest", "near_address", "capitals", "marks", "disguised")
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine sie ihr tu te toi ton ta vous votre tú ti tus usted".split())
#: Characters that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[^\W\d_][\d@$!*._-]+[^\W\d_]")
REMEMBERED_WORDS = 200_000


def plain_word(chunk: str) -> tuple[str, bool]:
    """The word in lower case without marks around it, and whether its spelling was disguised."""
    word = _EDGE.sub("", chunk)
    if word.isalpha():
        return word.lower(), False
    if _INNER.search(word):
        return re.sub(r"[\W\d_]+", "", word.lower().translate(DISGUISE)), True
    return word.lower(), False


def stems(word: str) -> set[str]:
    """The whole word and its beginnings; a dot tells them apart."""
    return {word + "."} | {word[:n] for n in STEM_LENGTHS if len(word) >= n} if word else set()


class Features:
    """Dense features of texts; what is known of a word is remembered in the worker."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}
        self.table, self.rows = np.zeros((0, 5), "f4"), []  # rows: of words not in the table yet

    def _learn(self, chunk: str) -> int:
        word, disguised = plain_word(chunk)
        weight = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        marks = sum(not c.isalnum() for c in chunk)
        self.rows.append((weight, word in SECOND_PERSON, len(word) > 1 and chunk.isupper(), marks, disguised))
        self.known[chunk] = at = len(self.table) + len(self.rows) - 1
        return at

    def of(self, texts: pd.Series) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.table = self.table[:0]
        split = [t.split() if t else [] for t in texts]
        ids = [[i if (i := self.known.get(c)) is not None else self._learn(c) for c in chunks] for chunks in split]
        if self.rows:
            self.table = np.concatenate((self.table, np.array(self.rows, "f4")))
            self.rows.clear()
        out = np.zeros((len(split), len(FEATURES)))
        for n, own in enumerate(ids):
            if own:
                weight, address, capital, marks, disguised = self.table[own].T
                hit = np.flatnonzero(weight)
                you = np.flatnonzero(address)
                near = 0.0
                if len(hit) and len(you):
                    at = np.searchsorted(you, hit)
                    gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - hit), np.abs(hit - you[np.maximum(at - 1, 0)]))
                    near = float((gap <= NEAR_WORDS).mean())
                size = len(own)
                out[n] = (math.log1p(size), len(hit) / size, len(hit), weight.max(), near, capital.sum() / size,
                          marks.sum() / size, disguised.sum() / size)
        return out


_WORKER: dict[int, Features] = {}


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """`docs` with the FEATURES of column text as a vector in column _features."""
    shipped = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most MOST_STEMS entries

    @F.pandas_udf("array<double>")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WORKER.setdefault(hash(frozenset(shipped.value.items())), Features(shipped.value))
        for batch in texts:
            yield pd.Series(list(known.of(batch)))

    return docs.withColumn("_features", array_to_vector(run("text")))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems typical of toxic texts, with the least log odds that chance leaves likely.

    `labelled` has text and toxic (0 or 1). Equal texts count once.
    """
    once = labelled.select("text", "toxic").distinct()
    totals = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                words = {plain_word(c)[0] for c in set((text or "").split())}
                counts[int(label)].update({s for w in words for s in stems(w)})
            yield pd.DataFrame([(s, n, counts[0][s]) for s, n in counts[1].items()]
                               + [(s, 0, n) for s, n in counts[0].items() if s not in counts[1]],
                               columns=["stem", "toxic", "clean"])

    sums = once.mapInPandas(count, "stem string, toxic bigint, clean bigint").groupBy("stem").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    odds = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 1.64 * F.sqrt(1 / a + 1 / b)
    found = sums.filter(F.col("a") >= LEAST_TEXTS).withColumn("odds", odds).filter(F.col("odds") > LEAST_LOG_ODDS)
    return {r["stem"]: r["odds"] for r in found.orderBy(F.desc("odds"), "stem").limit(MOST_STEMS).collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    #: The calibration curve: from each output on, the probability between which values are drawn as lines.
    outputs: list[float]
    probabilities: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` with `score` (0 to 1) and `predicted` (1 from THRESHOLD on); columns of those names are
        replaced. NULL and empty texts are scored as texts without words."""
        docs = docs.drop("score", "predicted")
        if self.trees is None:
            scored = docs.withColumn("score", F.lit(self.probabilities[0]))
        else:
            raw = self.trees.transform(features(docs, self.lexicon)).withColumn(
                "_output", vector_to_array("_probability")[1])
            scored = raw.withColumn("score", self._curve()).select(*docs.columns, "score")
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def _curve(self):
        x, y = self.outputs, self.probabilities
        if not x:
            return F.col("_output")
        curve = F.lit(y[-1])
        for a, b, p, q in reversed(list(zip(x, x[1:], y, y[1:]))):
            line = F.lit(p) if a == b or p == q else p + (F.col("_output") - a) * ((q - p) / (b - a))
            curve = F.when(F.col("_output") <= b, line).otherwise(curve)
        return F.when(F.col("_output") <= x[0], F.lit(y[0])).otherwise(curve)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """(doc_id, text, toxic) of at most about `most` labelled documents, drawn by a hash of doc_id."""
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # about `most` rows of two numbers


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) and the texts of `docs`.

    Without labelled texts of both kinds there is nothing to learn: every text then gets the share of toxic labels.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))
    rows = stored(labelled_texts(docs, labels, most).withColumn("part", part), "labelled-texts")
    share = {name: rows.filter(F.col("part").between(a, b - 1)) for name, (a, b) in PARTS.items()}
    kinds = share["trees"].agg(F.countDistinct("toxic")).first()[0]
    if kinds < 2:
        return ToxicityModel({}, None, [], [rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]])
    lexicon = learn_lexicon(share["lexicon"])
    known = stored(features(share["trees"].union(share["curve"]), lexicon).select(
        "part", "_features", F.col("toxic").cast("double").alias("label")), "toxicity-features")
    in_trees = F.col("part") < PARTS["trees"][1]
    learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=12, maxDepth=3, maxBins=64, seed=7)
    # Column names of their own, so that columns of the documents never clash.
    learner.setPredictionCol("_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    trees = learner.fit(known.filter(in_trees).coalesce(4))
    outputs = trees.transform(known.filter(~in_trees)).select("label", vector_to_array("_probability")[1].alias("output"))
    outputs = stored(outputs.coalesce(1), "toxicity-outputs")
    if outputs.agg(F.countDistinct("label")).first()[0] < 2:
        return ToxicityModel(lexicon, trees, [], [])
    curve = IsotonicRegression(featuresCol="output", labelCol="label").fit(outputs)
    return ToxicityModel(lexicon, trees, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())
