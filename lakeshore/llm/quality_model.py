"""A quality classifier that knows where documents come from.

The evidence of a document is a logistic regression over the make-up of its text.
It is combined with what its host and the path below it usually carry: both rates
are posterior means over the evidence of all documents there, where a path with few
documents leans on its host, and a host with few on the whole corpus.  How strongly
they lean is estimated from how much hosts and paths differ (empirical Bayes).

Rates come from one grouped aggregation, reduced before the shuffle.  The texts are
read once for it and once to be judged, and are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.words import words_of
from lakeshore.session import materialize

#: The model is fitted on at most so many labelled documents, picked by hash.
SAMPLE_DOCUMENTS = 10_000
RIDGE = 1e-3
#: A document is rejected if it is more likely bad than good.
MIN_QUALITY = 0.5

#: Bytes counted together, as shares of a text.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".",
    "comma": b",;:", "loud": b"!?", "symbol": b"#*$%&^~=+@", "markup": b"|<>{}[]\\/_",
    "line": b"\n",
}
CLASS_OF = np.full(256, len(CLASSES))
for number, members in enumerate(CLASSES.values()):
    CLASS_OF[list(members)] = number
FEATURES = len(CLASSES) + 5


def features_of(text: str | None) -> np.ndarray:
    """Shares of character classes, word lengths and repetition, each about 0 to 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = words_of(text)
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256)
    shares = np.bincount(CLASS_OF, counts, len(CLASSES) + 1)[:-1] / n
    pairs = set(zip(words, words[1:], strict=False))
    return np.array([*np.sqrt(np.minimum(shares, 4)), np.log1p(len(words)) / 10,
                     min(len(data) / n, 40) / 10, len(set(words)) / n,
                     len(pairs) / max(len(words) - 1, 1), float(len(words) < 10)])


@dataclass(frozen=True)
class TextModel:
    """Log-odds of good quality: ``bias + weights * (features - centre) / spread``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(((features - self.centre) / self.spread) @ self.weights + self.bias, -20, 20)


def fit(features: np.ndarray, good: np.ndarray) -> TextModel:
    """Ridge logistic regression by Newton's method."""
    if not len(good):
        return TextModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    centre, spread = features.mean(0), features.std(0) + 1e-6
    x = np.column_stack([(features - centre) / spread, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * RIDGE * len(x)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge @ weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, slope)
    return TextModel(centre, spread, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          quality: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> TextModel:
    """Fit the text model on at most ``sample`` labelled documents.  Labels that
    are NULL are left out; without any, every document is as likely good as bad."""
    chosen = (labels.select(F.col(doc_id).alias("_labelled"), F.col(quality).alias("_good"))
              .dropna().orderBy(F.xxhash64("_labelled"), "_labelled", "_good").limit(sample))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(t.as_py()) for t in texts], pa.list_(pa.float64()))

    # The sample has a fixed size, so it is sent to the documents, and at most as
    # many feature rows come back.
    rows = (docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_labelled"))
            .select(features(docs[text]).alias("x"), F.col("_good").cast("double").alias("good"))
            .limit(sample).toArrow())
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return fit(x, rows["good"].to_numpy())


def judge(docs: DataFrame, model: TextModel, host: str = "source", path: str = "lang",
          text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add ``out``, the probability that a document is good, to ``docs``.

    ``host`` and ``path`` name where it comes from, from coarse to fine; a NULL is
    a place of its own.  A NULL text is judged like an empty one.  Rows are kept as
    they are.  A column that is already called ``out`` is replaced.
    """
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        x = np.array([features_of(t.as_py()) for t in texts]).reshape(-1, FEATURES)
        return pa.array(model.log_odds(x))

    docs = docs.drop(out)
    p = probability(F.col("_odds"))
    paths = materialize(
        docs.select(F.col(host).alias("_host"), F.col(path).alias("_path"),
                    evidence(F.col(text)).alias("_odds"))
        .groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_n"), F.sum(p).alias("_sum"),
                                       F.sum(p * p).alias("_squares")), "path-evidence")
    hosts = paths.groupBy(F.col("_host").alias("_of")).agg(
        F.sum("_n").alias("_host_n"), F.sum("_sum").alias("_host_sum"))
    overall = paths.agg(F.sum("_n"), F.sum("_sum"), F.sum("_squares")).first()
    n, mean = overall[0] or 0, (overall[1] or 0) / max(overall[0] or 0, 1)
    within = max((overall[2] or 0) / max(n, 1) - mean ** 2, 1e-6)
    host_lean = leaning(hosts, "_host_n", F.col("_host_sum") / F.col("_host_n"), F.lit(mean), within)
    both = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).withColumn(
        "_host_rate", (F.col("_host_sum") + host_lean * mean) / (F.col("_host_n") + host_lean))
    path_lean = leaning(both, "_n", F.col("_sum") / F.col("_n"), F.col("_host_rate"), within)
    rates = materialize(both.select("_host", "_path", "_n", "_sum", "_host_rate"), "path-rates")

    # Without the document itself, which would otherwise count twice.
    rate = ((F.col("_sum") - p + path_lean * F.col("_host_rate"))
            / (F.col("_n") - 1 + path_lean))
    score = probability(F.col("_odds") + log_odds(rate) - log_odds(F.lit(mean)))
    # The documents travel as one column, so theirs may have any names.
    return (docs.select(F.struct("*").alias("document"), F.col(host).alias("host"),
                        F.col(path).alias("path"), evidence(F.col(text)).alias("_odds"))
            .join(rates, F.col("host").eqNullSafe(F.col("_host"))
                  & F.col("path").eqNullSafe(F.col("_path")))
            .select("document.*", score.alias(out)))


def leaning(places: DataFrame, n: str, mean: Column, above: Column, within: float) -> float:
    """How many documents of evidence the level above is worth: the variance
    within places over the variance between them (method of moments)."""
    total, squares, spread, count = places.agg(
        F.sum(n), F.sum(F.col(n) * F.col(n)), F.sum(F.col(n) * (mean - above) ** 2),
        F.count(F.lit(1))).first()
    if not total or total * total <= squares:
        return 1000.0
    between = (spread - (count - 1) * within) / (total - squares / total)
    return float(np.clip(within / max(between, 1e-9), 1.0, 1000.0))


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(0.999)), F.lit(0.001))
    return F.ln(p / (1 - p))
