"""Score documents by their passages with attention-based multiple-instance learning.

Labels belong to documents, not to passages.  The model encodes every passage,
learns gated attention weights that say which passages decide, and scores the
weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.passages import N_FEATURES, describe
from tablefit.llm.text import read_table

#: A document counts as good from this score on.
GOOD = 0.3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Weights by name: ``encode``, ``tanh``, ``gate``, ``attend``, ``score`` and ``bias``.

    Features are standardised by ``mean`` and ``scale`` first.
    """

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, passages: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for documents whose passages start at ``firsts``."""
        w = self.weights
        x = np.column_stack([(passages - self.mean) / self.scale, np.ones(len(passages))])
        h = np.tanh(x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), sigmoid(h @ w["gate"])
        raw = (t * g) @ w["attend"]
        counts = np.diff(np.append(firsts, len(passages)))
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, firsts), counts))
        a = e / np.repeat(np.add.reduceat(e, firsts), counts)
        z = np.add.reduceat(a[:, None] * h, firsts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "counts": counts,
                "p": sigmoid(z @ w["score"] + w["bias"])}

    def gradients(self, passages: np.ndarray, firsts: np.ndarray, labels: np.ndarray,
                  decay: float) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss with weight decay."""
        w, v = self.weights, self.forward(passages, firsts)
        miss = (v["p"] - labels) / len(labels)
        to_z = np.repeat(miss[:, None] * w["score"], v["counts"], axis=0)
        pull = (to_z * (v["h"] - np.repeat(v["z"], v["counts"], axis=0))).sum(axis=1) * v["a"]
        to_t = pull[:, None] * w["attend"] * v["g"] * (1 - v["t"] ** 2)
        to_g = pull[:, None] * w["attend"] * v["t"] * v["g"] * (1 - v["g"])
        to_h = to_z * v["a"][:, None] + to_t @ w["tanh"].T + to_g @ w["gate"].T
        slopes = {"score": v["z"].T @ miss, "bias": miss.sum(keepdims=True),
                  "attend": (v["t"] * v["g"]).T @ pull, "tanh": v["h"].T @ to_t,
                  "gate": v["h"].T @ to_g, "encode": v["x"].T @ (to_h * (1 - v["h"] ** 2))}
        return {k: s + decay * w[k] for k, s in slopes.items()}


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 12, steps: int = 250,
        rate: float = 0.03, decay: float = 1e-4, seed: int = 1) -> PassageModel:
    """Fit by Adam over all ``bags`` at once; ``labels`` are 0 or 1.

    Without any bag the model scores everything 0.5.
    """
    draws = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES + 1, hidden), "tanh": (hidden, hidden),
              "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden,), "bias": (1,)}
    weights = {k: draws.normal(0, 0.3, s) if k != "score" or bags else np.zeros(s)
               for k, s in shapes.items()}
    weights["bias"][:] = 0
    if not bags:
        return PassageModel(weights, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    passages = np.concatenate(bags).astype(np.float64)
    firsts = np.cumsum([0, *[len(bag) for bag in bags[:-1]]])
    model = PassageModel(weights, passages.mean(axis=0), passages.std(axis=0) + 0.01)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, slope in model.gradients(passages, firsts, labels, decay).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) \
                / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _described(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: describe(text).ravel())


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          most: int = 2000) -> PassageModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their id.

    Held-out documents and null labels are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) \
        .select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
    # at most `most` pairs of an id and a label
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")) \
        .select("doc_id", "_label", _described("text").alias("_bag")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    bags = [np.array(r["_bag"], dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit(bags, np.array([float(r["_label"]) for r in rows]))


def score(docs: DataFrame, model: PassageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance of label 1 by the whole text.

    Null and empty texts are scored as one passage without any letter.
    """
    def chance(texts: pd.Series) -> pd.Series:
        bags = [describe(t) for t in texts]
        if not bags:
            return pd.Series([], dtype=float)
        firsts = np.cumsum([0, *[len(bag) for bag in bags[:-1]]])
        return pd.Series(model.forward(np.concatenate(bags), firsts)["p"])

    return docs.withColumn("score", F.pandas_udf(chance, T.DoubleType())(docs[text]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
