"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. How likely each is depends on the
line's own features, on those of the lines before and after it, and on the
labels of its neighbours. The field is fitted on documents labelled as a whole,
whose lines all take the document's label. A document's score is the mean
probability that a line is good, weighted by the lines' lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from tidemark.llm.common import annotate, table

#: Labelled documents that the field is fitted on, at most.
SAMPLE = 4000
#: Lines in a training sequence; longer documents give several.
SEQUENCE = 40
STEPS = 150
ACCEPT = 0.3

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!?#$%&*+<=>@\\^_`{|}~"
_STOPS = b".,;:"
FEATURES = 13


def _share(line: bytes, kind: bytes) -> float:
    return 1 - len(line.translate(None, kind)) / len(line)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that is not blank, and the lines' lengths in bytes."""
    rows, sizes = [], []
    for line in text.encode("utf-8", "replace").split(b"\n") if text else ():
        tokens = line.split()
        if not tokens:
            continue
        n = len(tokens)
        upper, marks, fresh = _share(line, _UPPER), _share(line, _MARKS), len(set(tokens)) / n
        rows.append(
            (
                1.0,
                np.log1p(n) / 4,
                len(line) / n / 10,
                upper,
                upper > 0.4,
                marks,
                marks > 0.05,
                marks > 0.2,
                _share(line, _DIGITS),
                _share(line, _STOPS) * 10,
                fresh,
                fresh < 0.3,
                n > 8 and fresh < 0.6,
            )
        )
        sizes.append(len(line))
    return np.array(rows, dtype=np.float32).reshape(-1, FEATURES), np.array(sizes, dtype=np.float64)


def _with_neighbours(rows: np.ndarray) -> np.ndarray:
    edge = np.zeros((1, FEATURES), dtype=rows.dtype)
    return np.hstack([rows, np.vstack([edge, rows[:-1]]), np.vstack([rows[1:], edge])])


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    """Sequences of different lengths in one array, with zeros after their ends."""
    out = np.zeros((len(parts), max(map(len, parts)), *parts[0].shape[1:]))
    for row, part in zip(out, parts):
        row[: len(part)] = part
    return out


def forward_backward(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of a batch of two-state chains.

    ``odds`` holds each line's log odds of being good, padded after ``lengths``;
    ``links`` the log weights of a label given the one before. Returns each
    line's probability of being good and each chain's expected label pairs."""
    n, width = odds.shape
    node = np.stack([np.zeros_like(odds), odds], axis=2)
    node = np.exp(node - node.max(axis=2, keepdims=True))
    weight = np.exp(links - links.max())
    inside = np.arange(width) < lengths[:, None]
    ahead, behind = np.empty_like(node), np.ones_like(node)
    ahead[:, 0] = node[:, 0] / node[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        step = (ahead[:, t - 1] @ weight) * node[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((n, 2, 2))
    for t in range(width - 2, -1, -1):
        later = node[:, t + 1] * behind[:, t + 1]
        joint = ahead[:, t, :, None] * weight * later[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        going = inside[:, t + 1]
        pairs[going] += joint[going]
        step = later @ weight.T
        behind[:, t] = np.where(going[:, None], step / step.sum(axis=1, keepdims=True), 1.0)
    good = ahead * behind
    return np.where(inside, good[:, :, 1] / good.sum(axis=2), 0.0), pairs


@dataclass(frozen=True)
class LineField:
    """Fitted weights. ``base`` is the score of a text without lines."""

    weights: np.ndarray
    links: np.ndarray
    base: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        scores = np.full(len(texts), self.base)
        made = [line_features(t) for t in texts]
        order = sorted((i for i, (rows, _) in enumerate(made) if len(rows)), key=lambda i: len(made[i][0]))
        for at in range(0, len(order), 256):
            some = order[at : at + 256]
            odds = _padded([_with_neighbours(made[i][0]) @ self.weights for i in some])
            good, _ = forward_backward(odds, np.array([len(made[i][0]) for i in some]), self.links)
            sizes = _padded([made[i][1] for i in some])
            scores[some] = (good * sizes).sum(axis=1) / sizes.sum(axis=1)
        return np.clip(scores, 0.0, 1.0)


def fit(documents: list[tuple[np.ndarray, int]], steps: int = STEPS) -> LineField:
    """Fit the field to the line features and labels of documents, by gradient
    ascent on the likelihood of the labels. Without any, every text scores 0.5."""
    base = float(np.mean([y for _, y in documents])) if documents else 0.5
    chains = [
        (part, y)
        for rows, y in documents
        for whole in [_with_neighbours(rows)]
        for part in (whole[a : a + SEQUENCE] for a in range(0, len(whole), SEQUENCE))
    ]
    weights, links = np.zeros(3 * FEATURES), np.zeros((2, 2))
    if not chains:
        return LineField(weights, links, base)
    lengths = np.array([len(x) for x, _ in chains])
    labels = np.array([y for _, y in chains], dtype=float)
    rows = _padded([x for x, _ in chains])
    truth = np.where(np.arange(rows.shape[1]) < lengths[:, None], labels[:, None], 0.0)
    held = np.zeros((2, 2))
    held[0, 0], held[1, 1] = ((lengths - 1) * (1 - labels)).sum(), ((lengths - 1) * labels).sum()
    total = lengths.sum()
    theta, mean, spread = np.zeros(3 * FEATURES + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        good, pairs = forward_backward(rows @ theta[:-4], lengths, theta[-4:].reshape(2, 2))
        slope = np.append(np.einsum("ntf,nt->f", rows, truth - good), (held - pairs.sum(axis=0)).ravel())
        slope = slope / total - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2), base)


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id: str = "doc_id", text: str = "text", label: str = "quality"
) -> LineField:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash
    of their ids. Only their line features reach the driver. Labels that are
    null or have no document are left out, and so are texts without lines."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id), id).limit(sample)
    texts = docs.select(id, F.col(text).alias("_text")).join(F.broadcast(chosen), id)

    def flat(values: list[str | None]) -> pa.Array:
        return pa.array([line_features(v)[0].ravel() for v in values], pa.list_(pa.float32()))

    rows = annotate(texts, ["_text"], "_rows", ArrayType(FloatType()), flat).orderBy(id, F.xxhash64("_text")).select("_rows", "_label")
    made = [(np.array(r._rows, dtype=np.float32).reshape(-1, FEATURES), int(r._label)) for r in rows.toLocalIterator()]
    return fit([(x, y) for x, y in made if len(x)])


def with_quality(docs: DataFrame, field: LineField, text: str = "text", column: str = "quality_score") -> DataFrame:
    """Add ``column``, the probability from 0 to 1 that a text is good. Null,
    empty and blank texts get the share of good documents in the training
    sample. All other columns are kept; one named ``column`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return annotate(docs, [text], column, DoubleType(), lambda texts: pa.array(shared.value.scores(texts)))


def held_out(id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.expr(f"crc32(cast(`{id}` AS string)) % 5 = 0")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score and whether it is accepted. Learns
    from the labels of four fifths of the documents; the rest are held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    field = fit_on_sample(docs, table(spark, root, "labels").where(~held_out()))
    return with_quality(docs, field).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        F.expr(f"int(quality_score >= {ACCEPT})").alias("predicted"),
    )
