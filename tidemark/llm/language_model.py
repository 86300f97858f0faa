"""Score texts with a log-bilinear language model.

The model predicts every word from the ``REACH`` words before it. The context is
the sum of their vectors, each weighted by a vector of its position; its product
with a vector of each output, plus a bias, gives the outputs' probabilities.

A word is predicted in three steps, so that the cost stays bounded as the
vocabulary grows. The first step chooses one of the ``TOP`` most frequent words
or a group of classes, the second a class of that group, the third a word of that
class. Classes are ranges of all other words in order of their endings, and groups
are neighbouring classes. Up to ``VECTORS`` frequent words have vectors; all others
of a class share one, and their shares in it are those of their smoothed counts. So
every word has a probability, and they add up to one.

The first and the last step are trained with noise-contrastive estimation: the model
learns to tell the outputs of a text from outputs drawn by frequency. Groups have few
classes, which allows exact gradients. Each partition trains on its own documents from
common weights, and the changes are averaged, in ``ROUNDS`` rounds that each take
another share of the documents. Counts cover all training texts: frequent words
go to every worker in a table of bounded size, the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tidemark.llm.common import hashes, sliced, stored, table

TOP = 64
#: Words with vectors of their own; every worker holds these and their gradients' sums.
VECTORS = 65_536
WIDTH = 24
#: How many words before a word tell its context.
REACH = 4
#: Words whose counts every worker holds.
HELD = 200_000
NOISE = 64
#: Words of a class drawn to tell its words in a text from.
DRAWS = 4
ROUNDS = 2
#: Words per training step, and words for which one more partition trains.
BATCH = 16_384
SHARE = 2_000_000
RATE = 0.1
#: Weights that are averaged together.
CHUNK = 4096
END = b"\n"

REST = StructType([StructField("word", LongType()), StructField("n", IntegerType())])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, A-Z in lower case; the place among them of
    every word, text after text, each followed by an end; and how many each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A space after the last word makes an empty one, which stands for the end.
    ended = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(ended)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    distinct[distinct == b""] = END
    return distinct, coded.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def _endings(some: np.ndarray) -> np.ndarray:
    return np.fromiter((256 * w[-1] + w[-2] if len(w) > 1 else 256 * w[0] for w in some), np.int64, len(some))


def _order(ending: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Where words stand among all words in order of their endings."""
    return (ending << 47) | (word.view(np.uint64) >> np.uint64(17)).view(np.int64)


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs: ``word`` (its hash), ``place`` (its ending), ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2000):
            some, which, _ = tokens(batch.column(0))
            columns = hashes(some).view(np.int64), _endings(some), np.bincount(which, minlength=len(some))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "place", "n"])

    counted = texts.select(text).mapInArrow(count, "word bigint, place bigint, n bigint")
    return counted.groupBy("word").agg(F.min("place").alias("place"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """``held`` are sorted hashes of frequent words, with their ``counts`` and
    ``output``. Outputs are the most frequent words, then class by class its words
    with vectors and one for all its others; ``ends`` is where each class ends,
    ``bounds`` the order from which on the next one starts, and ``span`` how many
    classes a group has. ``share`` is how frequent each choice of the first step is,
    ``within`` each word in its class, ``spread`` the log of what a word's count is
    divided by within its output.

    Weights are vectors of words as context (``inputs``), of the choices of the three
    steps with their biases (``heads``, ``classes``, ``members``), and of positions
    (``reach``)."""

    held: np.ndarray
    counts: np.ndarray
    output: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    span: int
    share: np.ndarray
    within: np.ndarray
    spread: np.ndarray
    inputs: np.ndarray
    heads: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    reach: np.ndarray

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return {name: getattr(self, name) for name in ("inputs", "heads", "classes", "members", "reach")}

    @property
    def top(self) -> int:
        return int(self.ends[-1]) - len(self.members)

    def places(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word its hash, its place in ``held`` or -1, and its output."""
        word = hashes(some).view(np.int64)
        at = np.full(len(some), -1)
        if len(self.held):
            found = np.minimum(np.searchsorted(self.held, word), len(self.held) - 1)
            at = np.where(self.held[found] == word, found, -1)
        out = self.output[at] if len(self.held) else np.empty_like(at)
        other = np.flatnonzero(at < 0)
        order = _order(_endings(some[other]), word[other])
        out[other] = self.ends[np.searchsorted(self.bounds, order, side="right")] - 1
        return word, at, out

    def _contexts(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All outputs in a row, each document after ``REACH`` ends; their vectors;
        which ones are a document's own; and the context of each of those, with a
        one for the bias."""
        before = np.repeat(self.places(np.array([END], object))[2], REACH)
        row = np.concatenate([part for d in documents for part in (before, d)])
        sizes = np.array([len(d) + REACH for d in documents])
        own = np.ones(len(row), bool)
        own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(REACH)).ravel()] = False
        near = self.inputs.take(row, axis=0)
        context = np.zeros((len(row), WIDTH + 1), np.float32)
        for back, weights in enumerate(self.reach, 1):
            context[back:, :-1] += weights * near[:-back]
        context[:, -1] = 1
        return row, near, own, context[own]

    def _choices(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first step's choice for each output; and the places of the outputs that
        take further steps, class by class, with their classes."""
        deep = np.flatnonzero(ids >= self.top)
        kind = np.searchsorted(self.ends, ids[deep], side="right")
        first = ids.copy()
        first[deep] = self.top + kind // self.span
        order = np.argsort(kind.astype(np.int16 if len(self.ends) < 2**15 else np.int64), kind="stable")
        return first, deep[order], kind[order]

    def _groups(self, kind: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """For each group that occurs in the ordered classes, where it does and its classes."""
        starts = np.arange(0, len(self.ends) + self.span, self.span)
        cuts = np.searchsorted(kind, starts)
        return ((slice(a, b), slice(c, c + self.span)) for a, b, c in zip(cuts, cuts[1:], starts) if a < b)

    def train(self, documents: list[np.ndarray], random: np.random.Generator, sums: dict[str, np.ndarray]) -> None:
        """One step on the outputs of some documents; changes the weights in place."""
        row, near, own, context = self._contexts(documents)
        ids = row[own]
        first, deep, kind = self._choices(ids)
        noise = random.choice(len(self.share), NOISE, p=self.share)
        offset = np.log(NOISE * self.share).astype(np.float32)
        chosen = self.heads.take(first, axis=0)
        right = 1 - _logistic(np.einsum("ij,ij->i", context, chosen) - offset[first])
        wrong = _logistic(context @ self.heads[noise].T - offset[noise])
        slope = right[:, None] * chosen - wrong @ self.heads[noise]
        changes = [("heads", *_summed(np.append(first, noise), np.vstack([right[:, None] * context, -wrong.T @ context])))]
        if len(deep):
            here = context.take(deep, axis=0)
            member, change, further = self._words(here, ids[deep] - self.top, kind, random)
            changes.append(("members", member, change))
            for at, group in self._groups(kind):
                errors, total, _ = _exponentials(here[at] @ self.classes[group].T)
                errors *= -1 / total[:, None]
                errors[np.arange(len(errors)), kind[at] - group.start] += 1
                further[at] += errors @ self.classes[group]
                _step(self.classes[group], sums["classes"][group], errors.T @ here[at])
            slope[deep] += further
        # What each word added to the contexts of the words after it.
        after = np.zeros_like(near)
        after[own] = slope[:, :-1]
        back = np.zeros_like(near)
        for i, weights in enumerate(self.reach, 1):
            back[:-i] += weights * after[i:]
        reach = np.array([np.einsum("ij,ij->j", after[i:], near[:-i]) for i in range(1, REACH + 1)])
        for name, rows, change in (*changes, ("reach", np.arange(REACH), reach), ("inputs", *_summed(row, back))):
            weights, total = self.weights[name].take(rows, axis=0), sums[name].take(rows, axis=0)
            _step(weights, total, change)
            self.weights[name][rows], sums[name][rows] = weights, total

    def _words(
        self, context: np.ndarray, member: np.ndarray, kind: np.ndarray, random: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The last step's gradients: members and their changes, and those of the
        contexts. Words of one class, which stand together, share their noise."""
        new = np.diff(kind, prepend=-1) > 0
        starts, which = np.flatnonzero(new), np.cumsum(new) - 1
        present = kind[starts]
        begin = np.append(self.top, self.ends[:-1])[present] - self.top
        drawn = np.searchsorted(self.drawn, present[:, None] + random.random((len(present), DRAWS)))
        drawn = np.clip(drawn, begin[:, None], self.ends[present][:, None] - self.top - 1)
        offset = np.log(DRAWS * self.within).astype(np.float32)
        chosen, others = self.members.take(member, axis=0), self.members[drawn].take(which, axis=0)
        right = 1 - _logistic(np.einsum("ij,ij->i", context, chosen) - offset[member])
        wrong = _logistic(np.einsum("ij,ikj->ik", context, others) - offset[drawn].take(which, axis=0))
        slope = right[:, None] * chosen - np.einsum("ik,ikj->ij", wrong, others)
        # Sums along contiguous rows take a fraction of the time of sums down columns.
        across = np.ascontiguousarray(context.T)
        away = np.stack([np.add.reduceat(w * across, starts, axis=1) for w in wrong.T.copy()])
        away = away.transpose(2, 0, 1).reshape(-1, WIDTH + 1)
        return *_summed(np.append(member, drawn), np.vstack([right[:, None] * context, -away])), slope

    @cached_property
    def drawn(self) -> np.ndarray:
        """Where each word ends on a line on which every class is one long."""
        return np.cumsum(self.within)

    def log10(self, documents: list[np.ndarray]) -> np.ndarray:
        """The log probability of each document's outputs."""
        row, _, own, context = self._contexts(documents)
        ids = row[own]
        first, deep, kind = self._choices(ids)
        logs = np.einsum("ij,ij->i", context, self.heads.take(first, axis=0))
        for at in range(0, len(ids), 256):
            logs[at : at + 256] -= _log_total(context[at : at + 256] @ self.heads.T)
        here = context.take(deep, axis=0)
        further = np.einsum("ij,ij->i", here, self.classes.take(kind, axis=0) + self.members.take(ids[deep] - self.top, axis=0))
        for at, group in self._groups(kind):
            further[at] -= _log_total(here[at] @ self.classes[group].T)
        cuts = np.searchsorted(kind, np.arange(len(self.ends) + 1))
        starts = np.append(self.top, self.ends) - self.top
        for c in np.flatnonzero(np.diff(cuts)):
            further[cuts[c] : cuts[c + 1]] -= _log_total(here[cuts[c] : cuts[c + 1]] @ self.members[starts[c] : starts[c + 1]].T)
        logs[deep] += further
        sizes = np.array([len(d) for d in documents])
        return np.add.reduceat(logs.astype(np.float64), np.cumsum(sizes) - sizes) / np.log(10)


def _step(weights: np.ndarray, total: np.ndarray, change: np.ndarray) -> None:
    """Add ``change`` to ``weights``, scaled by the ``total`` of its squares so far."""
    total += change * change
    change *= RATE
    change /= np.sqrt(total)
    weights += change


def _logistic(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x / 2)
    x += 1
    x /= 2
    return x


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Exponentials, the sum of each row, and what was taken off its scores so
    that they stay in range. Overwrites ``scores``."""
    ones, peak = np.ones(scores.shape[1], scores.dtype), 0.0
    if max(scores.max(), -scores.min()) > 60:
        peak = scores.max(axis=1)
        scores -= peak[:, None]
    np.exp(scores, out=scores)
    return scores, scores @ ones, peak


def _log_total(scores: np.ndarray) -> np.ndarray:
    """The log of the sum of each row's exponentials. Overwrites ``scores``."""
    _, total, peak = _exponentials(scores)
    return np.log(total) + peak


def _summed(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` and the sum of the rows of each."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.add.reduceat(rows.take(order, axis=0), first, axis=0)


def _trained(texts: DataFrame, model: Model, text: str, learners: int) -> Model:
    """The model after up to ``learners`` partitions have trained on the texts,
    with their changes averaged by their number of words."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, **{name: w.copy() for name, w in shared.value.weights.items()})
        random = np.random.default_rng(TaskContext.get().partitionId())
        seen, waiting, ready = 0, [], 0
        sums = {name: np.ones_like(w) for name, w in own.weights.items()}
        for batch in sliced(batches):
            some, which, sizes = tokens(batch.column(0))
            for document in np.split(own.places(some)[2][which], np.cumsum(sizes)[:-1]):
                waiting.append(document)
                ready += len(document)
                if ready >= BATCH:
                    own.train(waiting, random, sums)
                    seen, waiting, ready = seen + ready, [], 0
        if waiting:
            own.train(waiting, random, sums)
        if seen + ready:
            change = np.concatenate([(w - shared.value.weights[name]).ravel() for name, w in own.weights.items()]).astype(np.float16)
            chunks = [change[at : at + CHUNK].tobytes() for at in range(0, len(change), CHUNK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(chunks))), pa.array(chunks), pa.array([float(seen + ready)] * len(chunks))], names=["chunk", "change", "size"]
            )

    def mean(made: pa.Table) -> pa.Table:
        sizes = made["size"].to_numpy()
        total = sum(size * np.frombuffer(c.as_py(), np.float16).astype(np.float64) for size, c in zip(sizes, made["change"]))
        return pa.table({"chunk": made["chunk"][:1], "change": [(total / sizes.sum()).astype(np.float32).tobytes()]})

    made = texts.select(text).coalesce(learners).mapInArrow(train, "chunk bigint, change binary, size double")
    rows = made.groupBy("chunk").applyInArrow(mean, "chunk bigint, change binary").collect()
    if not rows:
        return model
    change = np.frombuffer(b"".join(r.change for r in sorted(rows)), np.float32)
    parts = np.split(change, np.cumsum([w.size for w in model.weights.values()])[:-1])
    return replace(model, **{name: w + part.reshape(w.shape) for (name, w), part in zip(model.weights.items(), parts)})


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """Up to ``HELD`` frequent words, the most frequent first. A histogram of the
    counts tells from which count on they are few enough to be collected."""
    level = F.floor(F.log2("n") * 16)
    steps = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, None
    for step in steps:
        total += step["count"]
        if total > HELD:
            break
        least = step["level"]
    frequent = counts.where(level >= least) if least is not None else counts.limit(0)
    return frequent.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def _others(counts: DataFrame, vectors: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """How often words without vectors occur in each class (``n``), and how many there are (``kinds``)."""
    shared = counts.sparkSession.sparkContext.broadcast((np.sort(vectors), bounds))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, bounds = shared.value
        for batch in batches:
            word, place, n = (c.to_numpy() for c in batch.columns)
            other = ~np.isin(word, vectors)
            kind = np.searchsorted(bounds, _order(place[other], word[other]), side="right")
            kinds = np.bincount(kind, minlength=len(bounds) + 1)
            total = np.bincount(kind, n[other], len(bounds) + 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(kinds))), pa.array(total), pa.array(kinds)], names=["class", "n", "kinds"])

    found = counts.select("word", "place", "n").mapInArrow(count, "class bigint, n bigint, kinds bigint")
    return found.groupBy("class").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).toPandas()


def fit(texts: DataFrame, counts: DataFrame, text: str = "text") -> Model:
    """Train a model on ``texts``, whose words have the given ``counts``."""
    held = _most_frequent(counts)
    word, n = held["word"].to_numpy(np.int64), held["n"].to_numpy(np.int64)
    place = _order(held["place"].to_numpy(np.int64), word)
    top, vectors = min(TOP, len(held)), min(VECTORS, len(held))
    # A class has as many words as a group has classes, which makes all steps cheap.
    members = top + np.argsort(place[top:vectors], kind="stable")
    classes = int(len(members) ** (2 / 3)) + 1
    span = int(classes**0.5) + 1
    bounds = place[members[np.arange(1, classes) * len(members) // classes]]
    kind = np.searchsorted(bounds, place, side="right")
    ends = top + np.cumsum(np.bincount(kind[members], minlength=classes) + 1)
    output = ends[kind] - 1
    output[:top] = np.arange(top)
    output[members] = top + np.arange(len(members)) + kind[members]

    seen, spread = np.ones(ends[-1]), np.ones(ends[-1])
    seen[output[:vectors]] += n[:vectors]
    other = _others(counts, word[:vectors], bounds)
    rest = ends[other["class"].to_numpy(np.int64)] - 1
    seen[rest] += other["n"]
    spread[rest] += other["n"] + other["kinds"]
    inside = np.add.reduceat(seen, np.append(top, ends[:-1]))
    groups = np.add.reduceat(inside, np.arange(0, classes, span))
    share = np.append(seen[:top], groups)
    share /= share.sum()
    within = seen[top:] / np.repeat(inside, np.diff(ends, prepend=top))

    def outputs(share: np.ndarray) -> np.ndarray:
        return np.hstack([np.zeros((len(share), WIDTH)), np.log(share)[:, None]]).astype(np.float32)

    order = np.argsort(word)
    model = Model(
        held=word[order],
        counts=n[order],
        output=output[order],
        bounds=bounds,
        ends=ends,
        span=span,
        share=share,
        within=within,
        spread=np.log10(spread),
        inputs=np.random.default_rng(0).normal(0, 0.5, (len(seen), WIDTH)).astype(np.float32),
        heads=outputs(share),
        classes=outputs(inside / groups[np.arange(classes) // span]),
        members=outputs(within),
        reach=np.repeat(1 / np.arange(1, REACH + 1, dtype=np.float32)[:, None], WIDTH, axis=1),
    )
    learners = int(n.sum() + other["n"].sum()) // SHARE + 1
    for part in range(ROUNDS):
        model = _trained(texts.where(F.expr(f"pmod(xxhash64(`{text}`), {ROUNDS}) = {part}")), model, text, learners)
    return model


def scored(docs: DataFrame, model: Model, counts: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: the id, ``n_tokens``, ``n_known`` (tokens that occur in
    the training texts), ``score`` (the model's log10 probability) and
    ``base_score`` (that of the smoothed counts alone).

    Null and empty texts are the end token only. Repeated rows are all scored;
    other columns are ignored. Without training texts all words are unknown."""
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    numbers = [StructField(c, LongType()) for c in ("part", "row", "n_tokens", "n_held")]
    sums = [StructField(c, DoubleType()) for c in ("held", "outputs")]
    schema = StructType([docs.schema[id], *numbers, *sums, StructField("rest", ArrayType(REST))])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, row = shared.value, TaskContext.get().partitionId(), 0
        logs = np.log10(np.append(model.counts, 0) + 1.0)
        shared_out = np.zeros(model.ends[-1], bool)
        shared_out[model.ends - 1] = True
        for batch in sliced(batches):
            some, which, sizes = tokens(batch.column(1))
            word, at, out = model.places(some)
            ends = np.cumsum(sizes)
            # An output of a word with a vector stands for the word; others are shared out by count.
            values = (at >= 0).astype(np.int64), logs[at], -np.where(shared_out[out], model.spread[out], logs[at])
            held, base, within = (np.add.reduceat(v[which], ends - sizes) for v in values)
            within += model.log10(np.split(out[which], ends[:-1]))
            other = np.flatnonzero(at[which] < 0)
            text = np.repeat(np.arange(len(sizes)), sizes)[other]
            pair, times = np.unique(text * len(some) + which[other], return_counts=True)
            rest = pa.StructArray.from_arrays([pa.array(word[pair % len(some)]), pa.array(times.astype(np.int32))], names=REST.names)
            lengths = np.searchsorted(pair, np.arange(len(sizes) + 1) * len(some))
            rest = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), rest)
            columns = np.full(len(sizes), part), row + np.arange(len(sizes)), sizes.astype(np.int64), held, base, within
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), rest], names=schema.names)
            row += len(sizes)

    done = stored(docs.select(id, text).mapInArrow(score, schema), "language_model")
    looked_up = done.select("part", "row", F.explode("rest").alias("r")).select("part", "row", "r.word", F.col("r.n").alias("times"))
    looked_up = looked_up.join(counts.select("word", "n"), "word")
    rare = looked_up.groupBy("part", "row").agg(F.sum("times").alias("n_rare"), F.sum(F.expr("times * log10(n + 1)")).alias("rare"))
    total = F.col("held") + F.coalesce("rare", F.lit(0.0))
    return done.drop("rest").join(rare, ["part", "row"], "left").select(
        id,
        "n_tokens",
        (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * float(np.log10(n + kinds + 1))).alias("base_score"),
        (total + F.col("outputs")).alias("score"),
    )


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model trained on six sevenths of the
    documents, beside that of plain word counts."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.expr("crc32(cast(doc_id AS string)) % 7 = 2")
    training = docs.where(~held_out)
    counts = stored(word_counts(training), "language_model")
    result = scored(docs, fit(training, counts), counts)
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])
