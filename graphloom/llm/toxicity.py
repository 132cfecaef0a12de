"""Toxicity scores from a convolutional text classifier trained in numpy.

Words are hashed to embeddings (of the word and of its first letters, so that inflected forms
share evidence); filters over one, two and three words slide over the whole text; each
filter's largest response feeds a logistic output.  The model learns from every labelled text:
a start is fitted on a few of them, then tasks carry it on over all texts, each over its share, and
the mean of their models is the next start.  It is applied to every document where it lies.

Languages differ in how high harmless texts score, so each has its own threshold, found on
one in five labelled texts, all of which the fit did not see.  The language is guessed from function words of the text
itself; scores are shifted so that 0.5 is the threshold of the text's language.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.rolling import prefix_hashes, span_hashes
from graphloom.llm.storage import Workspace

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
STEM_BYTES = 6
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for",
    "de": "der die und das den von zu mit ist nicht",
    "fr": "le la les et des est une du que pour",
    "es": "el los las y en que por una con del",
}
_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True


def word_buckets(text: str) -> np.ndarray:
    """Two bucket numbers for each word of a text: of the word and of its first letters."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    letter = np.concatenate([[False], _LETTER[data], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros((0, 2), np.int32)
    prefix = prefix_hashes(data)
    both = [span_hashes(prefix, start, e) for e in (end, np.minimum(end, start + STEM_BYTES))]
    return (np.stack(both, axis=1) >> np.uint64(49)).astype(np.int32)


_LANGUAGE = np.zeros(BUCKETS, np.int64)  # 0: no function word
for _i, _words in enumerate(FUNCTION_WORDS.values()):
    _LANGUAGE[word_buckets(_words)[:, 0]] = _i + 1


def language(words: np.ndarray) -> int:
    """Number of the language whose function words are most frequent; 0 if there are none."""
    counts = np.bincount(_LANGUAGE[words[:, 0]], minlength=len(FUNCTION_WORDS) + 1)
    return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0


class Classifier:
    """Convolution over hashed words with max pooling."""

    def __init__(self, dim: int = 12, filters: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.params = {"embed": rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32),
                       "out": rng.normal(0, 0.3, len(WIDTHS) * filters).astype(np.float32), "bias": np.zeros(1, np.float32)}
        for w in WIDTHS:
            self.params[f"conv{w}"] = rng.normal(0, (w * dim) ** -0.5, (w, dim, filters)).astype(np.float32)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def _pooled(self, words: np.ndarray, chunk: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response (at least 0) and where it is (-1: nowhere)."""
        filters = self.params["conv1"].shape[2]
        best, at = np.zeros(len(WIDTHS) * filters, np.float32), np.full(len(WIDTHS) * filters, -1)
        for first in range(0, len(words), chunk):
            own = words[first:first + chunk + max(WIDTHS) - 1]
            x = self.params["embed"][own[:, 0]] + self.params["embed"][own[:, 1]]
            for i, w in enumerate(WIDTHS):
                if len(x) < w:
                    continue
                h = sum(x[j:len(x) - w + 1 + j] @ self.params[f"conv{w}"][j] for j in range(w))
                top, cols = h.argmax(axis=0), slice(i * filters, (i + 1) * filters)
                value = h[top, np.arange(filters)]
                better = value > best[cols]
                best[cols] = np.where(better, value, best[cols])
                at[cols] = np.where(better, top + first, at[cols])
        return best, at

    def logit(self, words: np.ndarray) -> float:
        return float(self._pooled(words)[0] @ self.params["out"] + self.params["bias"][0])

    def score(self, words: np.ndarray) -> float:
        """0 to 1; 0.5 is the threshold of the text's language."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[language(words)] - self.logit(words), -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, share: float, epochs: int = 8) -> None:
        """Go over the texts several times, in another order each time."""
        rng = np.random.default_rng(1)
        orders = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        self.learn(((texts[i], labels[i]) for i in orders), share)

    def learn(self, examples: Iterable[tuple[np.ndarray, int]], share: float, batch: int = 32, rate: float = 0.01) -> int:
        """Adam on the logistic loss; classes weigh the same if ``share`` of the texts are toxic.

        Only one batch is held at a time.  Returns the number of texts.
        """
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        filters, step, seen, examples = self.params["conv1"].shape[2], 0, 0, iter(examples)
        while some := list(islice(examples, batch)):
            grads = {k: np.zeros_like(v) for k, v in self.params.items()}
            for words, label in some:
                best, at = self._pooled(words)
                error = 1 / (1 + np.exp(-np.clip(best @ self.params["out"] + self.params["bias"][0], -30, 30))) - label
                error *= 0.5 / (share if label == 1 else 1 - share) / len(some)
                grads["out"] += error * best
                grads["bias"] += error
                # Only the pooled places get a gradient.
                for f in np.flatnonzero(at >= 0):
                    w, col = WIDTHS[f // filters], f % filters
                    own = words[at[f]:at[f] + w]
                    back = error * self.params["out"][f]
                    grads[f"conv{w}"][:, :, col] += back * (self.params["embed"][own[:, 0]] + self.params["embed"][own[:, 1]])
                    np.add.at(grads["embed"], own, back * self.params[f"conv{w}"][:, None, :, col])
            step, seen = step + 1, seen + len(some)
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.params[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return seen

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.ravel() for v in self.params.values()])

    def take(self, flat: np.ndarray) -> None:
        """Set the parameters from such a row."""
        ends = np.cumsum([v.size for v in self.params.values()])
        self.params = {k: part.reshape(v.shape) for (k, v), part in zip(self.params.items(), np.split(flat, ends[:-1]))}

    def set_thresholds(self, groups: np.ndarray, logits: np.ndarray, toxic: np.ndarray, harmless: np.ndarray, least: int = 20) -> None:
        """The middle of the gap that errs least, for each language with enough of both labels.

        Each entry stands for all texts of a language with that logit: how many are toxic, how many
        harmless.  The labels weigh the same, however many texts have them.
        """
        for group in range(len(self.thresholds)):
            own = np.flatnonzero(groups == group)
            own = own[np.argsort(logits[own])]
            x, bad, good = logits[own], toxic[own], harmless[own]
            if min(bad.sum(), good.sum()) < least:
                continue
            cuts = np.sort(np.append(x, 0.0))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            below = np.searchsorted(x, cuts)
            errors = np.append(0, np.cumsum(bad))[below] * good.sum() + (good.sum() - np.append(0, np.cumsum(good))[below]) * bad.sum()
            best = cuts[errors == errors.min()]
            self.thresholds[group] = best[np.abs(best).argmin()]


def _carried_on(model: Classifier, texts: DataFrame, share: float, tasks: int, pieces: int = 16) -> np.ndarray:
    """The mean of the models that ``tasks`` tasks make of one, each with its share of the texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        n = own.learn(((word_buckets(t), y) for b in batches for t, y in zip(b["text"].to_pylist(), b["toxic"].to_pylist())),
                      share, rate=0.002)
        if n:
            parts = [p.tobytes() for p in np.array_split(own.flat(), pieces)]
            yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array([n] * pieces, pa.int64()),
                                              pa.array(parts, pa.binary())], names=["piece", "n", "params"])

    def mean(models: pa.Table) -> pa.Table:
        n, total = models["n"].to_numpy(), 0
        for i in np.lexsort([models["params"].to_pylist(), n]):  # the same sum in whatever order they come
            total = total + np.frombuffer(models["params"][i].as_py(), np.float32) * (n[i] / n.sum())
        return pa.table({"piece": models["piece"][:1], "params": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    rows = (texts.repartition(tasks, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "toxic")
            .mapInArrow(learn, "piece int, n bigint, params binary")
            .groupBy("piece").applyInArrow(mean, "piece int, params binary").collect())
    return np.concatenate([np.frombuffer(r.params, np.float32) for r in sorted(rows, key=lambda r: r.piece)])


def _logit_counts(model: Classifier, texts: DataFrame) -> DataFrame:
    """How many texts of each language have a logit, in steps of 0.01, by label."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_buckets(t) for t in batch["text"].to_pylist()]
            steps = [round(100 * min(max(shared.value.logit(w), -30), 30)) for w in words]
            yield pa.RecordBatch.from_arrays([pa.array([language(w) for w in words], pa.int32()), pa.array(steps, pa.int32()),
                                              batch["toxic"]], names=["language", "step", "toxic"])

    return (texts.select("text", F.col("toxic").cast("int")).mapInArrow(rate, "language int, step int, toxic int")
            .groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless")))


def fit_classifier(docs: DataFrame, labels: DataFrame, start_rows: int = 4000, rounds: int = 1, **settings) -> Classifier:
    """Fit on all labelled texts but one in five, which set the thresholds.

    The start is fitted on at most ``start_rows`` texts, half of them toxic if there are as many; all
    texts then follow ``rounds`` times.  Labels that are null or lack a document are not used.  The
    same texts give the same model at each run.
    """
    model, ws = Classifier(), Workspace(docs.sparkSession, "toxicity")
    both = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = ws.stage(docs.where("text is not null").select("doc_id", "text").join(both, "doc_id")
                     .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
                     .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0), "labelled-texts")
    seen = known.where("not held")
    n = {r.toxic: r["count"] for r in seen.groupBy("toxic").count().collect()}
    if len(n) == 2:
        order = [F.xxhash64("doc_id"), F.col("doc_id")]
        halves = [seen.where(F.col("toxic") == label).select("doc_id").orderBy(*order).limit(start_rows // 2) for label in (0, 1)]
        # At most ``start_rows`` ids go to the texts, so no other text is moved.
        first = seen.join(F.broadcast(halves[0].unionByName(halves[1])), "doc_id").orderBy("toxic", *order)
        texts, y = zip(*((word_buckets(r.text), r.toxic) for r in first.toLocalIterator()))
        model.fit(list(texts), np.array(y), float(np.mean(y)), **settings)
        total = sum(n.values())
        for _ in range(rounds):
            model.take(_carried_on(model, seen, n[1] / total, tasks=min(64, 1 + total // 2000)))
        counts = np.array([tuple(r) for r in _logit_counts(model, known.where("held")).collect()], np.int64).reshape(-1, 4)
        model.set_thresholds(counts[:, 0], counts[:, 1] / 100, counts[:, 2], counts[:, 3])
    ws.drop_all_but()
    return model


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text.

    A null or empty text has no words and gets the model's score for that; rows are neither
    merged nor dropped; only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(word_buckets(t or "")) for t in batch["text"].to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
