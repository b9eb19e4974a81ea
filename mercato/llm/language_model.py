"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored by word classes: the network predicts the next word's class from
all words before it, and the class's words share its probability by their counts in the
training documents. The most frequent words have a class each; the others are classed by
their endings. The counts cover all training documents. The network (a GRU in numpy) is
fitted by truncated backpropagation: gradients stop at the start of a window, while the
state is carried on. A bounded sample gives the weights to start from; then the network learns
from every word of all training documents, in many tasks at once. Scoring carries the state through the
whole document, however long.

Each worker holds the counts of the most frequent words. The other occurrences are few and
meet their counts in a join, so no word is left out and none is common enough to be a
hot key there.

Defined cases: a null text is an empty one and has the end token alone. Repeated rows count
for training, and give a row each. Without training documents all words are unknown and all
classes equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import mix, plain, slices, text_bytes, words_with_places

#: Words whose counts every worker holds, at 18 bytes each.
FREQUENT = 1_000_000
#: Classes of one word, the first being the end token's, and classes by ending.
SINGLE = 96
ENDINGS = 32
CLASSES = SINGLE + ENDINGS
HIDDEN = 24
#: Training documents that the network is fitted to first, and how.
SAMPLE = 2_000
STREAMS = 96
WINDOW = 16
PASSES = 2
#: Streams side by side when the network learns from all training documents.
WIDE = 512
#: Documents that are scored side by side.
SIDE_BY_SIDE = 1_024

_END = 0
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _softmax_parts(state: np.ndarray, net: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    logits = state @ net["out"] + net["bias"]
    logits -= logits.max(axis=-1, keepdims=True)
    return logits, np.exp(logits)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def advance(net: dict[str, np.ndarray], fed: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: the new state, and the gates that training needs. ``fed`` is the last word's input to the gates."""
    inner = h @ net["state"]
    gates = _sigmoid(fed[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(fed[:, 2 * HIDDEN :] + reset * inner[:, 2 * HIDDEN :])
    return new + keep * (h - new), keep, reset, new, inner[:, 2 * HIDDEN :]


def start_network(class_counts: np.ndarray) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    share = (class_counts + 1) / (class_counts.sum() + len(class_counts))
    return {
        "in": rng.normal(0, 0.1, (CLASSES, 3 * HIDDEN)).astype(np.float32),
        "state": rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
        "out": np.zeros((HIDDEN, CLASSES), np.float32),
        "bias": np.log(share).astype(np.float32),
    }


def window_gradients(
    net: dict[str, np.ndarray], before: np.ndarray, target: np.ndarray, h: np.ndarray
) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Loss in nats a word, its gradients within the window, and the state to carry on.

    ``before`` and ``target`` hold classes by step and stream. A state ends with its document.
    """
    steps, width = before.shape
    states, caches = [], []
    for t in range(steps):
        h = h * (before[t] != _END)[:, None]
        new_h, *cache = advance(net, net["in"][before[t]], h)
        caches.append((h, *cache))
        h = new_h
        states.append(h)
    all_states = np.stack(states)
    logits, likely = _softmax_parts(all_states, net)
    total = likely.sum(axis=-1, keepdims=True)
    rows = np.arange(steps)[:, None], np.arange(width)[None, :], target
    loss = float((np.log(total[..., 0]) - logits[rows]).mean())
    error = likely / total
    error[rows] -= 1
    error /= steps * width
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    grads["out"] = all_states.reshape(-1, HIDDEN).T @ error.reshape(-1, CLASSES)
    grads["bias"] = error.sum(axis=(0, 1))
    back = error @ net["out"].T
    carried = np.zeros_like(h)
    inputs = np.empty((steps, width, 3 * HIDDEN), h.dtype)
    for t in reversed(range(steps)):
        old, keep, reset, new, inner = caches[t]
        d = back[t] + carried
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (old - new) * keep * (1 - keep)
        d_reset = d_new * inner * reset * (1 - reset)
        fed = np.concatenate([d_keep, d_reset, d_new], axis=1)
        inputs[t] = fed
        fed[:, 2 * HIDDEN :] *= reset
        grads["state"] += old.T @ fed
        carried = (d * keep + fed @ net["state"].T) * (before[t] != _END)[:, None]
    fed_classes = (before.reshape(-1, 1) == np.arange(CLASSES)).astype(h.dtype)
    grads["in"] = fed_classes.T @ inputs.reshape(-1, 3 * HIDDEN)
    return loss, grads, h


def fit_network(
    documents: list[np.ndarray], net: dict[str, np.ndarray], passes: int = PASSES, pace: float = 0.01, updates: int = 200, most: int = STREAMS
) -> dict[str, np.ndarray]:
    """Truncated backpropagation over the documents' classes, laid end to end in parallel streams, from the weights of ``net``."""
    if not documents:
        return net
    words = np.concatenate(documents).astype(np.int64)
    # A small sample is read in fewer streams, which gives more updates.
    streams = max(1, min(most, len(words) // (updates * WINDOW)))
    length = -(-len(words) // streams)
    # The last stream is filled up from the first document, so no word is left out.
    words = np.resize(words, streams * length)
    target = words.reshape(streams, length).T
    before = np.append(_END, words[:-1]).reshape(streams, length).T
    windows = [(a, min(length, a + WINDOW)) for a in range(0, length, WINDOW)]
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step, steps = 0, passes * len(windows)
    for _ in range(passes):
        h = np.zeros((streams, HIDDEN), np.float32)
        for a, b in windows:
            _, grads, h = window_gradients(net, before[a:b], target[a:b], h)
            step += 1
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            rate = pace * (1 - 0.9 * step / steps)
            for k, g in grads.items():  # Adam, with clipped gradients
                g = g / max(1.0, size)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                correct = (mean[k] / (1 - 0.9**step), square[k] / (1 - 0.99**step))
                net[k] = (net[k] - rate * correct[0] / (np.sqrt(correct[1]) + 1e-8)).astype(np.float32)
    return net


def class_scores(net: dict[str, np.ndarray], documents: list[np.ndarray]) -> np.ndarray:
    """Natural log-likelihood of each whole document's classes. Each ends with the end token."""
    scores = np.zeros(len(documents))
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    for at in range(0, len(order), SIDE_BY_SIDE):
        group = order[at : at + SIDE_BY_SIDE]
        lengths = np.array([len(documents[i]) for i in group])
        h = np.zeros((len(group), HIDDEN), np.float32)
        last = np.full(len(group), _END)
        for first in range(0, int(lengths[0]), WINDOW):
            active = int(np.searchsorted(-lengths, -first, "left"))  # longer than what has been read
            steps = min(WINDOW, int(lengths[0]) - first)
            target = np.full((steps, active), _END)
            for k in range(active):
                part = documents[group[k]][first : first + steps]
                target[: len(part), k] = part
            before = np.concatenate([last[None, :active], target[:-1]])
            fed, h, states = net["in"][before], h[:active], np.empty((steps, active, HIDDEN), np.float32)
            for t in range(steps):
                h = advance(net, fed[t], h)[0]
                states[t] = h
            logits, likely = _softmax_parts(states, net)
            gained = np.take_along_axis(logits, target[..., None], axis=2)[..., 0] - np.log(likely.sum(axis=-1))
            real = np.arange(steps)[:, None] + first < lengths[None, :active]
            scores[group[:active]] += (gained * real).sum(axis=0, dtype=np.float64)
            last = target[-1]
    return scores


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, by sorted hashes, and the totals of all training words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int
    documents: int
    class_tokens: np.ndarray
    class_types: np.ndarray

    def read(self, part: pa.Array) -> tuple[np.ndarray, ...]:
        """Each word's hash, whether it is frequent, its count if so and its class; and where texts start."""
        hashes, bounds, begins, ends = words_with_places(part)
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        hit = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        classes = (SINGLE + endings(text_bytes(part), begins, ends)).astype(np.int16)
        classes[hit] = self.classes[at[hit]]
        counts = np.zeros(len(hashes), np.int64)
        counts[hit] = self.counts[at[hit]]
        return hashes, hit, counts, classes, bounds


def endings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A class for each word by its last two bytes, ASCII letters being equal in either case."""
    last = _LOWER[data[ends - 1]]
    second = np.where(ends - begins > 1, _LOWER[data[np.maximum(ends - 2, 0)]], np.uint64(0))
    return (mix(last * np.uint64(256) + second + np.uint64(1)) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = plain(batch["text"])
        for low, high in slices(texts):
            part = texts.slice(low, high - low)
            hashes, _, begins, ends = words_with_places(part)
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            ending = endings(text_bytes(part), begins[first], ends[first]) if len(words) else first
            columns = [pa.array(words.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "ending", "n"])


def learn_vocabulary(training: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all training documents, and the counts (``word``, ``n``) of the words that it leaves out."""
    counted = training.select("text").mapInArrow(_count_words, "word long, ending int, n long")
    counts = counted.groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    # One row per ending and number of digits of a count gives the totals, one per count the limit of the frequent words.
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect()
    documents = training.count()
    by_count = counts.groupBy(F.floor(F.log2("n") * 8).alias("level")).agg(F.count(F.lit(1)).alias("types"), F.min("n").alias("least"))
    limit, room = 1 << 62, FREQUENT
    for row in sorted(by_count.collect(), key=lambda r: -r["level"]):
        room -= row["types"]
        if room < 0:
            break
        limit = row["least"]
    table = counts.where(F.col("n") >= limit).toArrow()
    words, n, ending = (table[c].to_numpy() for c in ("word", "n", "ending"))
    order = np.argsort(words.view(np.uint64))
    words, n, ending = words.view(np.uint64)[order], n[order], ending[order]
    class_tokens, class_types = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in totals:
        class_tokens[SINGLE + row["ending"]], class_types[SINGLE + row["ending"]] = row["n"], row["types"]
    classes = (SINGLE + ending).astype(np.int16)
    for k, i in enumerate(np.lexsort((words, -n))[: SINGLE - 1], start=1):
        class_tokens[classes[i]] -= n[i]
        class_types[classes[i]] -= 1
        classes[i] = k
        class_tokens[k], class_types[k] = n[i], 1
    class_tokens[_END], class_types[_END] = documents, int(documents > 0)
    known = Vocabulary(words, n, classes, int(class_tokens.sum()), int(class_types.sum()), documents, class_tokens, class_types)
    return known, counts.where(F.col("n") < limit).select("word", "n")


def refine_network(training: DataFrame, vocabulary: Broadcast[Vocabulary], net: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Fit the network further to every word of all training documents.

    Every task starts from the same weights and learns from its own documents. The weights then become
    the tasks' mean by the number of words read. Spark sums them, so the driver sees one set of weights.
    """
    shapes = {k: v.shape for k, v in net.items()}
    start = training.sparkSession.sparkContext.broadcast(net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read = start.value, 0
        for batch in batches:
            texts = plain(batch["text"])
            for low, high in slices(texts):
                *_, classes, bounds = vocabulary.value.read(texts.slice(low, high - low))
                parts = [np.append(classes[a:b], np.int16(_END)) for a, b in zip(bounds, bounds[1:])]
                own, read = fit_network(parts, dict(own), passes=1, pace=0.003, updates=20, most=WIDE), read + sum(map(len, parts))
        if read:
            flat = np.concatenate([own[k].ravel() for k in shapes]).astype(np.float64)
            columns = [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * read), pa.array(np.full(len(flat), read, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "value", "words"])

    learned = training.select("text").mapInArrow(learn, "place int, value double, words long")
    mean = learned.groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toArrow()
    if not len(mean):
        return net
    flat = np.zeros(len(mean), np.float32)
    flat[mean["place"].to_numpy()] = mean["value"].to_numpy()
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
    return {k: part.reshape(shapes[k]) for k, part in zip(shapes, np.split(flat, ends[:-1]), strict=True)}


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are decimal logarithms of the whole text's probability: ``base_score`` by word
    counts alone with one added to each, ``score`` by the model. ``is_training`` selects
    the documents to learn from.
    """
    spark = docs.sparkSession
    training = docs.where(is_training)
    vocabulary, rare_counts = learn_vocabulary(training)
    shared = spark.sparkContext.broadcast(vocabulary)

    def classes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for low, high in slices(texts):
                *_, classes, bounds = shared.value.read(texts.slice(low, high - low))
                parts = [np.append(classes[a:b], np.int16(_END)).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["classes"])

    sampled = training.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    fitted = training.select("doc_id", "text").join(F.broadcast(sampled), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = fitted.select("text").mapInArrow(classes_of, "classes binary").toArrow()
    net = fit_network([np.frombuffer(c, np.int16) for c in rows["classes"].to_pylist()], start_network(vocabulary.class_tokens))
    network = spark.sparkContext.broadcast(refine_network(training, shared, net))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # What a class's unseen words and smoothing take from each of its words; a single word has its class for itself.
        spread = np.where(np.arange(CLASSES) < SINGLE, 0.0, np.log10(known.class_tokens + known.class_types + 1.0))
        names = ["row", "doc_id", "word", "n_tokens", "n_known", "log_counts", "log_rest"]
        for batch in batches:
            texts, ids, keys = plain(batch["text"]), batch["doc_id"], np.array(batch["row"])
            documents, tables = [], []
            for low, high in slices(texts):
                hashes, hit, counts, classes, bounds = known.read(texts.slice(low, high - low))
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
                logs = np.log10(counts + 1.0)
                single = classes < SINGLE
                tables.append((sums(np.ones(len(hashes), np.int64)), sums(hit), sums(logs), sums(np.where(single, 0.0, logs) - spread[classes])))
                documents += [np.append(classes[a:b], np.int16(_END)) for a, b in zip(bounds, bounds[1:])]
                unseen = np.flatnonzero(~hit)
                text = np.repeat(np.arange(low, high), np.diff(bounds))[unseen]
                blank = pa.nulls(len(unseen), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text]), blank, pa.array(hashes[unseen].view(np.int64)), blank, blank, *[pa.nulls(len(unseen), pa.float64())] * 2], names=names
                )
            tokens, frequent, logs, rest = (np.concatenate(x) for x in zip(*tables)) if tables else [np.zeros(0)] * 4
            own = class_scores(network.value, documents) / np.log(10) + rest
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys),
                    ids.cast(pa.int64()),
                    pa.array(mix(keys.view(np.uint64)).view(np.int64)),  # spreads these rows over the join's partitions
                    pa.array(tokens.astype(np.int64) + 1),
                    pa.array(frequent.astype(np.int64) + int(known.documents > 0)),
                    pa.array(logs + np.log10(known.documents + 1.0)),
                    pa.array(own),
                ],
                names=names,
            )

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    scored = keyed.mapInArrow(
        score, "row long, doc_id long, word long, n_tokens long, n_known long, log_counts double, log_rest double"
    )
    n = F.when(F.col("n_tokens").isNull(), F.col("n"))  # rows of whole documents match no word
    found = scored.join(rare_counts, "word", "left").select(
        "row",
        "doc_id",
        "n_tokens",
        F.coalesce("n_known", (n > 0).cast("long"), F.lit(0)).alias("n_known"),
        F.coalesce("log_counts", F.log10(n + 1), F.lit(0.0)).alias("log_counts"),
        F.coalesce("log_rest", F.log10(n + 1), F.lit(0.0)).alias("log_rest"),
    )
    copies = F.count("n_tokens")
    base = F.sum("log_counts") - F.sum("n_tokens") * F.log10(F.lit(float(vocabulary.tokens + vocabulary.types + 1)))
    summed = found.groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"),
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum("n_known") / copies).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (base / copies).alias("base_score"),
        (F.sum("log_rest") / copies).alias("score"),
        copies.alias("copies"),
    )
    # Repeated rows were summed together; each comes back as a row of its own.
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("row", "copies", "copy")
