"""Document quality from the text and from what its site and section usually publish.

A logistic classifier, fitted to a bounded sample of labelled documents, turns the words
and the make-up of a text into log odds of being good. Sites and sections (the levels of a
URL's host and path, or any two nested columns) have a share of good documents each. With
few documents that share is uncertain, so it is drawn towards the level above: a section
to its site, a site to the whole corpus. How strongly follows from how much sites, and
sections within them, really differ (empirical Bayes with beta priors). The section's
share, without the document itself, is the prior that the text's evidence updates.

Everything about sites is grouped aggregation. Defined cases: a null text is judged as an
empty one; null site and section names are names of their own. Without labelled documents
of both kinds, texts give no evidence and every document has the prior of one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import plain, slices, text_bytes, word_hashes

#: Labelled documents that the classifier is fitted to.
LABELLED = 20_000
#: Words whose presence the classifier looks at, and the labelled documents that a word needs.
WORDS = 300
WORD_DOCUMENTS = 5

_BYTES = np.arange(256)
_CLASSES = [
    np.isin(_BYTES, list(b"#$%&*<>=~^\\")),
    np.isin(_BYTES, list(b"!?")),
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:")),
    _BYTES == 10,
    _BYTES == 124,
]
SHAPES = len(_CLASSES) + 4


def _shapes(part: pa.Array, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How each text is made up: shares of character classes, length, word length and repetition."""
    data = text_bytes(part)
    ends = np.concatenate([[0], np.cumsum([len(t.as_buffer()) for t in part])]).astype(np.int64)
    size, words = np.maximum(np.diff(ends), 1), np.maximum(np.diff(bounds), 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    columns = [np.sqrt(per_text(c[data], ends) / size) for c in _CLASSES]
    text = np.repeat(np.arange(len(part)), np.diff(bounds))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    kept = np.unique((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((kept >> np.uint64(40)).astype(np.int64), minlength=len(part))
    columns += [per_text(same, bounds) / words, distinct / words, np.log(words) / 5, np.log(size / words) / 2]
    return 5 * np.column_stack(columns)  # about the range of the words' flags, so one ridge suits all


@dataclass(frozen=True)
class TextClassifier:
    """Weights for the presence of words, given by sorted hashes, and for the text's make-up."""

    words: np.ndarray
    weights: np.ndarray

    def features(self, part: pa.Array) -> np.ndarray:
        hashes, bounds = word_hashes(part, bare=True)
        present = np.zeros((len(part), len(self.words)), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            present[np.repeat(np.arange(len(part)), np.diff(bounds))[hit], at[hit]] = 1
        return np.column_stack([present, _shapes(part, hashes, bounds), np.ones(len(part))])

    def log_odds(self, part: pa.Array) -> np.ndarray:
        return self.features(part) @ self.weights


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last feature is the constant."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - p) - penalty * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, good: Column, labelled: int = LABELLED) -> TextClassifier | None:
    """Fit to at most ``labelled`` rows of ``labels``, taken by the hash of ``doc_id``; None if all are of one kind."""
    marked = labels.select("doc_id", good.cast("boolean").alias("good")).where("good IS NOT NULL")
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good").checkpoint()
    total = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(total) < 2:
        return None

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kind = plain(batch["text"]), np.array(batch["good"])
            for low, high in slices(texts):
                hashes, bounds = word_hashes(texts.slice(low, high - low), bare=True)
                text = np.repeat(np.arange(low, high), np.diff(bounds))
                first = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1) if len(hashes) else np.zeros((2, 0), np.uint64)
                for g in (False, True):
                    word, n = np.unique(first[1][kind[first[0].astype(np.int64)] == g], return_counts=True)
                    columns = [pa.array(word.view(np.int64)), pa.array(np.full(len(word), g)), pa.array(n.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["word", "good", "n"])

    count = lambda g: F.sum(F.when(F.col("good") == g, F.col("n")).otherwise(0))
    seen = rows.mapInArrow(words_of, "word long, good boolean, n long").groupBy("word").agg(count(True).alias("yes"), count(False).alias("no"))
    # How far a word's share among good documents is from that among others, in standard errors.
    rate = (F.col("yes") + F.col("no")) / sum(total.values())
    gap = F.col("yes") / total[True] - F.col("no") / total[False]
    error = F.sqrt(rate * (1.0001 - rate) * (1 / total[True] + 1 / total[False]))
    telling = seen.where(F.col("yes") + F.col("no") >= WORD_DOCUMENTS).orderBy(F.desc(F.abs(gap) / error), "word").limit(WORDS)
    words = np.sort(np.array([r["word"] for r in telling.collect()], np.int64).view(np.uint64))
    blank = TextClassifier(words, np.zeros(0))

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for low, high in slices(texts):
                values = [f.tobytes() for f in blank.features(texts.slice(low, high - low)).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([batch["good"].slice(low, high - low), pa.array(values, pa.binary())], names=["good", "x"])

    fitted = rows.mapInArrow(features_of, "good boolean, x binary").toArrow()
    x = np.frombuffer(b"".join(fitted["x"].to_pylist()), np.float32).reshape(len(fitted), -1).astype(np.float64)
    return TextClassifier(words, fit_logistic(x, np.array(fitted["good"], float)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, above: Column) -> Column:
    """The prior's weight in documents: small if the groups' shares differ more than chance explains."""
    # Method of moments for a beta-binomial: variance between groups against that of single documents.
    single = F.sum(F.col("n") * above * (1 - above))
    between = F.sum(F.col("n") * F.pow(F.col("sum") / F.col("n") - above, 2)) - single / F.sum("n") * F.count(F.lit(1))
    weight = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    variance = F.greatest(between / F.greatest(weight, F.lit(1.0)), F.lit(1e-6))
    return F.greatest(F.lit(1.0), F.least(F.lit(1e4), single / F.sum("n") / variance - 1))


def judge_documents(
    docs: DataFrame, labels: DataFrame, good: Column, site: Column, section: Column, keep_above: float = 0.5
) -> DataFrame:
    """One row per document: ``doc_id``, ``evidence``, ``site_share``, ``section_share``, ``probability`` and ``kept``.

    ``evidence`` holds the text's log odds against the corpus average.
    """
    classifier = train_classifier(docs, labels, good)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch["text"])
            for low, high in slices(texts):
                odds = classifier.log_odds(texts.slice(low, high - low)) if classifier else np.zeros(high - low)
                names = [batch[c].slice(low, high - low) for c in ("doc_id", "site", "section")]
                yield pa.RecordBatch.from_arrays([*names, pa.array(np.clip(odds, -30, 30))], names=["doc_id", "site", "section", "odds"])

    name = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    given = docs.select("doc_id", name(site).alias("site"), name(section).alias("section"), "text")
    scored = given.mapInArrow(judge, "doc_id long, site string, section string, odds double").withColumn(
        "p", 1 / (1 + F.exp(-F.col("odds")))
    ).checkpoint()

    counted = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("sum")]
    sections = scored.groupBy("site", "section").agg(*counted).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    overall = sites.agg((F.sum("sum") / F.sum("n")).alias("mean")).first()["mean"]
    mean = F.lit(min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3))
    site_weight = F.lit(sites.agg(_strength(sites, mean).alias("w")).first()["w"] or 1.0)
    sites = sites.select("site", ((F.col("sum") + site_weight * mean) / (F.col("n") + site_weight)).alias("site_share"))
    nested = sections.join(sites, "site")
    section_weight = F.lit(nested.agg(_strength(nested, F.col("site_share")).alias("w")).first()["w"] or 1.0)
    known = nested.select("site", "section", "n", "sum", "site_share").checkpoint()

    others = (F.col("sum") - F.col("p") + section_weight * F.col("site_share")) / (F.col("n") - 1 + section_weight)
    share = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), others))
    return (
        scored.join(known, ["site", "section"])
        .withColumn("section_share", share)
        .withColumn("evidence", F.col("odds") - _logit(mean))
        .withColumn("probability", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_share"))))))
        .withColumn("kept", F.col("probability") >= keep_above)
        .select("doc_id", "evidence", "site_share", "section_share", "probability", "kept")
    )
