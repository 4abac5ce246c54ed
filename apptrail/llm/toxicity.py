"""Toxicity scores from a linear-chain conditional random field over words.

Training rows are documents with a toxic flag. Words, and word beginnings, that appear in far more
toxic than clean training documents give every word a level of evidence; the words of toxic
documents that carry evidence are its labelled tokens. A two-tag chain learns from them how much
each level counts and how tags follow each other. Forward-backward marginals of a document's words
say which of them are toxic, and a logistic function of their sum is the document's score.

Only the model fit uses a sample: at most `FIT_ROWS` labelled documents, chosen by a hash of their
id, which also bounds the features. Scoring runs over every word of every text. Stretches without
evidence share one transition matrix, so its power replaces a step for each word, with the same
marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table
from .words import ALPHANUMERIC, column_words, span_hashes, text_slices

#: Labelled documents used for the fit, and those of them whose words train the chain.
FIT_ROWS, CHAIN_ROWS = 20_000, 300
#: Toxic training documents a feature needs, and the least log odds of each level of evidence.
MIN_DOCS, LEVELS = 4, (2.0, 3.0, 4.0, 5.0, 6.0)
STEM_BYTES = 4
PIECE = 128


def _features(batch: pa.RecordBatch):
    """Words of the texts, and a hash of each word and of its first bytes."""
    words = column_words(batch.column("text"), ALPHANUMERIC)
    stems = np.minimum(words.starts + STEM_BYTES, words.ends)
    return words, [span_hashes(words.data, words.starts, words.ends, True).view(np.int64),
                   ~span_hashes(words.data, words.starts, stems, True).view(np.int64)]


def _count_features(batches):
    for batch in text_slices(batches):
        words, features = _features(batch)
        rows = words.rows()
        toxic = np.asarray(batch.column("toxic"))[rows]
        pairs = np.unique(np.rec.fromarrays([np.concatenate(features), np.tile(rows, 2),
                                             np.tile(toxic, 2)]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs.f0), pa.array(pairs.f2.astype(np.int64))],
                                         ["feature", "toxic"])


@dataclass
class ToxicityModel:
    """A fitted chain: features in order with their levels, tag weights, and the score's curve."""

    features: np.ndarray
    levels: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray
    curve: np.ndarray

    def word_levels(self, batch: pa.RecordBatch):
        """The words of a batch and the level of evidence of each; 0 is none."""
        words, found = _features(batch)
        out = np.zeros(len(words.starts), np.uint8)
        if len(self.features):
            for hashes in found:
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                np.maximum(out, np.where(self.features[at] == hashes, self.levels[at], 0), out=out)
        return words, out

    def marginals(self, counts: np.ndarray, levels: np.ndarray):
        """Positions of words with evidence and their probability of the toxic tag.

        `counts` are the words of each document, `levels` those of all documents in a row.
        """
        at = np.flatnonzero(levels)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        rows = np.searchsorted(bounds, at, "right") - 1
        first = np.searchsorted(rows, np.arange(len(counts)))
        events = np.diff(np.append(first, len(at)))
        before = at - np.where(np.arange(len(at)) == first[rows], bounds[rows], np.roll(at, 1) + 1)
        tail = bounds[1:] - 1 - at[first + events - 1] if len(at) else counts
        step = np.exp(self.transitions)
        tags = np.stack([np.ones(len(self.emissions)), np.exp(self.emissions)], 1)
        values, vectors = np.linalg.eig(step * tags[0])
        order = np.argsort(-values.real)
        values, vectors = values.real[order], vectors.real[:, order]
        inverse = np.linalg.inv(vectors)

        def over(gap: np.ndarray) -> np.ndarray:
            """The background's transition matrix over a gap, up to a factor."""
            scale = np.stack([np.ones(len(gap)), (values[1] / values[0]) ** gap], 1)
            return np.einsum("ij,nj,jk->nik", vectors, scale, inverse)

        order = np.argsort(-events, kind="stable")
        live = [order[:n] for n in np.searchsorted(-events[order], -np.arange(
            events.max(initial=0)), "left")]
        forward, backward = np.zeros((len(at), 2)), np.zeros((len(at), 2))
        state = np.tile([1.0, 0.0], (len(counts), 1))
        for k, docs in enumerate(live):
            here = first[docs] + k
            now = np.einsum("ni,nij->nj", state[docs], over(before[here])) @ step
            now *= tags[levels[at[here]]]
            state[docs] = forward[here] = now / now.sum(1, keepdims=True)
        state = np.ones((len(counts), 2))
        state = np.einsum("nij,nj->ni", over(np.maximum(tail, 0)), state)
        for k in range(len(live) - 1, -1, -1):
            here = first[live[k]] + k
            backward[here] = now = state[live[k]] / state[live[k]].sum(1, keepdims=True)
            now = (now * tags[levels[at[here]]]) @ step.T
            state[live[k]] = np.einsum("nij,nj->ni", over(before[here]), now)
        both = forward * backward
        return at, rows, both[:, 1] / both.sum(1)

    def score(self, totals: np.ndarray) -> np.ndarray:
        """Score of documents by the sum of their words' toxic marginals."""
        return 1 / (1 + np.exp(-np.clip(_curve_inputs(totals) @ self.curve, -30, 30)))


def _curve_inputs(totals: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(totals)), np.log(totals + 0.1), np.minimum(totals, 2)], 1)


def _fit_chain(levels: np.ndarray, tags: np.ndarray, rounds: int = 60):
    """Emission and transition weights that maximise the tags' likelihood, by gradient steps."""
    n = len(levels) // PIECE
    levels, tags = (x[:n * PIECE].reshape(n, PIECE).T for x in (levels, tags))
    before = np.vstack([np.zeros((1, n), int), tags[:-1]])
    k = len(LEVELS) + 1
    seen = np.concatenate([np.bincount(levels.ravel(), tags.ravel(), k),
                           np.bincount((2 * before + tags).ravel(), minlength=4)])
    weights, mean, square = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
    for i in range(1, rounds + 1):
        step = np.exp(weights[k:].reshape(2, 2))
        potential = np.stack([np.ones(k), np.exp(weights[:k])], 1)[levels]
        ahead, state = np.ones((PIECE, n, 2)), np.tile([1.0, 0.0], (n, 1))
        for t in range(PIECE - 1, 0, -1):
            ahead[t - 1] = (ahead[t] * potential[t]) @ step.T
            ahead[t - 1] /= ahead[t - 1].sum(1, keepdims=True)
        expected = np.zeros(k + 4)
        for t in range(PIECE):
            pair = state[:, :, None] * step * (potential[t] * ahead[t])[:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            expected[k:] += pair.sum(0).ravel()
            expected[:k] += np.bincount(levels[t], pair[:, :, 1].sum(1), k)
            state = (state @ step) * potential[t]
            state /= state.sum(1, keepdims=True)
        slope = (seen - expected) / max(1, n) - 0.01 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.2 * mean / (1 - 0.9 ** i) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return weights[:k], weights[k:].reshape(2, 2)


def _fit_curve(totals: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the flag on the summed marginals, by Newton steps."""
    inputs, curve = _curve_inputs(totals), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (toxic - p) - 0.1 * curve
        curve += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + 0.1 * np.eye(3), slope)
    return curve


def _summed(batches, model: ToxicityModel, keep: list[str]):
    for batch in text_slices(batches):
        words, levels = model.word_levels(batch)
        _, rows, p = model.marginals(words.counts, levels)
        totals = np.bincount(rows, p, batch.num_rows).astype(float)
        yield batch, totals, pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), pa.array(totals)], [*keep, "total"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on documents `(doc_id, text)` that `labels` `(doc_id, toxic)` flag with 0 or 1.

    Null flags and ids are left out, equal texts count once and as toxic if any is. Without
    toxic examples no word has evidence and every score is below one half.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")),
                         "toxicity_sample")
    toxic, total = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic = toxic or 0
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (total - toxic + 1))
    counts = sample.mapInArrow(_count_features, "feature long, toxic long")
    lexicon = (counts.groupBy("feature").agg(F.sum("toxic").alias("a"),
                                             F.sum(1 - F.col("toxic")).alias("b"))
               .where(F.col("a") >= MIN_DOCS).select("feature", odds.alias("odds"))
               .where(F.col("odds") >= LEVELS[0]).toPandas().sort_values("feature"))
    model = ToxicityModel(lexicon["feature"].to_numpy(np.int64),
                          np.digitize(lexicon["odds"], LEVELS).astype(np.uint8),
                          np.zeros(len(LEVELS) + 1), np.zeros((2, 2)), np.array([-3.0, 0, 0]))
    if not toxic or toxic == total:
        return model

    def levels(batches):
        for batch in text_slices(batches):
            words, found = model.word_levels(batch)
            parts = np.split(found, words.bounds[1:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes() for part in parts], pa.binary()), batch.column("toxic")],
                ["levels", "toxic"])

    chain = (sample.orderBy(F.xxhash64("text"), "text").limit(CHAIN_ROWS)
             .mapInArrow(levels, "levels binary, toxic int").collect())
    found = [np.frombuffer(row.levels, np.uint8) for row in chain]
    tags = [(part > 0) & bool(row.toxic) for part, row in zip(found, chain)]
    model.emissions, model.transitions = _fit_chain(np.concatenate(found),
                                                    np.concatenate(tags).astype(int))
    summed = sample.mapInArrow(lambda batches: (out for _, _, out in _summed(batches, model, ["toxic"])),
                               "toxic int, total double").toPandas()
    model.curve = _fit_curve(summed["total"].to_numpy(), summed["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """`(id, score)` of every row by its whole `text`; a null text scores as an empty one."""
    def scored(batches):
        for batch, totals, _ in _summed(batches, model, []):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(totals))],
                                             [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(scored, f"`{id_column}` {kind}, score double")


def toxic_spans(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """`(doc_id, start, end, probability)` of each word tagged toxic, in UTF-8 bytes of its text."""
    def tagged(batches):
        for batch in text_slices(batches):
            words, levels = model.word_levels(batch)
            at, rows, p = model.marginals(words.counts, levels)
            at, rows, p = at[p >= least], rows[p >= least], p[p >= least]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)),
                 pa.array(words.starts[at] - words.offsets[rows]),
                 pa.array(words.ends[at] - words.offsets[rows]), pa.array(p)],
                ["doc_id", "start", "end", "probability"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tagged, f"doc_id {kind}, start long, end long, probability double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `least`, unchanged."""
    def kept(batches):
        for batch, totals, _ in _summed(batches, model, []):
            yield batch.filter(pa.array(model.score(totals) < least))

    return docs.mapInArrow(kept, docs.schema)


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training to measure the scores: one in five, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    """The model of the labelled documents that are not held out."""
    return fit_toxicity(docs, read_table(spark, folder, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and which of them the model has never seen."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_on_labels(spark, folder, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
