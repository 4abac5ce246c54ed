"""Quality rules: base limits on repetition, and robust multivariate outliers of text statistics.

Each text becomes a vector of shares (symbols, digits, capitals, repeated lines and words, ...) on a
variance-stabilising scale. For every language and source, a minimum-covariance-determinant
estimate describes its typical texts: starting from medians, the fit repeatedly keeps the closest
`CORE` share of the group and takes mean and covariance of those alone, so junk cannot widen
what counts as typical. Texts whose Mahalanobis distance is beyond the cut-off are rejected.

Every step is an aggregate over all documents with partial sums, so a source that holds a third
of the corpus costs no more than many small ones. Distances are ranked in narrow logarithmic
bins, which makes the kept share the same in every run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table
from .words import NONSPACE, mix, span_hashes, split_spans, text_bytes, text_slices, window_hashes, window_starts

MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_WINDOW = 10, 20, 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "digits", "capitals", "marks", "dup_lines", "repeats")
#: Share of a group that the covariance is taken from, and the number of refinements.
CORE, STEPS = 0.75, 4
#: Spread that is always typical, by feature on the transformed scale: most groups hold almost no
#: symbols or repeats, and a covariance of zeros would reject any text with a phone number or list.
FLOORS = (0.1, 0.05, 0.1, 0.1, 0.05, 0.1, 0.1)
#: Groups with fewer documents are judged by a wider one.
MIN_GROUP = 100
#: Estimates that are sent to every executor at most; more are joined by shuffling.
BROADCAST_GROUPS = 50_000
#: Normal deviate of the cut-off: one in a thousand typical texts exceeds it.
CUT_OFF = 3.1


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _DIGITS = _table(b"#*$%&|<>"), _table(b"0123456789")
_CAPITALS = _table(bytes(range(65, 91)))
_MARKS = _table(bytes(range(33, 127))) & ~_SYMBOLS & ~_DIGITS & ~_table(
    bytes([*range(65, 91), *range(97, 123)]))


def _sums(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Per row, the words in windows of `size` words that the row holds more than once."""
    at = window_starts(bounds, size)
    rows = np.searchsorted(bounds, at, "right") - 1
    keys = mix(window_hashes(hashes, size)[at] + rows.astype(np.uint64) * np.uint64(0x9E3779B1))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    change = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        change[found] += 1
        np.subtract.at(change, found + size, 1)
    return _sums(np.cumsum(change)[:-1] > 0, bounds)


def _statistics(batches):
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = split_spans(data, offsets, NONSPACE)
        hashes = span_hashes(data, words.starts, words.ends)
        lines = split_spans(data, offsets, ~_table(b"\n"))
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        of = lines.rows()[filled]
        keys = np.unique(np.rec.fromarrays([of, span_hashes(data, lines.starts, lines.ends)[filled]]))
        n_lines = np.bincount(of, minlength=batch.num_rows)
        characters = _sums(NONSPACE[data] & (data & 0xC0 != 0x80), offsets)
        n = words.counts
        counts = [n, characters, _sums(_SYMBOLS[data], offsets),
                  n_lines - np.bincount(keys.f0, minlength=batch.num_rows),
                  repeated_words(hashes, words.bounds, REPEAT_WINDOW)]
        shares = [np.log((characters + 1) / (n + 1))]
        shares += [np.arcsin(np.sqrt(part / np.maximum(whole, 1))) for part, whole in (
            (counts[2], characters), (_sums(_DIGITS[data], offsets), characters),
            (_sums(_CAPITALS[data], offsets), characters), (_sums(_MARKS[data], offsets), characters),
            (counts[3], n_lines), (counts[4], n))]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["text"]).columns, *(pa.array(x.astype(np.int64)) for x in counts),
             *(pa.array(x) for x in shares)],
            [*batch.schema.names[:-1], *COUNTS, *FEATURES])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and transformed shares of every text, with `doc_id`, `lang` and `source`."""
    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", "lang", "source")]
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _statistics, ", ".join(kinds + [f"{name} long" for name in COUNTS]
                               + [f"{name} double" for name in FEATURES]))


def _distance(features=FEATURES):
    """Squared Mahalanobis distance from columns `center` and `precision` of a group's model."""
    gaps = [F.col(name) - F.col("center")[i] for i, name in enumerate(features)]
    k = len(features)
    terms = [gaps[i] * gaps[j] * F.col("precision")[i * k + j] * (1 if i == j else 2)
             for i in range(k) for j in range(i, k)]
    return sum(terms[1:], terms[0])


def _invert(frames):
    """Center and precision matrix of each group from its sums."""
    k = len(FEATURES)
    upper = np.triu_indices(k)
    for frame in frames:
        centers, precisions = [], []
        for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
            center, square = np.asarray(sums) / n, np.zeros((k, k))
            square[upper] = np.asarray(products) / n
            square = np.triu(square) + np.triu(square, 1).T - np.outer(center, center)
            centers.append(center)
            precisions.append(np.linalg.inv(square + np.diag(np.square(FLOORS))).ravel())
        yield frame[["group"]].assign(center=centers, precision=precisions)


def _chi_square(p: int, deviate: float) -> float:
    """Quantile of a chi-square distribution with p degrees (Wilson and Hilferty)."""
    return p * (1 - 2 / (9 * p) + deviate * math.sqrt(2 / (9 * p))) ** 3


def _quantile(rows: DataFrame, share: float) -> DataFrame:
    """`(group, radius)`: the distance that `share` of each group's rows do not exceed."""
    bins = (rows.groupBy("group", F.ceil(F.log(F.col("distance") + 1e-9) * 50).alias("bin"))
            .agg(F.count("*").alias("n")))
    whole, below = Window.partitionBy("group"), Window.partitionBy("group").orderBy("bin")
    return (bins.withColumns({"below": F.sum("n").over(below), "all": F.sum("n").over(whole)})
            .where(F.col("below") >= F.col("all") * share)
            .groupBy("group").agg(F.exp(F.min("bin") / 50).alias("radius")))


def fit_groups(rows: DataFrame) -> DataFrame:
    """`(group, center, precision, scale)`: a robust estimate for each `group` of feature rows.

    Up to `BROADCAST_GROUPS` of them are marked for broadcast, as one group can hold most rows.
    """
    middle = rows.groupBy("group").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
                                         for name in FEATURES))
    k = len(FEATURES)
    spread = [1 / ((F.col(name)[2] - F.col(name)[0]) ** 2 / 1.8 + floor ** 2)
              for name, floor in zip(FEATURES, FLOORS)]
    model = middle.select("group", F.array(*(F.col(name)[1] for name in FEATURES)).alias("center"),
                          F.array(*(spread[i // k] if i // k == i % k else F.lit(0.0)
                                    for i in range(k * k))).alias("precision"))
    model = materialize(model, "outlier_model")
    sent = F.broadcast if model.count() <= BROADCAST_GROUPS else lambda groups: groups
    products = [F.col(FEATURES[i]) * F.col(FEATURES[j]) for i in range(k) for j in range(i, k)]
    for _ in range(STEPS):
        measured = rows.join(sent(model), "group").withColumn("distance", _distance())
        core = measured.join(sent(_quantile(measured, CORE)), "group").where("distance <= radius")
        sums = core.groupBy("group").agg(
            F.count("*").alias("n"), F.array(*(F.sum(name) for name in FEATURES)).alias("sums"),
            F.array(*(F.sum(product) for product in products)).alias("products"))
        model = materialize(sums.mapInPandas(
            _invert, "group string, center array<double>, precision array<double>"), "outlier_model")
    # A core of close rows understates the spread of all; their median distance corrects it.
    half = _quantile(rows.join(sent(model), "group").withColumn("distance", _distance()), 0.5)
    return sent(model.join(half, "group").select("group", "center", "precision", (
        F.greatest(F.col("radius") / _chi_square(k, 0), F.lit(1.0))).alias("scale")))


def _assign_groups(usable: DataFrame) -> DataFrame:
    """`(l, s, group, wider)` of each language and source `(lang, source, n)`.

    `group` is the narrowest of these with `MIN_GROUP` documents: the source, the language's small
    sources, the language, the corpus. `wider` are the languages and corpora that the source's
    documents help to describe, because some group is judged by them.
    """
    # With its null written out, a missing source is not taken for the pool of small sources.
    own, language = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"}), F.to_json(F.struct("lang"))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n"))
    sources = usable.select("lang", "source", "n", own.alias("own"), language.alias("language"))
    languages = sources.groupBy("language").agg(
        F.sum("n").alias("n_language"), F.coalesce(F.sum(small), F.lit(0)).alias("n_small"))
    whole = languages.agg(F.sum("n_language").alias("n_all"), F.max(F.col("n_language") < MIN_GROUP).alias("by_all"))
    by_language = F.col("n_small").between(1, MIN_GROUP - 1) & (F.col("n_language") >= MIN_GROUP)
    everything = F.lit("corpus")
    group = (F.when(F.col("n") >= MIN_GROUP, F.col("own"))
             .when(F.col("n_small") >= MIN_GROUP, F.concat(F.lit("small "), "language"))
             .when(F.col("n_language") >= MIN_GROUP, F.col("language"))
             .when(F.col("n_all") >= MIN_GROUP, everything))
    wider = F.array_compact(F.array(F.when(by_language, F.col("language")),
                                    F.when(F.col("by_all") & (F.col("n_all") >= MIN_GROUP), everything)))
    return sources.join(languages, "language").crossJoin(F.broadcast(whole)).select(
        F.col("lang").alias("l"), F.col("source").alias("s"), group.alias("group"), wider.alias("wider"))


def judge_texts(docs: DataFrame, cut_off: float = CUT_OFF) -> DataFrame:
    """Counts, base rule, distance and verdict of every document `(doc_id, text, lang, source)`.

    A null text has no words and fails the base rule. Null languages and sources are groups of
    their own. Groups of fewer than `MIN_GROUP` usable documents are judged with their language's
    other small groups; if those are too few as well, by all documents of the language, and in a
    small language by the whole corpus. Only a corpus of fewer documents has no estimate: all are
    kept and `distance` is null. Repeated rows are judged each, and alike.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = materialize(text_statistics(docs).withColumn("base_failed", failed), "text_statistics")
    usable = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups = _assign_groups(usable)
    rows = rows.join(groups, rows["lang"].eqNullSafe(groups["l"]) & rows["source"].eqNullSafe(groups["s"]),
                     "left").drop("l", "s")
    fitted = rows.where("not base_failed").select(*FEATURES, F.explode(F.array_distinct(
        F.concat(F.array("group"), "wider"))).alias("group")).where("group is not null")
    model = fit_groups(fitted)
    judged = rows.join(model, "group", "left").withColumn("distance", _distance() / F.col("scale"))
    typical = F.coalesce(F.col("distance") <= _chi_square(len(FEATURES), cut_off), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & typical).alias("kept"),
                         "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_texts(read_table(spark, folder, "documents"))
