"""Detection and removal of periodic runs: stretches of text that say the same words over and over.

A run is a stretch of words with a period: words that many places apart are identical, for at least
two periods, and no neighbouring word continues it. Runs are found exactly, without comparing all
places of a text, by string synchronising sets. At each scale (2, 4, 8, ... words) a hash selects
places by what stands right behind them, so equal passages have their selected places in common.
Two selected places with equal contexts propose their distance as a period, which is then extended
to both sides. Only stretches with a period far below the scale have no selected places; their runs
are known from smaller scales, the smallest of which compares neighbours directly, and two of them
that touch propose the periods that exist only across their border.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NONSPACE, column_words, mix, span_hashes, text_slices, window_hashes

#: Words that a reported run has at least.
LEAST = 12
#: Periods found by comparing neighbours; scale 2 begins right above them.
DIRECT = 4
#: Bytes of text that a task searches at a time.
SLICE_BYTES = 1 << 20

_NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)


def _twice(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows of `2 * size` words, from those of `size` words."""
    return mix(hashes[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[size:]) if len(hashes) > size else hashes[:0]


class Windows:
    """Hashes of all windows of 1, 4, 16, ... words, made when first compared."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def _equal(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        while len(self.levels) <= level:
            size = 4 ** (len(self.levels) - 1)
            self.levels.append(_twice(_twice(self.levels[-1], size), 2 * size))
        hashes = self.levels[level]
        inside = (left >= 0) & (right < len(hashes))
        equal = np.zeros(len(left), bool)
        equal[inside] = hashes[left[inside]] == hashes[right[inside]]
        return equal

    def common(self, left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from `left` on equal those from `right` on; with `back`, before them."""
        shared, level = np.zeros(len(left), np.int64), 0

        def step(level):
            moved = -shared - 4 ** level if back else shared
            equal = self._equal(level, left + moved, right + moved)
            shared[equal] += 4 ** level
            return equal.any()

        while step(level):
            level += 1
        for lower in range(level - 1, -1, -1):
            for _ in range(3):
                if not step(lower):
                    break
        return shared


def _least_of_each(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) without multiples of the period of the same stretch."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _neighbour_runs(words: np.ndarray) -> np.ndarray:
    """Runs of the smallest periods."""
    found = []
    for period in range(1, DIRECT + 1):
        same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2]
        whole = ends - starts >= period
        found.append(np.stack([starts[whole], ends[whole] + period, np.full(whole.sum(), period)], 1))
    return _least_of_each(np.concatenate(found))


def _selected_places(grams: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: places whose window or the next one has the least hash in between.

    Windows with a period of up to a third of the scale do not take part.
    """
    tight = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(len(grams) + 1, np.int64)
    np.add.at(change, tight[:, 0], 1)
    np.add.at(change, tight[:, 1] - scale + 1, -1)
    hashes = np.where(np.cumsum(change)[:-1] > 0, _NO_HASH, grams)
    lowest, width = hashes, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], hashes[scale:])
    return np.flatnonzero((lowest != _NO_HASH) & ((lowest == hashes[:-scale]) | (lowest == hashes[scale:])))


def _equal_contexts(places: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and their distances to later ones of equal context that are a period of this scale apart.

    Equal contexts lie more than a third of the scale apart, so each has few within reach.
    """
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    at, distances, index, ahead = [], [], np.arange(len(places)), 1
    while True:
        index = index[index + ahead < len(places)]
        apart = places[index + ahead] - places[index]
        near = (contexts[index + ahead] == contexts[index]) & (apart <= 6 * scale - 2)
        index, apart = index[near], apart[near]
        if not len(index):
            break
        far = apart >= 3 * scale - 1
        at.append(places[index[far]])
        distances.append(apart[far])
        ahead += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *at]), np.concatenate([none, *distances])


def _touching_runs(words: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods across the border of two touching runs that repeat the same words."""
    low, high = 3 * scale - 1, 6 * scale - 2
    tight = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= low)]
    tight = tight[np.lexsort((tight[:, 0], tight[:, 2]))]
    touch = np.flatnonzero((tight[1:, 2] == tight[:-1, 2]) & (tight[1:, 0] <= tight[:-1, 1]))
    at, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (start, end, period), (border, stop, _) in zip(tight[touch], tight[touch + 1]):
        wanted = window_hashes(words[border:border + period], int(period))
        shift = np.flatnonzero(window_hashes(words[end - 2 * period + 1:end], int(period)) == wanted)
        if len(shift):
            apart = border - (end - 2 * period + 1 + shift[0])
            periods = np.arange(low + (apart - low) % period, min(high, end - start, stop - border) + 1, period)
            at.append(np.maximum(start, border - periods))
            distances.append(periods)
    return np.concatenate(at), np.concatenate(distances)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of two periods or more, as rows (start, end, least period) by start and end.

    `words` are hashes of the words of texts of up to `longest` words, with a value that occurs
    once after each text.
    """
    runs, windows = _neighbour_runs(words), Windows(words)
    scale, grams = 2, _twice(words, 1)
    while 6 * scale - 2 <= longest:
        contexts = _twice(grams, scale)
        places = _selected_places(grams, scale, runs)
        pairs = _equal_contexts(places, contexts[places], scale), _touching_runs(words, scale, runs)
        at, periods = (np.concatenate(part) for part in zip(*pairs))
        if len(at):
            ahead = windows.common(at, at + periods)
            behind = windows.common(at, at + periods, back=True)
            found = np.stack([at - behind, at + ahead + periods, periods], 1)[ahead + behind >= periods]
            runs = _least_of_each(np.concatenate([runs, found]))
        scale, grams = 2 * scale, contexts
    return runs


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """`(doc_id, text, n_words, runs)` of every row, with each run cut down to its first period.

    `runs` lists the runs of `least` words or more as (start, length, period) in words, by start and
    period. `text` holds the words that no run contains behind its first period, joined by one space.
    A null text stays null and has no words and no runs; repeated rows are treated each; other
    columns are not read.
    """
    fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapsed(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            column = batch.column("text")
            words, n = column_words(column, NONSPACE), batch.num_rows
            counts, rows = words.counts, words.rows()
            # A number that no other place holds stands after each text, so no run crosses its end.
            sequence = mix(np.arange(len(rows) + n, dtype=np.uint64))
            sequence[np.arange(len(rows)) + rows] = span_hashes(words.data, words.starts, words.ends)
            runs = find_runs(sequence, int(counts.max(initial=0)))
            runs = runs[runs[:, 1] - runs[:, 0] >= least]
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            begins = words.bounds[:-1] + np.arange(n)
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            starts, lengths, periods = runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]
            listed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(part, pa.int64()) for part in (starts, lengths, periods)],
                                           fields=list(fields)))
            first = words.bounds[owner] + starts
            change = np.zeros(len(rows) + 1, np.int64)
            np.add.at(change, first + periods, 1)
            np.add.at(change, first + lengths, -1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _joined(words, kept, rows[kept], column), pa.array(counts, pa.int64()), listed],
                ["doc_id", "text", "n_words", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapsed, f"doc_id {kind}, text string, n_words long, runs array<struct<start: long, length: long, period: long>>")


def _joined(words, kept: np.ndarray, rows: np.ndarray, column: pa.Array) -> pa.Array:
    """The kept words of each row, joined by one space; null where the text is null."""
    data, ends = words.data.copy(), words.ends[kept]
    inner = np.zeros(len(kept), bool)
    inner[:-1] = rows[1:] == rows[:-1]
    data[ends[inner]] = 0x20
    change = np.zeros(len(data) + 2, np.int32)
    change[words.starts[kept]] += 1
    np.add.at(change, ends + inner, -1)
    keep = np.cumsum(change[:len(data)]) > 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    text = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[keep].tobytes())).cast(pa.string())
    return pa.compute.if_else(column.is_null(), None, text)


def summarize_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the text without them.

    Of equally long runs the first is shown, and of those the one of the least period. Documents
    without runs have nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs, least).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
