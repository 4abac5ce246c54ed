"""Removal of long word passages that occur more than once in a corpus.

A passage of `least` words is repeated when the same words stand anywhere else, in the same text or
another. The corpus is indexed in shards, each a compressed FM-index over words. Equal passages
must meet in one shard, whatever documents they are in, so shards are cut by content: every window
of `least` words belongs to its smallest hash of `ANCHOR` consecutive words, and neighbouring
windows with the same anchor travel as one passage. Anchors that occur once in the corpus can't
be repeated and stay out. In its shard, every passage is searched backward through the index, and
the runs that it holds twice are reported.

Passages that many documents share arrive as one row with a count from each task. Where different
passages crowd around one anchor (the surroundings of a much quoted text), their windows are dealt
out again by first and last word, so no shard grows with a hot passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table
from .fm_index import DEPTH, FmIndex
from .words import NONSPACE, Words, column_words, mix, span_hashes, text_slices, window_hashes, window_starts

LEAST, ANCHOR = 35, 8
#: Passages around one anchor that stay together, and words that a task indexes at a time.
CROWD, SHARD_WORDS = 10_000, 150_000
#: Bytes of text that a task scans at a time; with the words above, what a task's memory follows.
SLICE_BYTES = 1 << 20
#: Crowded anchors that are sent to every executor at most; more are joined by shuffling.
BROADCAST_ANCHORS = 1_000_000
#: What stands between words, and before the first.
SPACES, WORDS = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]+"


def anchored_runs(words: Words, hashes: np.ndarray, least: int):
    """Runs of windows with one anchor: first and last window, row, anchor, and if it recurs there."""
    at = window_starts(words.bounds, least)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    size = min(ANCHOR, least)
    grams, span = mix(window_hashes(hashes, size) ^ np.uint64(0x5DEECE66D)), least - size + 1
    lowest, width = grams, 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])
    anchors, rows = lowest[at], np.searchsorted(words.bounds, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    reach = np.arange(span)
    in_first = grams[at[first][:, None] + reach] == anchors[first][:, None]
    in_last = grams[at[last][:, None] + reach] == anchors[first][:, None]
    twice = at[first] + in_first.argmax(1) != at[last] + span - 1 - in_last[:, ::-1].argmax(1)
    return at[first], at[last], rows[first], anchors[first], twice


def _anchors(least: int):
    def listed(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = column_words(batch.column("text"), NONSPACE)
            first, _, rows, anchors, twice = anchored_runs(words, span_hashes(words.data, words.starts, words.ends), least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), batch.column("text_hash").take(pa.array(rows)),
                 pa.array(first - words.bounds[rows]), pa.array(1 + twice.astype(np.int64))],
                ["anchor", "text_hash", "at", "n"])
    return listed


def _passages(least: int):
    """Runs whose anchor recurs; each different passage of a slice once with its text and count."""
    def listed(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words = column_words(batch.column("text"), NONSPACE)
            first, last, rows, anchors, _ = anchored_runs(words, span_hashes(words.data, words.starts, words.ends), least)
            alone = batch.column("alone")
            counts = np.asarray(alone.value_lengths().fill_null(0))
            seen = (np.repeat(np.arange(batch.num_rows), counts) << 40) | np.asarray(alone.flatten())
            keep = ~np.isin((rows << 40) | (first - words.bounds[rows]), seen)
            first, last, rows, anchors = first[keep], last[keep], rows[keep], anchors[keep]
            begins, stops = words.starts[first], words.ends[last + least - 1]
            passages = span_hashes(words.data, begins, stops)
            _, shown, inverse, copies = np.unique(passages, return_index=True, return_inverse=True, return_counts=True)
            texts = np.full(len(first), None, object)
            for i in shown:
                texts[i] = words.data[begins[i]:stops[i]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(passages.view(np.int64)),
                 batch.column("text_hash").take(pa.array(rows)), pa.array(first - words.bounds[rows]),
                 pa.array(copies[inverse]), pa.array(texts, pa.binary())],
                ["anchor", "passage", "text_hash", "at", "copies", "words"])
    return listed


def _deal(least: int):
    """Passages by shard key; those of crowded anchors as single windows, keyed by their ends too."""
    def dealt(batches):
        for batch in text_slices(batches, "words", SLICE_BYTES):
            crowded = np.asarray(batch.column("crowded").fill_null(False))
            whole = batch.filter(pa.array(~crowded)).drop_columns(["crowded"])
            yield whole.append_column("shard", whole.column("anchor")).append_column(
                "skip", pa.array(np.zeros(whole.num_rows, np.int64)))
            part = batch.filter(pa.array(crowded)).drop_columns(["crowded"])
            if not part.num_rows:
                continue
            words = column_words(part.column("words").cast(pa.large_binary()).view(pa.large_string()), NONSPACE)
            hashes = span_hashes(words.data, words.starts, words.ends)
            at = window_starts(words.bounds, least)
            rows = np.searchsorted(words.bounds, at, "right") - 1
            keys = mix(hashes[at] * np.uint64(31) + hashes[at + least - 1])
            texts = [words.data[i:j].tobytes() for i, j in zip(words.starts[at], words.ends[at + least - 1])]
            taken = part.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [taken.column("anchor"), taken.column("passage"), taken.column("copies"), pa.array(texts, pa.binary()),
                 pa.array(keys.view(np.int64)), pa.array(at - words.bounds[rows])],
                ["anchor", "passage", "copies", "words", "shard", "skip"])
    return dealt


def _search(least: int):
    """Index the passages of whole shard keys, some at a time, and find what is held twice."""
    def searched(batches):
        def matched(table: pa.Table):
            words = column_words(table.column("words").cast(pa.large_binary()).combine_chunks().view(pa.large_string()), NONSPACE)
            hashes = span_hashes(words.data, words.starts, words.ends)
            _, ids = np.unique(hashes, return_inverse=True)
            # Word 0 stands after each passage, so no match crosses its end.
            starts = words.bounds[:-1] + np.arange(table.num_rows)
            text, weights = np.zeros(len(ids) + table.num_rows, np.int64), np.zeros(len(ids) + table.num_rows, np.int64)
            places = np.arange(len(ids)) + words.rows()
            text[places], weights[places] = ids + 1, np.asarray(table.column("copies"))[words.rows()]
            # Some words deeper than a passage, so that a long repeat takes few searches.
            depth = max(DEPTH, 1 << (3 * least // 2).bit_length())
            rows, begin, end = FmIndex(text, weights, depth).repeats(text, starts, starts + words.counts, least)
            skip = np.asarray(table.column("skip"))[rows] - starts[rows]
            rows = pa.array(rows)
            return pa.RecordBatch.from_arrays(
                [table.column("anchor").take(rows).combine_chunks(), table.column("passage").take(rows).combine_chunks(),
                 pa.array(begin + skip), pa.array(end + skip + 1)], ["anchor", "passage", "begin", "end"])

        waiting, size = [], 0
        for batch in text_slices(batches, "words", SLICE_BYTES // 4):
            shards = np.asarray(batch.column("shard"))
            if size >= SHARD_WORDS:
                other = np.flatnonzero(shards != waiting[-1].column("shard")[-1].as_py())
                if len(other):
                    yield matched(pa.Table.from_batches([*waiting, batch.slice(0, other[0])]))
                    waiting, size, batch = [], 0, batch.slice(other[0])
            waiting.append(batch)
            size += batch.column("words").nbytes // 6
        if waiting:
            yield matched(pa.Table.from_batches(waiting))
    return searched


def find_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """`(text_hash, spans)`: the words of each text, as (first, after the last), that are repeated.

    `text_hash` is `xxhash64(text)`. Spans may overlap; texts without repeats have no row.
    """
    rows = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    anchors = rows.mapInArrow(_anchors(least), "anchor long, text_hash long, at long, n long")
    alone = (anchors.groupBy("anchor").agg(F.sum("n").alias("n"), F.min("text_hash").alias("text_hash"), F.min("at").alias("at"))
             .where("n = 1").groupBy("text_hash").agg(F.collect_list("at").alias("alone")))
    runs = materialize(rows.join(alone, "text_hash", "left").select("text_hash", "text", "alone").mapInArrow(
        _passages(least), "anchor long, passage long, text_hash long, at long, copies long, words binary"), "repeat_runs")
    passages = runs.where("words is not null").select("anchor", "passage", "copies", "words")
    crowded = passages.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select(
        "anchor", F.lit(True).alias("crowded"))
    if crowded.count() <= BROADCAST_ANCHORS:
        crowded = F.broadcast(crowded)
    found = (passages.join(crowded, "anchor", "left").select("anchor", "passage", "copies", "words", "crowded")
             .mapInArrow(_deal(least), "anchor long, passage long, copies long, words binary, shard long, skip long")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_search(least), "anchor long, passage long, begin long, end long").distinct())
    return (runs.select("anchor", "passage", "text_hash", "at").join(found, ["anchor", "passage"])
            .groupBy("text_hash").agg(F.collect_set(F.struct(
                (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end"))).alias("spans")))


def cut_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """All documents, without the words of repeated passages and the white space after them.

    Null and short texts stay as they are. Repeated rows are repeats of each other: nothing of
    a text of `least` words or more stays in any of them.
    """
    found = find_repeats(docs, least).select(F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans"))
    joined = docs.join(found, F.xxhash64(docs["text"]) == found["found_hash"], "left")
    names = docs.columns
    spans_name = "_" * (1 + max(map(len, names)))  # longer than any name that is taken

    def cut(batches):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words = column_words(batch.column("text"), NONSPACE)
            spans = batch.column(spans_name)
            rows = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths().fill_null(0)))
            ends = spans.flatten()
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, words.bounds[rows] + np.asarray(ends.field("begin")), 1)
            np.add.at(change, words.bounds[rows] + np.asarray(ends.field("end")), -1)
            gone = np.cumsum(change)[:-1] > 0
            nexts = np.append(words.starts[1:], len(words.data))
            last = words.bounds[1:][words.counts > 0] - 1
            nexts[last] = words.offsets[1:][words.counts > 0]
            drop = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(drop, words.starts[gone], 1)
            np.add.at(drop, nexts[gone], -1)
            keep = np.cumsum(drop)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)),
                                                    pa.py_buffer(words.data[keep].tobytes())).cast(pa.string())
            text = pc.if_else(batch.column("text").is_null(), None, text)
            out = batch.select(range(len(names)))
            yield pa.RecordBatch.from_arrays([text if name == "text" else out.column(i) for i, name in enumerate(names)],
                                             schema=pa.schema([field if field.name != "text" else pa.field("text", pa.string())
                                                               for field in out.schema]))

    return joined.select(*(docs[name] for name in names),
                         found["found_spans"].alias(spans_name)).mapInArrow(cut, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them are in repeated passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("n_words"), "text")
    kept = F.filter(F.split(F.coalesce("text", F.lit("")), SPACES), lambda word: word != "")
    return cut_repeats(docs).select("doc_id", "n_words", (F.col("n_words") - F.size(kept)).alias("n_removed"),
                                    F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))
