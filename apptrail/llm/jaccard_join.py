"""Groups of documents whose word shingles overlap by a given Jaccard similarity, exactly.

Documents with equal shingle sets are one class, and only classes are compared. Two sets that are
similar enough share nearly all their shingles, so they must pass filters under several global
orders of the shingles, and only pairs that pass all of them are verified on the whole sets:

1. By hash: of the shingles whose hash lies in the first quarter of all values, a set may hold
   only so many that no other set has. Most documents without a near copy end here.
2. By frequency, rare ones first: similar sets share a shingle among the first few of each.
3. By frequency, with ties in another order: the same must hold again.

A large family of near copies would still give all its pairs. So every set is first compared with
one hub, the member of its lists that has the fewest shingles of its own. What this links is one
component, and only pairs between different components are looked at after that, with a bound
on their overlap from the place of the first shared shingle. No pair that could link is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import min_label_components
from ..sources.sinks import materialize, release
from ..sources.tables import read_table
from .words import NONSPACE, column_words, mix, span_hashes, text_slices, window_hashes, window_starts

#: Ids that are sent to every executor at most; more are joined by shuffling.
BROADCAST_IDS = 2_000_000


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and values of each row's distinct shingles; a text of fewer words is one shingle."""
    words = column_words(batch.column("text"), NONSPACE)
    hashes, counts = span_hashes(words.data, words.starts, words.ends, True), words.counts
    at = window_starts(words.bounds, size)
    values, rows = [window_hashes(hashes, size)[at]], [np.searchsorted(words.bounds, at, "right") - 1]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            values.append(window_hashes(hashes, few)[words.bounds[short]])
            rows.append(short)
    values, rows = np.concatenate(values), np.concatenate(rows)
    order = np.argsort(values)
    order = order[np.argsort(rows[order], kind="stable")]
    values, rows = values[order], rows[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return np.searchsorted(rows[first], np.arange(batch.num_rows + 1)), values[first]


def _set_ids(bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set, whatever the order of its members."""
    return tuple(np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))])[bounds]).view(np.int64)
                 for salt in (0x51ED270B, 0x2545F491))


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """Set id, size and hash sample of each document."""
    def summarised(batches):
        for batch in text_slices(batches):
            bounds, values = shingle_sets(batch, size)
            sampled = mix(values) >> np.uint64(62) == 0
            places = np.concatenate([[0], np.cumsum(sampled)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, _set_ids(bounds, values)),
                 pa.array(np.diff(bounds)), _lists(places, values[sampled])],
                ["doc_id", "text_hash", "a", "b", "n", "sample"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        summarised, f"doc_id {kind}, text_hash long, a long, b long, n long, sample array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def listed(batches):
        for batch in text_slices(batches):
            bounds, values = shingle_sets(batch, size)
            yield pa.RecordBatch.from_arrays([*map(pa.array, _set_ids(bounds, values)), _lists(bounds, values)],
                                             ["a", "b", "tokens"])

    return docs.select("text").mapInArrow(listed, "a long, b long, tokens array<long>")


def _spare(n: Column, percent: int) -> Column:
    """Members a set of n may hold that a similar set lacks."""
    return n - F.ceil(n * percent / 100)


def _candidates(docs: DataFrame, summaries: DataFrame, size: int, percent: int) -> DataFrame:
    """`(a, b, n, own, tokens, prefix, other_prefix)` of each set that may have a similar one."""
    def alone(tokens: DataFrame) -> DataFrame:
        """How many shingles of each set no other set has."""
        return (tokens.groupBy("token").agg(F.min("a").alias("a"), F.max("a").alias("z"))
                .where("a = z").groupBy("a").agg(F.count("*").alias("own")))

    few = F.coalesce("own", F.lit(0)) <= _spare(F.col("n"), percent)
    filled = summaries.where("n > 0")
    classes = (filled.groupBy("a", "b", "n").agg(F.min("doc_id").alias("doc_id"))
               .join(alone(filled.select("a", F.explode("sample").alias("token"))), "a", "left").where(few))
    classes = materialize(classes.select("a", "b", "n", "doc_id"), "jaccard_classes")
    ids = classes.select(F.col("doc_id").alias("wanted")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")
    whole = materialize(_full_sets(texts, size).join(classes.select("a", "b", "n"), ["a", "b"])
                        .dropDuplicates(["a", "b"]), "jaccard_sets")
    tokens = whole.select("a", F.explode("tokens").alias("token"))
    # Few sets are left here, and they are read three times: written once, the others need no more disk.
    sets = materialize(whole.join(alone(tokens), "a", "left").where(few)
                       .withColumn("own", F.coalesce("own", F.lit(0))), "jaccard_sets")
    release(whole, classes)
    shared = sets.select("a", "b", F.explode("tokens").alias("token"))
    often = shared.groupBy("token").agg(F.count("*").alias("often")).where("often > 1")
    orders = (shared.join(often, "token").groupBy("a", "b")
              .agg(F.sort_array(F.collect_list(F.struct("often", "token"))).alias("shared")))
    prefix = _spare(F.col("n"), percent) - F.col("own") + 1
    again = F.array_sort(F.transform("shared", lambda x: F.struct(x["often"], F.xxhash64(x["token"]), x["token"].alias("token"))))
    candidates = materialize(sets.join(orders, ["a", "b"]).select(
        "a", "b", "n", "own", "tokens", F.slice(F.col("shared")["token"], 1, prefix.cast("int")).alias("prefix"),
        F.slice(again["token"], 1, prefix.cast("int")).alias("other_prefix")), "jaccard_candidates")
    release(sets)
    return candidates


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `(x, y)` of sets that are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.struct("a", "b").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in (
            "n", "tokens", "other_prefix")))

    both = F.size(F.array_intersect("x_tokens", "y_tokens"))
    return (pairs.join(side("x"), "x").join(side("y"), "y")
            .where(F.arrays_overlap("x_other_prefix", "y_other_prefix"))
            .where(100 * both >= percent * (F.col("x_n") + F.col("y_n") - both)).select("x", "y"))


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("x").alias("set"), F.col("y").alias("hub")).union(links.select("y", "y"))
    return min_label_components(edges.select("set"), edges, "set", "hub", "group")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """`(set, group)` of each set that is linked with another; sets are named by `(a, b)`."""
    lists = sets.select(F.struct("a", "b").alias("set"), "n", "own", F.posexplode("prefix").alias("before", "token"))
    hubs = lists.groupBy("token").agg(F.min(F.struct(F.col("own") / F.col("n"), "set")).alias("hub"))
    first = (lists.join(hubs, "token").groupBy(F.col("set").alias("x")).agg(F.min("hub").alias("hub"))
             .select("x", F.col("hub")["set"].alias("y")).where("x != y"))
    links = materialize(_verified(first, sets, percent), "jaccard_links")
    grouped = _components(links)
    lists = (lists.join(grouped, "set", "left").withColumn("group", F.coalesce("group", "set")))
    # At the first shingle that two sets share in this order, all their overlap lies from there on.
    lists = lists.withColumn("rest", F.col("n") - F.col("own") - F.col("before"))
    x, y = (lists.select("token", *(F.col(c).alias(f"{side}_{c}") for c in ("set", "n", "rest", "group"))) for side in "xy")
    overlap = F.least("x_rest", "y_rest")
    rest = (x.join(y, (x["token"] == y["token"]) & (F.col("x_set") < F.col("y_set")) & (F.col("x_group") != F.col("y_group"))
                   & ((100 + percent) * overlap >= percent * (F.col("x_n") + F.col("y_n"))))
            .select(F.col("x_set").alias("x"), F.col("y_set").alias("y")).distinct())
    more = materialize(_verified(rest, sets, percent), "jaccard_links")
    return grouped if more.isEmpty() else _components(links.union(more))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`(doc_id, text_hash, n_shingles, a, b, component_id)` of every document `(doc_id, text)`.

    Two documents link when their sets of `size`-word shingles overlap by `percent` of their union;
    `component_id` is the smallest id that links lead to, `(a, b)` names the component. Texts
    without words are linked with nothing. Repeated rows are equal texts, so they link.
    """
    summaries = materialize(_summaries(docs, size), "jaccard_summaries")
    sets = _candidates(docs, summaries, size, percent)
    groups = similar_sets(sets, percent).select("set.*", "group")
    classes = (summaries.where("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
               .join(groups, ["a", "b"], "left").where("copies > 1 or group is not null")
               .withColumn("group", F.coalesce("group", F.struct("a", "b"))))
    least = classes.groupBy("group").agg(F.min("least").alias("component_id"))
    named = materialize(classes.join(least, "group").select("a", "b", "group", "component_id"), "jaccard_components")
    release(sets)
    return (summaries.drop("sample").join(named, ["a", "b"], "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("group.a", "a").alias("a"),
        F.coalesce("group.b", "b").alias("b"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, unchanged.

    Texts without words all stay. Of repeated rows one stays.
    """
    linked = materialize(link_documents(docs, size, percent), "jaccard_documents")
    row = F.struct("doc_id", "text_hash")
    groups = (linked.where("n_shingles > 0").groupBy("a", "b")
              .agg(F.min(row).alias("kept"), F.count("*").alias("members")).where("members > 1"))
    marked = (linked.join(groups, ["a", "b"]).groupBy(row.alias("row"), "kept").agg(F.count("*").alias("copies"))
              .withColumn("stays", F.col("row").eqNullSafe(F.col("kept"))).where("copies > 1 or not stays")
              .select(F.col("row.doc_id").alias("marked_id"), F.col("row.text_hash").alias("marked_hash"), "stays"))
    if marked.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    found = docs.join(marked, docs["doc_id"].eqNullSafe(marked["marked_id"])
                      & (F.xxhash64(docs["text"]) == marked["marked_hash"]), "left")
    columns = [docs[name] for name in docs.columns]
    single = found.where(marked["marked_hash"].isNull()).select(*columns)
    return single.union(found.where(marked["stays"]).select(*columns).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    linked = link_documents(read_table(spark, folder, "documents"), size=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")
