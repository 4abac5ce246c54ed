"""Removal of benchmark passages from training texts, by word windows.

Every window of `WINDOW` consecutive words of a benchmark item is hashed into a set that each
executor holds. Training texts are scanned window by window against it; a match is then confirmed
by its words, so a hash collision removes nothing. All steps are built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table
from .license_scan import SEPARATORS, WORD, word_list

WINDOW = 10
#: Benchmark windows that are sent to every executor at most; more are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000
#: Names of contaminated documents that are sent to every executor at most; more are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: Windows scanned beside each other: a window travels with its block's words until it is confirmed.
BLOCK = 256
#: A row's identity: equal ids with different texts stay apart, repeated rows share one result.
KEY = ("doc_id", "text_hash")


def _windows(size: int) -> Column:
    """A hash of each run of `size` words of the array `words`."""
    return F.when(F.size("words") >= size, F.transform(
        F.sequence(F.lit(1), F.size("words") - (size - 1)),
        lambda i: F.xxhash64(F.slice("words", i, size))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`(item_id, size, hash, phrase)` of each window of `(item_id, text)`; a shorter item is one."""
    items = (benchmark.where("text is not null").select("item_id", word_list(F.col("text")).alias("words"))
             .where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))))
    return items.select("item_id", "size", "words", F.explode(F.sequence(
        F.lit(1), F.size("words") - F.col("size") + 1)).alias("at")).select(
        "item_id", "size", F.xxhash64(F.slice("words", F.col("at"), F.col("size"))).alias("hash"),
        F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`(doc_id, text_hash, spans, items)` of each document `(doc_id, text)` with a benchmark window.

    `spans` are the matched windows as (first word, word after the last), `items` their item ids.
    Null and empty texts match nothing, nor do items without words.
    """
    known = benchmark_windows(benchmark, window).cache()
    phrases = known.select("size", "hash", "phrase").distinct()
    sizes = [row["size"] for row in phrases.groupBy("size").count().collect()]  # at most `window`
    sent = phrases.count() <= BROADCAST_WINDOWS
    if sent:
        phrases = F.broadcast(phrases)
    words = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), word_list(F.col("text")).alias("words"))

    def scan(size: int) -> DataFrame:
        blocks = F.when(F.size("words") >= size, F.transform(
            F.sequence(F.lit(0), F.size("words") - size, F.lit(BLOCK)),
            lambda first: F.struct(first.alias("first"), F.slice("words", first + 1, BLOCK + size - 1).alias("words"))))
        places = (words.select(*KEY, F.explode(blocks).alias("block")).select(*KEY, "block.*")
                  .select(*KEY, "first", "words", F.posexplode(_windows(size)).alias("at", "hash")))
        here = F.array_join(F.slice("words", F.col("at") + 1, size), " ")
        if not sent:
            # A shuffled row carries its own window, not the words of the whole text.
            places, here = places.select(*KEY, "first", "at", "hash", here.alias("here")), F.col("here")
        return (places.join(phrases.where(F.col("size") == size), "hash").where(here == F.col("phrase"))
                .withColumn("at", F.col("first") + F.col("at"))
                .select(*KEY, F.struct("at", (F.col("at") + size).alias("end")).alias("span"), "phrase"))

    scans = [scan(size) for size in sorted(sizes)]
    if not scans:
        scans = [words.where("false").select(*KEY, F.expr("struct(0 as at, 0 as end)").alias("span"),
                                             F.lit("").alias("phrase"))]
    hits = reduce(DataFrame.union, scans).groupBy(*KEY, "phrase").agg(F.collect_set("span").alias("spans"))
    return (hits.join(known.groupBy("phrase").agg(F.collect_set("item_id").alias("items")), "phrase")
            .groupBy(*KEY).agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                               F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))


def _covered(spans: str) -> Column:
    """Words covered by sorted spans that may overlap."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["at"], seen["end"]))).alias("words"),
        F.greatest(seen["end"], span["end"]).alias("end")), lambda seen: seen["words"].cast("long"))


def _same_row(doc_id: Column, text_hash: Column, found: DataFrame) -> Column:
    return doc_id.eqNullSafe(found["found_id"]) & (text_hash == found["found_hash"])


def _with_passages(docs: DataFrame, benchmark: DataFrame, window: int,
                   *columns: str | Column) -> tuple[DataFrame, DataFrame]:
    """Columns of the documents, `doc_id` among them, joined with their passages; and the passages to name columns by.

    Texts are hashed before the join, so they are shuffled only if they are among the columns.
    """
    found = find_passages(docs, benchmark, window).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans"),
        F.col("items").alias("found_items"))
    rows = docs.select(*columns, F.xxhash64("text").alias("own_hash"))
    return rows.join(found, _same_row(rows["doc_id"], rows["own_hash"], found), "left"), found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, its words, those in benchmark windows, and the items they come from."""
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")
    joined, _ = _with_passages(docs, benchmark, window, "doc_id", n_words)
    items = F.coalesce("found_items", F.array())
    return joined.select(
        "doc_id", "n_words", F.coalesce(_covered("found_spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        F.col("found_hash").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Few documents have one, so their names go to the texts and no text is shuffled.
    """
    found = materialize(find_passages(docs, benchmark, window).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")), "benchmark_documents")
    if found.count() <= BROADCAST_IDS:
        found = F.broadcast(found)
    return docs.join(found, _same_row(docs["doc_id"], F.xxhash64(docs["text"]), found), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, without the words of benchmark windows and the separators after them."""
    joined, found = _with_passages(docs, benchmark, window, "*")
    parts = F.regexp_extract_all("text", F.lit(f"({WORD})(?:{SEPARATORS})?"), F.lit(0))
    kept = F.filter(parts, lambda part, i: ~F.exists(
        found["found_spans"], lambda span: (span["at"] <= i) & (i < span["end"])))
    text = F.when(found["found_hash"].isNull(), docs["text"]).otherwise(F.concat(
        F.regexp_extract("text", f"^(?:{SEPARATORS})?", 0), F.array_join(kept, "")))
    return joined.select(*(text.alias(name) if name == "text" else docs[name] for name in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
