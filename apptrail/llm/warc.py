"""WARC archives of web pages, written and read as a table of record chunks.

Every row of the chunk table is one WARC record: the first part of a payload, or, for a payload
longer than one chunk, a `continuation` record with its segment number. No task builds or parses
a whole archive, and a reader holds one chunk of an oversized payload at a time: chunks arrive
sorted by record and number, and a SHA-256 is carried from one to the next.

A page whose payload another page already stores is a `revisit` without payload. Archives are
gzipped WARC 1.1 files in any storage Spark writes to, one for each task. Each record names its
archive in a header field; the name is new for each archive, so no payload holds it, and it marks
where a record begins.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table

CHUNK_BYTES = 1 << 16
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
END = "\r\n"


def _marker(path: str) -> str:
    return f"WARC/1.1{END}Archive: {path.rstrip('/').rsplit('/', 1)[-1]}{END}"


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """The record chunks of `(page_id, url, html)`: one row per record id and segment number.

    Null html is an empty payload. Of equal payloads of at least `revisit_bytes`, the smallest
    page id is the response and the others refer to it; rows that repeat that id are responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"),
         "digest": F.sha2("payload", 256)})
    firsts = (rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    stored = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return (rows.join(firsts, "digest", "left")
            .withColumns({"record_id": F.uuid(), "revisit": revisit, "stored": stored})
            .withColumn("segment", F.explode(F.sequence(
                F.lit(1), F.greatest(F.lit(1), F.ceil(F.col("stored") / chunk_bytes)).cast("int"))))
            .withColumn("chunk", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.substring(
                F.col("payload"), (F.col("segment") - 1) * chunk_bytes + 1, F.lit(chunk_bytes))))
            .drop("payload", "stored"))


def write_archive(pages: DataFrame, path: str, **chunking: int) -> str:
    """Write a WARC record per page under `path`, which must be new; returns the path."""
    kind = (F.when(F.col("segment") > 1, "continuation").when(F.col("revisit"), "revisit")
            .otherwise("response"))
    fields = [
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.when(F.col("segment") > 1, F.uuid())
                 .otherwise(F.col("record_id")), F.lit(">")),
        F.concat(F.lit("WARC-Segment-Number: "), F.col("segment")),
        F.concat(F.lit("WARC-Segment-Origin-ID: <urn:uuid:"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "),
                 F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("Page: "), "page_id"),
        F.concat(F.lit("Page-Bytes: "), "payload_bytes"),
        F.when(F.col("revisit"), F.concat(F.lit("Refers-To-Page: "), "first_id")),
        F.concat(F.lit("Content-Length: "), F.octet_length("chunk")),
    ]
    record = F.concat(F.lit(_marker(path)), F.concat_ws(END, *fields), F.lit(END * 2),
                      F.col("chunk").cast("string"))
    (chunk_pages(pages, **chunking).select(record.alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").text(path))
    return path


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The record chunks of an archive: header fields and stored bytes, one row per record."""
    records = (spark.read.option("lineSep", _marker(path)).text(path).where("value != ''")
               .withColumn("head", F.substring_index("value", END * 2, 1)))

    def field(name: str):
        return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))

    size = field("Content-Length").cast("int")
    return records.select(
        field("WARC-Segment-Origin-ID").alias("record_id"),
        field("WARC-Segment-Number").cast("int").alias("segment"),
        field("WARC-Type").alias("record_type"), field("Page").cast("long").alias("page_id"),
        field("Page-Bytes").cast("long").alias("payload_bytes"),
        field("WARC-Payload-Digest").alias("digest"),
        field("Refers-To-Page").cast("long").alias("refers_to"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, size)
        .alias("chunk"))


def _digest_records(batches):
    """One row per record of chunks sorted by record and segment, hashed as they pass."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    current, running, size = None, None, 0

    def finished():
        stored = current["record_type"] != "revisit"
        digest = running.hexdigest() if stored else current["digest"].removeprefix("sha256:")
        if stored and (f"sha256:{digest}", size) != (current["digest"], current["payload_bytes"]):
            raise ValueError(f"payload of record {current['record_id']} is damaged")
        return (current["page_id"], current["payload_bytes"], digest, current["record_type"],
                current["refers_to"])

    for batch in batches:
        done, heads = [], batch.drop_columns(["chunk"]).to_pylist()
        for head, chunk in zip(heads, batch.column("chunk")):
            if current is None or head["record_id"] != current["record_id"]:
                if current is not None:
                    done.append(finished())
                current, running, size = head, hashlib.sha256(), 0
            running.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*done), types)], names)
    if current is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(finished(), types)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """`(page_id, payload_bytes, payload_digest, record_type, refers_to)` of each stored page.

    Digests are recomputed from the stored chunks; a payload that does not match its header
    fails the job. Revisits carry the size and digest of the payload they refer to.
    """
    chunks = (read_chunks(spark, path).repartition("record_id")
              .sortWithinPartitions("record_id", "segment"))
    return chunks.mapInArrow(_digest_records, "page_id long, payload_bytes long, "
                             "payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page under the checkpoint folder, then report what the archive holds."""
    path = write_archive(read_table(spark, folder, "pages"), new_work_dir(spark, "warc"))
    return read_archive(spark, path)
