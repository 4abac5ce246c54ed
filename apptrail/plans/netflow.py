"""Network records carried as packed Avro relay bodies: unpack to rows and pack into
publishable multi-record messages.

Packing cuts each topic's records, in ``(queue_id, queue_offset, record_index)`` order, into
consecutive batches of at most ``max_records`` records and ``max_bytes`` body bytes, keeping
the last partial batch. Positions come from a distributed ranking (``operators.ranking``). The cut
is found from the records' sizes alone, chunk by chunk (see ``_batch_starts``), and joined back to
the records, whose bytes never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import row_positions
from ..records.unpack import NETFLOW_SCHEMA, encode_avro, unpack_avro
from ..sources.sinks import materialize
from ..sources.tables import read_table

ORDER = ["queue_id", "queue_offset", "record_index"]


def netflow_records(relay_messages: DataFrame) -> DataFrame:
    """Network records of the relay bodies, keyed by message id and topic."""
    return unpack_avro(relay_messages, keys=("msg_id", "topic"))


def area_traffic(records: DataFrame) -> DataFrame:
    """Records, clients, servers, nodes and domains per day, area code and protocol.

    ``records`` are those of `netflow_records`; rows with an error are left out. Domains that differ
    only in the case of A to Z are one. Distinct values are reduced before the shuffle.
    """
    good = records.where("error is null")
    return good.groupBy(F.substring("C_TIME", 1, 10).alias("day"), F.col("C_PCODE").alias("pcode"),
                        F.col("C_PROTOCOL").alias("protocol")).agg(
        F.count("*").alias("records"), F.count_distinct("C_SIP").alias("clients"),
        F.count_distinct("C_DIP").alias("servers"), F.count_distinct("C_NODEIP").alias("nodes"),
        F.count_distinct(_domain()).alias("domains"))


def new_domains(records: DataFrame) -> DataFrame:
    """Every domain on the first day it was contacted, with its records, clients and areas of that day.

    ``records`` are those of `netflow_records`. Days and times are compared as text. Domains of the
    earliest day of all records are left out: nothing shows whether they were new.
    """
    daily = records.where("error is null").groupBy(_domain().alias("domain"), F.substring("C_TIME", 1, 10).alias("day")).agg(
        F.min("C_TIME").alias("first_seen"), F.count("*").alias("records"),
        F.count_distinct("C_SIP").alias("clients"), F.count_distinct("C_PCODE").alias("areas"))
    found = ("day", "first_seen", "records", "clients", "areas")
    first = materialize(daily.groupBy("domain").agg(F.min(F.struct(*found)).alias("first")).select("domain", "first.*"),
                        "first_days")
    start = first.agg(F.min("day")).first()[0]
    return first.where((F.col("domain") != "") & (F.col("day") > F.lit(start)))


def _domain() -> Column:
    """A record's domain with A to Z in lower case; other letters stay as they are."""
    return F.translate("C_DOMAIN", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pack_batches(records: DataFrame, order: Sequence[str] = ORDER, max_records: int = 50,
                 max_bytes: int = 5_000_000,
                 schema: Sequence[tuple[str, str]] = NETFLOW_SCHEMA,
                 chunk: int = 8192) -> DataFrame:
    """Pack records into bodies per topic: ``topic, batch_no, records, body``."""
    encoded = encode_avro(records, schema).select("topic", *order, "record")
    ranked = materialize(row_positions(encoded, list(order), partition_by=["topic"]).select(
        "topic", "pos", "record", F.octet_length("record").alias("size"),
        F.floor(F.col("pos") / max(chunk, max_records)).alias("chunk")), "encoded_records")
    starts = _batch_starts(ranked.drop("record"), max_records, max_bytes, max(chunk, max_records))
    # A record is in the last batch that starts at its position or before; the batch may have
    # started in the chunk before.
    batch_no = F.col("first") - 1 + F.size(F.filter("starts", lambda start: start <= F.col("pos")))
    grouped = ranked.join(starts, ["topic", "chunk"]).groupBy("topic", batch_no.alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "record"))).alias("rs"))
    body = F.aggregate(F.col("rs"), F.lit(b"").cast("binary"),
                       lambda acc, r: F.concat(acc, r["record"]))
    return grouped.select("topic", F.col("batch_no").cast("bigint").alias("batch_no"),
                          F.size("rs").cast("int").alias("records"), body.alias("body"))


def _next_starts(sizes, own: int, max_records: int, max_bytes: int):
    """``nxt[i]``: where the greedy batch starting at local position ``i < own`` ends."""
    total = len(sizes)
    nxt = [0] * own
    j, used = 0, 0
    for i in range(own):
        if j < i:
            j, used = i, 0
        while j < total and j - i < max_records and (j == i or used + sizes[j] <= max_bytes):
            used += sizes[j]
            j += 1
        nxt[i] = j
        used -= sizes[i]
    return nxt


def _with_halo(sizes: DataFrame, chunk: int, halo: int) -> DataFrame:
    """Each record in its chunk, plus the first ``halo`` records of every chunk again as the
    previous chunk's halo, so batches crossing a chunk end can be measured."""
    c = F.col("chunk")
    homes = F.array(F.struct(c.alias("chunk"), F.lit(False).alias("halo")))
    with_halo = F.when((F.pmod(F.col("pos"), F.lit(chunk)) < halo) & (c > 0), F.array_union(
        homes, F.array(F.struct((c - 1).alias("chunk"), F.lit(True).alias("halo"))))).otherwise(homes)
    return sizes.select("topic", "pos", "size", F.explode(with_halo).alias("h")).select(
        "topic", "pos", "size", "h.chunk", "h.halo")


def _batch_starts(sizes: DataFrame, max_records: int, max_bytes: int, chunk: int) -> DataFrame:
    """``(topic, chunk, first, starts)``: where the greedy cut's batches start in each chunk, and
    the number of the first of them.

    Each topic's records are split into chunks of ``chunk`` positions. Whatever happened
    before it, the first batch starting in a chunk starts at one of its first ``max_records``
    positions, so each chunk computes, for every such offset, where its greedy walk leaves the
    chunk and how many batches it starts (a transfer table of ``max_records`` entries). The
    tables are composed across chunks by doubling (``log2`` rounds of a self-join), which gives
    every chunk its true starting offset and the number of batches before it; a second pass
    over the chunks then lists the batches. No step holds more than one chunk's sizes per group.
    """
    R = max_records
    framed = materialize(_with_halo(sizes, chunk, R - 1), "packing_chunks")

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        own = int((~pdf["halo"]).sum())
        nxt = _next_starts(pdf["size"].tolist(), own, R, max_bytes)
        exits, counts = [], []
        for o in range(R):
            i, n = o, 0
            while i < own:
                i, n = nxt[i], n + 1
            exits.append(i - own)
            counts.append(n)
        return pd.DataFrame({"topic": [pdf["topic"].iloc[0]], "chunk": [pdf["chunk"].iloc[0]],
                             "e": [exits], "n": [counts]})

    tables = framed.groupBy("topic", "chunk").applyInPandas(
        transfer, "topic string, chunk long, e array<int>, n array<bigint>")
    prefix = materialize(tables, "packing_prefix")
    top = prefix.agg(F.max("chunk")).first()[0] or 0
    step = 1
    while step <= top:
        earlier = prefix.select("topic", (F.col("chunk") + step).alias("chunk"),
                                F.col("e").alias("be"), F.col("n").alias("bn"))
        joined = prefix.join(earlier, ["topic", "chunk"], "left")
        # (this after earlier)(o): exit = e[be[o]], batches = bn[o] + n[be[o]]
        composed_e = F.transform("be", lambda v: F.element_at("e", v + 1))
        composed_n = F.transform("be", lambda v, i: F.element_at("bn", i + 1)
                                 + F.element_at("n", v + 1))
        prefix = materialize(joined.select(
            "topic", "chunk",
            F.when(F.col("be").isNull(), F.col("e")).otherwise(composed_e).alias("e"),
            F.when(F.col("be").isNull(), F.col("n")).otherwise(composed_n).alias("n")),
            "packing_prefix")
        step *= 2
    starts = prefix.select("topic", (F.col("chunk") + 1).alias("chunk"),
                           F.element_at("e", 1).alias("start"),
                           F.element_at("n", 1).alias("before"))
    located = framed.join(starts, ["topic", "chunk"], "left").fillna(0, ["start", "before"])

    def listed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        own, at, positions = int((~pdf["halo"]).sum()), int(pdf["start"].iloc[0]), []
        nxt = _next_starts(pdf["size"].tolist(), own, R, max_bytes)
        while at < own:
            positions.append(int(pdf["pos"].iloc[at]))
            at = nxt[at]
        return pd.DataFrame({"topic": [pdf["topic"].iloc[0]], "chunk": [pdf["chunk"].iloc[0]],
                             "first": [pdf["before"].iloc[0]], "starts": [positions]})

    return located.groupBy("topic", "chunk").applyInPandas(
        listed, "topic string, chunk long, first long, starts array<long>")


def netflow_area_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic per area code and protocol, from the relayed network records."""
    return area_traffic(netflow_records(read_table(spark, folder, "relay_messages")))


def new_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domains of the relayed network records on the first day they were ever contacted."""
    return new_domains(netflow_records(read_table(spark, folder, "relay_messages")))


def unpack_avro_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every network record packed in the relay bodies, one row each, with an error row where a
    body stops decoding.
    """
    return netflow_records(read_table(spark, folder, "relay_messages"))


def pack_avro_job(spark: SparkSession, folder: str) -> DataFrame:
    """The relay's good network records repacked per topic into bodies of at most 50 records and
    5,000,000 bytes.
    """
    relay = read_table(spark, folder, "relay_messages")
    rows = unpack_avro(relay, keys=("msg_id", "topic", "queue_id", "queue_offset"))
    return pack_batches(rows.where(F.col("error").isNull()))
