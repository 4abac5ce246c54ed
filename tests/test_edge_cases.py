"""Odd texts and tables stored as folders. All values are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from apptrail.functions.json_fields import is_object, top_level_text
from apptrail.functions.text import json_string
from apptrail.plans import log_reports, publish, regions
from apptrail.plans.validation import coerce_value
from apptrail.sources.delimited import export_delimited, load_delimited
from apptrail.sources.tables import read_table
from apptrail.streaming import log_stream
from apptrail.streaming.sources import StreamPaths, run_available, table_stream


def test_json_numbers_keep_their_form_and_trailing_text_is_malformed(spark):
    texts = ['{"a":85.0}', '{"a":1.50}', '{"a":1e2}', '{"a":7}', '{"a":"x"}', '{"a":5} junk', '{"a":5},1', '[1]', '', None, '{"b":1,"b":2}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", top_level_text(F.col("t"), "a"), is_object(F.col("t"))).orderBy("i").collect()
    assert [r[1] for r in got] == ["85.0", "1.50", "1e2", "7", "x", None, None, None, None, None, None]
    assert [bool(r[2]) for r in got] == [True] * 5 + [False] * 5 + [True]


def test_line_breaks_inside_values(spark, scratch):
    rows = spark.createDataFrame([("5\n", "a\rb"), ("6", "c d\u0085e")], "n string, t string")
    value, failed = coerce_value(F.col("n"), "int")
    assert Counter(map(tuple, rows.select(value, failed).collect())) == Counter([(None, True), (6, False)])
    assert {r[0] for r in rows.select(json_string(F.col("t"))).collect()} == {'"a\\rb"', '"c d\u0085e"'}
    assert export_delimited(rows.select(F.lit(1).alias("n"), "t"), f"{scratch}/text").count() == 2
    loaded = load_delimited(spark, f"{scratch}/text", [("n", "int"), ("t", "string")], output=f"{scratch}/table")
    assert {r.t for r in loaded.collect()} == {"a\rb", "c d\u0085e"}


def test_a_rewritten_partition_shows_its_new_columns(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet/day=1")
    assert "x" not in read_table(spark, scratch, "t").columns
    spark.range(3).withColumn("x", F.lit(1)).write.mode("overwrite").parquet(f"{scratch}/t.parquet/day=1")
    assert "x" in read_table(spark, scratch, "t").columns


def test_streams_read_tables_stored_as_folders(spark, sf_small, scratch):
    messages = spark.read.parquet(f"{sf_small}/log_messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/log_messages.parquet")
    whole, parts = (log_stream.channel_attribution_job(spark, folder) for folder in (sf_small, scratch))
    assert parts.count() == whole.count() > 0
    assert log_stream.archive_messages_job(spark, scratch).count() == messages.count()
    first = [Counter(r.did for r in log_stream.stream_first_seen_job(spark, folder).collect()) for folder in (sf_small, scratch)]
    assert first[0] == first[1] and set(first[0].values()) == {1}


def test_attribution_restarts_after_a_write_cut_off_midway(spark, sf_small):
    paths = StreamPaths.fresh(spark, "cut_off")
    path = paths.output.removeprefix("file:")
    os.makedirs(f"{path}/facts/batch_id=0/_temporary/0")
    run_available(log_stream.attribution(table_stream(spark, sf_small, "log_messages"), paths))
    assert log_stream.attribution_facts(spark, paths).count() > 0


@pytest.mark.parametrize("job", [publish.push_labels_run_job, regions.region_targets_run_job])
def test_published_runs_have_a_partition_and_a_ledger_row(spark, sf_small, job):
    written = job(spark, sf_small)
    folder, partition = written.inputFiles()[0].rsplit("/", 3)[0], written.inputFiles()[0].rsplit("/", 2)[1]
    task = partition.removeprefix("task_id=")
    assert spark.read.parquet(f"{folder}/run_ledger").where(F.col("task_id") == task).count() == 1


def test_approximate_reach_is_within_five_percent(spark, data_root):
    app_log = read_table(spark, os.path.join(data_root, "sf0.1"), "app_log")
    exact = app_log.groupBy("dt", F.coalesce("geo_info.city", F.lit("")).alias("city")).agg(F.count_distinct("uid.did").alias("n"))
    far = log_reports.approx_reach(app_log).join(exact, ["dt", "city"]).where("abs(devices - n) > 0.05 * n")
    assert far.count() == 0
