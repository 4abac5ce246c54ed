"""Filtering steps on tables with surprising column names, and all text scans on one very long text."""

from collections import Counter

import pytest

from apptrail.llm import decontaminate
from apptrail.llm.decontaminate import contamination, cut_passages, drop_contaminated
from apptrail.llm.jaccard_join import keep_one_of_each, link_documents
from apptrail.llm.license_scan import scan_licenses
from apptrail.llm.outliers import judge_texts
from apptrail.llm.substring_dedup import cut_repeats
from apptrail.llm.toxicity import drop_toxic, fit_toxicity

#: Column names that the steps also use for themselves.
TAKEN = ("found_hash", "found_id", "found_spans", "text_hash", "words", "spans", "total", "marked_id", "marked_hash",
         "stays", "a", "b", "n", "wanted", "component_id", "size", "hash", "phrase", "alone", "toxic")
#: Made-up texts: a benchmark passage, a passage that two near copies share, and a long near copy.
ITEM = " ".join(f"item{i}" for i in range(12))
SHARED = " ".join(f"shared{i}" for i in range(40))
ROWS = [(1, f"before {ITEM} after"), (2, f"x {SHARED} y"), (3, f"{SHARED} z"), (4, None), (5, ""),
        (6, " ".join(map(str, range(200)))), (7, " ".join(map(str, range(201))))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, *(f"{name} {row[0]}" for name in TAKEN)) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in TAKEN))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("q", ITEM)], "item_id string, text string")


def check(out, docs, ids):
    rows = out.collect()
    assert out.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert all(row[name] == f"{name} {row.doc_id}" for row in rows for name in TAKEN)
    return {row.doc_id: row.text for row in rows}


def test_taken_column_names_stay_as_they_are(spark, docs, benchmark):
    check(drop_contaminated(docs, benchmark), docs, [2, 3, 4, 5, 6, 7])
    assert check(cut_passages(docs, benchmark), docs, range(1, 8))[1] == "before after"
    check(keep_one_of_each(docs), docs, [1, 2, 4, 5, 6])
    texts = check(cut_repeats(docs), docs, range(1, 8))
    assert (texts[2], texts[3], texts[4], texts[5], texts[7]) == ("x y", "z", None, "", "200")
    check(drop_toxic(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))), docs, range(1, 8))


def test_benchmarks_too_large_to_send_give_the_same(docs, benchmark, monkeypatch):
    sent = sorted(map(tuple, contamination(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert sorted(map(tuple, contamination(docs, benchmark).collect())) == sent


def test_one_very_long_text(spark, benchmark):
    n = 160_000
    text = " ".join(f"w{i}" for i in range(n)) + f" under the MIT license {ITEM}"
    long = spark.createDataFrame([(1, text, "en", "s"), (2, "short", "en", "s")],
                                 "doc_id long, text string, lang string, source string")
    assert contamination(long, benchmark).where("doc_id = 1").first()[1:4] == (n + 16, 12, 1)
    assert scan_licenses(long).where("doc_id = 1").first()[1:4] == (n + 16, 1, n)
    assert link_documents(long).where("doc_id = 1").first()["n_shingles"] == n + 12
    assert judge_texts(long).where("doc_id = 1").first()["n_words"] == n + 16
    assert cut_repeats(long).where("doc_id = 1").first()["text"] == text


def test_a_missing_source_is_no_pool_of_small_ones(spark):
    plain = [(i, f"word{'s' * (i % 3)} " * 2 + " ".join("abcdefghijklm"[i % 7:]) + " end", "en", None) for i in range(300)]
    digits = [(1000 + i, " ".join(str(i * j + 1000) for j in range(20)), "en", "tiny") for i in range(1, 40)]
    twin = (2000, plain[1][1], "en", "tiny")
    judged = judge_texts(spark.createDataFrame([*plain, *digits, twin], "doc_id long, text string, lang string, source string"))
    distances = {row.doc_id: row.distance for row in judged.collect()}
    # Documents of the tiny source are judged by their language, those without a source by each other.
    assert None not in distances.values() and distances[2000] != distances[1]
