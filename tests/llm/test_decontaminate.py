import hashlib
import re
from collections import Counter

from apptrail.llm import decontaminate
from apptrail.llm.decontaminate import contamination, cut_passages, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


#: Made-up texts and test items, with short, empty, repeated and null ones.
ITEM = "The quick brown fox jumps over the lazy dog near the old river bank today"
ITEMS = [("q10", ITEM), ("q9", ITEM[10:]), ("q1", "Été à Paris"), ("q2", None), ("q3", "..."), ("q4", "zebra"), ("q1", "Été à Paris")]
DOCS = [(1, f"Intro, words; {ITEM.upper()}! End"), (2, " ".join(ITEM.split()[:9])), (3, None), (4, ""),
        (5, "Été à  Paris, été à Paris à"), (5, "été à paris"), (6, "zebra " * 5), (None, f"{ITEM} {ITEM}"),
        (7, "clean text"), (7, "clean text"), (1, f"Intro, words; {ITEM.upper()}! End")]


def expected(text):
    own, hit, items = words(text), set(), set()
    for item, content in ITEMS:
        known = words(content)
        size = min(10, len(known))
        windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= {*range(i, i + size)}
                items.add(item)
    return (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))


def tables(spark):
    return (spark.createDataFrame([(*doc, "x") for doc in DOCS], "doc_id long, text string, items string"),
            spark.createDataFrame(ITEMS, "item_id string, text string"))


def test_contamination_equals_brute_force(spark):
    docs, items = tables(spark)
    got = Counter(map(tuple, contamination(docs, items).collect()))
    assert got == Counter((doc_id, *expected(text)) for doc_id, text in DOCS)
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_documents_or_passages_are_removed(spark):
    docs, items = tables(spark)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([2, 3, 4, 5, 7, 7])
    cut = cut_passages(docs, items)
    assert cut.count() == len(DOCS)
    assert {row.text for row in cut.where("doc_id = 1").collect()} == {"Intro, words; End"}
    assert {row.text for row in cut.where("doc_id = 7").collect()} == {"clean text"}


def test_texts_are_not_shuffled_to_drop_a_few(spark):
    docs, items = tables(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop_contaminated(docs, items)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_passages_are_counted_without_shuffling_texts(spark):
    docs, items = tables(spark)
    plan = spark._jvm.PythonSQLUtils.explainString(contamination(docs, items)._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any(re.search(r"\btext#", columns) for columns in shuffled)


def test_many_contaminated_documents_are_dropped_alike(spark, monkeypatch):
    docs, items = tables(spark)
    monkeypatch.setattr(decontaminate, "BROADCAST_IDS", 0)
    assert Counter(row.doc_id for row in drop_contaminated(docs, items).collect()) == Counter([2, 3, 4, 5, 7, 7])
