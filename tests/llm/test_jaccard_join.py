import os
import random
import re
from collections import Counter

import pytest

from apptrail.llm.jaccard_join import keep_one_of_each, link_documents
from apptrail.session import checkpoint_root, local_path


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, percent):
    sets = [shingles(text, size) for _, text in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in group}
    return Counter((docs[i][0], len(sets[i]), least[group[i]]) for i in range(len(docs)))


def made_up(seed):
    """Random texts with chains of small changes, shared passages, short and empty ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randrange(60))
    passage, texts = [word() for _ in range(40)], [None, "", " \n", "One", "one", "one two", "ONE two", "x y z", "x y z w"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((6, 30, 120)))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = word()
    rng.shuffle(texts)
    return [(i // 2 if i % 17 == 0 else i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    docs = made_up(size)
    table = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, text string, n long")
    got = link_documents(table, size, percent).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == brute_force(docs, size, percent)


def test_one_of_each_group_stays(spark):
    long = " ".join(map(str, range(100)))
    docs = [(3, long), (2, long + " end"), (2, long + " end"), (5, None), (5, None), (6, ""), (7, "other"), (None, "null id")]
    table = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, a string")
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([2, 5, 5, 6, 7, None])
    assert keep_one_of_each(table.limit(0)).count() == 0


def test_shingles_are_off_the_disk_once_documents_are_linked(spark):
    folder = os.path.join(local_path(checkpoint_root(spark)), "apptrail")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "some other words stand here")], "doc_id long, text string")
    linked = link_documents(docs)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "jaccard_summaries" in left and not left & {"jaccard_classes", "jaccard_sets", "jaccard_candidates"}
    assert {row.doc_id: row.component_id for row in linked.collect()} == {1: 1, 2: 1, 3: 3}
