import hashlib
import random
import re

import pytest

from apptrail.llm import periodic_runs
from apptrail.llm.periodic_runs import collapse_runs, summarize_runs


def brute_force(words, least):
    """Runs as (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items() if length >= least)


def made_up(seed):
    """Random texts with nested and touching repetitions, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "one", "a " * 12, "a " * 11, "ab ba " * 300, "é\n" * 40 + "end",
             " ".join(["0 1 0 1 0 1 0 1 0 1 0 1 0 1 0"] * 2), "x " * 40 + "y " + "x " * 40]
    for _ in range(400):
        words = [str(rng.randrange(rng.choice((2, 3, 30)))) for _ in range(rng.randrange(1, 12))]
        for _ in range(rng.randrange(1, 7)):
            kind = rng.random()
            if kind < 0.5:
                words = words * rng.randrange(1, 5) + words[:rng.randrange(len(words) + 1)]
            else:
                words = (words + [str(rng.randrange(3))] if kind < 0.8 else words[::-1]) + words
            words = words[:300]
        texts.append("".join(word + rng.choice((" ", "\t", " \n")) for word in words))
    return texts + texts[-2:]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_runs_and_remaining_words_equal_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", slice_bytes)
    texts = made_up(5)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    got = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words, 12)
        assert [tuple(run) for run in got[i].runs] == runs, i
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        kept = " ".join(word for j, word in enumerate(words) if j not in gone)
        assert got[i].text == (None if text is None else kept), i
        assert got[i].n_words == len(words)


def test_summary_names_the_first_of_the_longest_runs(spark):
    text = "a b " * 10 + "c " + "d e f g " * 5
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words")], "doc_id long, text string")
    rows = {row.doc_id: tuple(row)[1:] for row in summarize_runs(docs).collect()}
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert rows[1] == (2, 0, 20, 2, 10_000, digest("0,20,2\n21,20,4\n"), digest("a b c d e f g"))
    assert rows[2] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[3] == (0, None, None, None, None, digest(""), digest("plain words"))
    assert summarize_runs(docs.limit(0)).count() == 0


def test_one_very_long_periodic_text(spark):
    text = " ".join(f"w{i % 40_000}" for i in range(160_000))
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row.runs] == [(0, 160_000, 40_000)] and row.text.count(" ") == 39_999
