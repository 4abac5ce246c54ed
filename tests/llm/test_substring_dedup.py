import random
import re
from collections import Counter

import numpy as np
import pytest

from apptrail.llm import substring_dedup
from apptrail.llm.fm_index import FmIndex
from apptrail.llm.substring_dedup import cut_repeats


def brute_force(texts, least):
    """The words of each text that no repeated window covers."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(own[i:i + least]) for own in words for i in range(len(own) - least + 1))
    kept = []
    for own in words:
        gone = {j for i in range(len(own) - least + 1) if seen[tuple(own[i:i + least])] > 1 for j in range(i, i + least)}
        kept.append([word for i, word in enumerate(own) if i not in gone])
    return kept


def made_up(seed, least):
    """Random texts that share passages, with periodic, short and empty ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(("a", "é", "the")) + str(rng.randrange(12))
    passages = [[word() for _ in range(rng.randrange(least - 2, 3 * least))] for _ in range(6)]
    texts = [None, "", " ", "x " * (3 * least), "x y " * least, "one", "one"]
    for _ in range(60):
        own = []
        for _ in range(rng.randrange(4)):
            own += [word() for _ in range(rng.randrange(2 * least))] + rng.choice(passages)
        texts.append(rng.choice(("", "\n ")) + "".join(w + rng.choice((" ", "\n", "  ")) for w in own))
    return texts + texts[-3:]


def test_index_counts_patterns():
    text = np.append(np.random.default_rng(3).integers(1, 6, 399), 0)
    index = FmIndex(text, np.ones(400, np.int64))
    for start in range(0, 390, 7):
        for size in (1, 3, 8):
            pattern = text[start:start + size]
            low, high = np.array([0]), np.array([400])
            for symbol in pattern[::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            assert high[0] - low[0] == sum((text[i:i + size] == pattern).all() for i in range(400 - size + 1))


@pytest.mark.parametrize("least, crowd, shard", [(35, 10_000, 500_000), (12, 3, 200), (12, 10_000, 50),
                                                 (70, 10_000, 500_000)])
def test_kept_words_equal_brute_force(spark, monkeypatch, least, crowd, shard):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", shard)
    texts = made_up(least + crowd, least)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    got = {row.doc_id: row.text for row in cut_repeats(docs, least).collect()}
    for i, kept in enumerate(brute_force(texts, least)):
        assert (got[i] or "").split() == kept, i
        if kept == (texts[i] or "").split():
            assert got[i] == texts[i]
    assert cut_repeats(docs.limit(0), least).count() == 0
