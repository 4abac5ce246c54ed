import hashlib
import re

import numpy as np
import pytest

from apptrail.llm import fill_middle
from apptrail.llm.fill_middle import SkipList, document_infills, fill_in_middle, restored

#: Made-up texts: empty and blank ones, long and short lines, wide characters, and marks in the text.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "two\nlines\n", "ä\n𝄞𝄞\n\nend €", "has <P> in it\nand more",
         "<S", "P>\n<P\n>", "a\r\nb\r\n", "line\n" * 5000, "".join(f"{i} é\n" for i in range(3000)), "x" * 100_000]


def expected(doc_id, text, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    parts = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(lines), form, len(prefix), len(middle), f"{parts}<M>{middle}"


def test_skip_list_reaches_every_line():
    chars = np.random.default_rng(4).integers(1, 90, 3000)
    before = np.concatenate([[0], np.cumsum(chars)])
    for n in (0, 1, 2, 17, 3000):
        assert (SkipList(chars[:n]).offsets(np.arange(n + 1)) == before[:n + 1]).all()


@pytest.mark.parametrize("slice_bytes", [1 << 20, 50])
def test_outputs_and_restored_texts(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", slice_bytes)
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(4 * len(TEXTS))]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, draw0 string")
    cut = fill_in_middle(docs)
    got = {row.doc_id: row for row in cut.withColumn("restored", restored(cut["output"], cut["form"])).collect()}
    for doc_id, text, _ in rows:
        assert tuple(got[doc_id])[1:6] == expected(doc_id, text)
        assert got[doc_id].restored == (text or "")
    assert {row.form for row in got.values()} == {"plain", "psm", "spm"}
    assert cut.count() == len(rows) + 3 and fill_in_middle(docs.limit(0)).count() == 0


def test_only_a_share_is_cut(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = [row.form for row in fill_in_middle(docs, cut_percent=25, suffix_first_percent=0).collect()]
    assert 60 < len(forms) - forms.count("plain") < 140 and "spm" not in forms


def test_every_document_is_restored(spark, sf_small):
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as original")
    joined = document_infills(spark, sf_small).join(texts, "doc_id")
    assert joined.count() == texts.count() == joined.where("original = restored_sha256").count()
