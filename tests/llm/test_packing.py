import os
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apptrail.llm.packing import pack_documents, pack_lengths, pack_token_ids, token_lengths
from apptrail.llm.token_counts import count_tokens, load_encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_packed(lengths, rows, capacities):
    filled, covered = defaultdict(list), defaultdict(list)
    for row, start, size, sequence, offset, capacity in rows:
        covered[row].append((start, size))
        if size:
            filled[sequence, capacity].append((offset, size))
    for row, n in enumerate(lengths):
        at = 0
        for start, size in sorted(covered[row]):
            assert start == at
            at += size
        assert at == n
    assert len({sequence for sequence, _ in filled}) == len(filled)
    for (_, capacity), parts in filled.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= capacity and capacity == min(c for c in capacities if c >= at)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 60), max_size=80), st.sets(st.integers(1, 40), min_size=1, max_size=4))
def test_every_token_is_placed_once(lengths, capacities):
    check_packed(lengths, pack_lengths(lengths, tuple(capacities), 2), capacities)


def test_mixed_lengths_waste_little():
    lengths = [(i * 7919) % 3000 + 1 for i in range(5000)]
    rows = pack_lengths(lengths)
    room = sum({sequence: capacity for *_, sequence, _, capacity in rows}.values())
    assert sum(lengths) / room > 0.97


def test_documents_with_odd_rows(spark):
    texts = ["some words here", None, "", "  a  b \n c", "long " * 9000, "x<|endoftext|> y", "same", "same"]
    docs = spark.createDataFrame([(i // 2, text, 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int")
    whole = sorted(map(tuple, count_tokens(docs, PATH).select("doc_id", "n_tokens").collect()))
    assert sorted(map(tuple, token_lengths(docs, PATH).collect())) == whole
    rows = pack_documents(docs, PATH).collect()
    assert sum(row.n_tokens for row in rows) == sum(n for _, n in whole)
    assert sum(row.sequence_id is None for row in rows) == 2
    assert max(row.n_tokens for row in rows) == 4096
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_token_ids_spell_every_text(spark):
    # Ids repeat, as do whole rows; one text takes several sequences.
    rows = [(1, "some words here"), (1, "other words"), (2, None), (3, ""), (4, "é long text " * 3000), (5, "same"), (5, "same")]
    pieces = pack_token_ids(spark.createDataFrame(rows, "doc_id long, text string"), PATH).collect()
    assert all(len(row.tokens) == row.n_tokens for row in pieces)
    decode, texts = load_encoding(PATH).decode, defaultdict(str)
    long = sorted((row for row in pieces if row.doc_id == 4), key=lambda row: row.doc_start)
    assert len(long) > 1 and decode([token for row in long for token in row.tokens]) == rows[4][1]
    assert sorted((row.doc_id, decode(row.tokens)) for row in pieces if row.doc_id != 4) == sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id != 4)
