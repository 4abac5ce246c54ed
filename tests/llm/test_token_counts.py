import os

import pytest
from tokenizers import Tokenizer

from apptrail.llm.token_counts import count_long, count_tokens, load_encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts, some odd on purpose.
TEXTS = [None, "", " ", "plain words here", "  two  spaces \n\n\tand tabs ", "don't we'll",
         "a<|endoftext|>b <|endoftext|> c", "çé ñandú 漢字漢字", "x" * 700, "a  b c \x1c d",
         "word " * 500, "mixed ñ 123 !!" * 90 + "   " * 40 + "漢" * 300, "<|endoftext|>" * 60]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]


def test_counts_equal_the_tokenizer_library(spark, expected):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    for chunk in (1 << 16, 64):
        got = count_tokens(docs, PATH, chunk_chars=chunk, overlap_chars=16).collect()
        assert sorted((r.doc_id, r.n_tokens) for r in got) == sorted(list(enumerate(expected)) * 2)
    assert {r.n_bytes for r in got if r.doc_id == 7} == {len(TEXTS[7].encode())}
    assert count_tokens(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("chunk", [8, 20, 33, 100])
def test_spliced_chunks_equal_the_whole_text(expected, chunk):
    encoding = load_encoding(PATH)
    for text, tokens in zip(TEXTS, expected):
        assert count_long(encoding, text or "", chunk, 4) == tokens, text
