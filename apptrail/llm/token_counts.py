"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Texts up to one chunk are encoded at once. A longer text is encoded as chunks that overlap; two
neighbours are spliced where both end a token just before a single space that precedes a visible
character. The split pattern of byte-level vocabularies always begins a new piece there, whatever
comes before, so the tokens on either side are those of the whole text. Where the overlap holds
no such place (long runs without spaces), it is doubled until it does or the text ends.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 512
MAX_TOKENS = 1024
#: How byte-level vocabularies cut a text into pieces before merging bytes.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a `tokenizers` JSON file; its ids rank the merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids; the vocabulary's special strings in the text become their own tokens."""
    return encoding.encode(text, allowed_special="all")


def _boundaries(encoding: tiktoken.Encoding, text: str, start: int) -> dict[int, int]:
    """Tokens before each safe splice place of a chunk, by the place's position in the text."""
    found, at, raw = {}, 0, text.encode()
    chars = start
    for i, token in enumerate(encode(encoding, text)):
        if raw[at:at + 1] == b" " and i and not text[chars - start + 1:chars - start + 2].isspace():
            found[chars] = i
        size = len(encoding.decode_single_token_bytes(token))
        chars += sum(byte & 0xC0 != 0x80 for byte in raw[at:at + size])
        at += size
    found[start + len(text)] = i + 1 if text else 0
    return found


def count_long(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK_CHARS,
               overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, encoded chunk by chunk."""
    total, start, size, shared = 0, 0, chunk, min(overlap, chunk // 2)
    left = _boundaries(encoding, text[:size], 0)
    before = 0  # tokens of the current chunk that earlier chunks have counted
    while start + size < len(text):
        end = start + size
        following = max(start + 1, end - shared)
        right = _boundaries(encoding, text[following:following + chunk + shared], following)
        # The last piece of the left chunk may be cut short; one that ends earlier is whole.
        common = [at for at in left.keys() & right.keys()
                  if following < at < end and text[at] == " "]
        if common:
            at = max(common)
            total += left[at] - before
            left, before, start = right, right[at], following
            size, shared = chunk + shared, min(overlap, chunk // 2)
        elif following > start + 1 + size // 2:
            shared *= 2
        else:
            size, shared = 2 * size, 2 * shared
            left = _boundaries(encoding, text[start:start + size], start)
    return total + left[len(text)] - before


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """`(id, n_bytes, n_tokens)` of every row, in UTF-8 bytes and tokens without added ones.

    Null texts count as empty, with 0 tokens; repeated rows are counted each; other columns are
    not read. `tokenizer_path` must exist on every machine.
    """
    def count(batches):
        encoding = load_encoding(tokenizer_path)
        for batch in batches:
            tokens = [len(encode(encoding, text)) if len(text) <= chunk_chars
                      else count_long(encoding, text, chunk_chars, overlap_chars)
                      for text in (value.as_py() or "" for value in batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                [id_column, "n_bytes", "n_tokens"])

    rows = docs.select(id_column, F.coalesce(F.octet_length(text_column), F.lit(0))
                       .cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                          max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
