"""Packing of documents into training sequences of several permitted lengths.

Documents longer than the largest sequence are cut into full sequences and a rest. All pieces are
packed longest first: a piece goes to the open sequence it fills best, and where none has room, the
length whose cost, less what later pieces can still use of it, is least is opened. At the end
every sequence shrinks to the smallest permitted length that holds its contents.

Token counts are written once. Each task then packs its own rows in blocks of `BLOCK_ROWS`, so
neither a task's memory nor its time grows with the corpus, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import read_table
from .token_counts import encode, load_encoding
from .words import text_slices

LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence beyond its tokens, in tokens: separators, padding of the batch, scheduling.
OVERHEAD = 32
#: Share of a new sequence's free room that later pieces are expected to fill.
FILLED = 0.95
BLOCK_ROWS = 100_000
#: Pieces whose token counts a task remembers.
REMEMBERED = 400_000
BEFORE_WORD = re.compile(r" (?=\S)")


def token_lengths(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """`(id, n_tokens)` of every row's whole `text`.

    A space before a visible character always begins a new token, so texts are cut there and the
    counts of repeated parts are remembered instead of encoded again.
    """
    def count(batches):
        encoding, known = load_encoding(tokenizer_path), {}
        for batch in batches:
            lengths = []
            for text in batch.column("text"):
                first, *parts = BEFORE_WORD.split(text.as_py() or "")
                total = len(encode(encoding, first))
                for part in parts:
                    size = known.get(part)
                    if size is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        size = known[part] = len(encode(encoding, " " + part))
                    total += size
                lengths.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())],
                                             [id_column, "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(count, f"`{id_column}` {kind}, n_tokens long")


def pack_lengths(lengths: list[int], capacities=LENGTHS, overhead: int = OVERHEAD) -> list[tuple]:
    """`(row, start, size, sequence, offset, capacity)` of each piece; empty rows have no sequence."""
    capacities = sorted(capacities)
    most = capacities[-1]
    pieces = [(min(most, n - start), row, start) for row, n in enumerate(lengths)
              for start in range(0, n, most)]
    pieces.sort(key=lambda piece: (-piece[0], piece[1], piece[2]))
    unit = min((capacity + overhead) / capacity for capacity in capacities)
    free: list[int] = []  # room left in open sequences, each value once, ascending
    open_by_room: dict[int, list[int]] = {}
    sizes, used, out = [], [], []
    for size, row, start in pieces:
        at = bisect_left(free, size)
        if at < len(free):
            room = free[at]
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], free[at]
        else:
            room = min((capacity for capacity in capacities if capacity >= size),
                       key=lambda capacity: capacity + overhead - FILLED * unit * (capacity - size))
            sequence = len(sizes)
            sizes.append(room)
            used.append(0)
        out.append((row, start, size, sequence, used[sequence]))
        used[sequence] += size
        if room := room - size:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(free, room)
            open_by_room[room].append(sequence)
    final = [capacities[bisect_left(capacities, tokens)] for tokens in used]
    return ([(*piece, final[piece[3]]) for piece in out]
            + [(row, 0, 0, None, None, None) for row, n in enumerate(lengths) if not n])


def pack_counted(counted: DataFrame, capacities=LENGTHS, overhead: int = OVERHEAD) -> DataFrame:
    """One row per piece of the rows `(id, n_tokens)` of a written table: which of its tokens go where."""
    def packed(batches):
        from pyspark import TaskContext
        block, base = [], TaskContext.get().partitionId() << 40

        def flush():
            nonlocal block, base
            table = pa.Table.from_batches(block)
            block = []
            rows = pack_lengths(table.column(1).to_pylist(), capacities, overhead)
            row, start, size, sequence, offset, capacity = zip(*rows)
            ids = [None if s is None else base + s for s in sequence]
            base += 1 + max((s for s in sequence if s is not None), default=0)
            columns = [table.column(0).take(pa.array(row, pa.int64())).combine_chunks(), pa.array(ids, pa.int64()),
                       *(pa.array(x, pa.int64()) for x in (capacity, offset, start, size))]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            if batch.num_rows:
                block.append(batch)
            if sum(part.num_rows for part in block) >= BLOCK_ROWS:
                yield flush()
        if block:
            yield flush()

    id_column = counted.columns[0]
    names = [id_column, "sequence_id", "capacity", "sequence_start", "doc_start", "n_tokens"]
    kind = counted.schema[id_column].dataType.simpleString()
    return counted.mapInArrow(packed, f"`{id_column}` {kind}, " + ", ".join(f"{name} long" for name in names[1:]))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacities=LENGTHS, overhead: int = OVERHEAD,
                   id_column: str = "doc_id") -> DataFrame:
    """One row per piece of a document `(id, text)`: which of its tokens go where.

    `sequence_id` and `capacity` name the training sequence, `sequence_start` the piece's place in
    it, `doc_start` and `n_tokens` the tokens. Null and empty texts get one row without a sequence.
    Repeated rows are packed each.
    """
    return pack_counted(materialize(token_lengths(docs, tokenizer_path, id_column), "token_lengths"), capacities, overhead)


def pack_token_ids(docs: DataFrame, tokenizer_path: str, capacities=LENGTHS, overhead: int = OVERHEAD,
                   id_column: str = "doc_id") -> DataFrame:
    """The pieces of `pack_documents`, each with its token ids in `tokens`: a ready training set.

    A sequence is its pieces' tokens in order of `sequence_start`. Null and empty texts have one row
    with no tokens.
    """
    def encoded(batches):
        encoding = load_encoding(tokenizer_path)
        for batch in text_slices(batches, max_bytes=1 << 20):
            tokens = pa.array([encode(encoding, text.as_py() or "") for text in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], tokens.value_lengths().cast(pa.int64()), tokens],
                                             ["row", id_column, "n_tokens", "tokens"])

    # Numbers of rows are written with them, so they are the same for every later reader.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), id_column, "text")
    kind = docs.schema[id_column].dataType.simpleString()
    rows = materialize(numbered.mapInArrow(
        encoded, f"row long, `{id_column}` {kind}, n_tokens long, tokens array<int>"), "token_ids")
    pieces = pack_counted(rows.select("row", "n_tokens"), capacities, overhead)
    return pieces.join(rows.drop("n_tokens"), "row").select(
        id_column, *pieces.columns[1:], F.slice("tokens", F.col("doc_start").cast("int") + 1, F.col("n_tokens").cast("int")).alias("tokens"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of all documents."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
