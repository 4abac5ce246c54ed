"""Fill-in-the-middle training texts: a text is cut twice, and its middle moves to the end.

Cuts fall between lines. The lines of a task's texts form an indexable skip list: every lane links
some of the lines, each link carrying how many lines and how many code points it passes. A cut at a
line number is reached from the topmost lane down, following links while they don't pass the
number, and the code points passed on the way are its exact place in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import mix, text_bytes, text_slices

#: What precedes prefix, suffix and middle. Texts that hold one of them are never cut.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED, CUT_PERCENT, SUFFIX_FIRST_PERCENT = 7, 100, 50
#: Bytes of text that a task cuts at a time.
SLICE_BYTES = 1 << 20


class SkipList:
    """Code-point offsets of line numbers. A quarter of each lane's lines also stand in the next."""

    def __init__(self, chars: np.ndarray):
        self.lanes, nodes, below = [], np.arange(len(chars)), None
        chance = mix(np.arange(len(chars), dtype=np.uint64))
        while len(nodes):
            down = nodes if below is None else np.searchsorted(below, nodes)
            self.lanes.append((np.diff(nodes, append=len(chars)), np.add.reduceat(chars, nodes), down))
            if len(nodes) == 1:
                break
            # The first line stands in every lane, where each descent begins.
            chance //= np.uint64(4)
            below, nodes = nodes, nodes[(nodes == 0) | (chance[nodes] % np.uint64(4) == 0)]

    def offsets(self, lines: np.ndarray) -> np.ndarray:
        """Code points before each of these line numbers."""
        node, passed, chars = (np.zeros(len(lines), np.int64) for _ in range(3))
        for units, widths, down in reversed(self.lanes):
            on = np.flatnonzero(passed < lines)
            while len(on):
                on = on[passed[on] + units[node[on]] <= lines[on]]
                passed[on] += units[node[on]]
                chars[on] += widths[node[on]]
                node[on] += 1
                on = on[node[on] < len(units)]
            # At a lane's end there is no node to descend from, but no line left to pass either.
            node = down[np.minimum(node, len(down) - 1)]
        return chars


def _line_lengths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each line, its line feed included, and how many lines precede each row."""
    ends = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[1:][offsets[1:] > offsets[:-1]])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    return np.diff(points[ends], prepend=0), np.searchsorted(ends, offsets, "right")


def _draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """`(doc_id, n_lines, form, prefix_chars, middle_chars, output)` of every row.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain` for a text
    left as it is: an empty one, one that holds a mark, and all but `cut_percent` of the others. A
    null text is empty. The same id and text always give the same output; other columns are not read.
    """
    marks = (PREFIX, SUFFIX, MIDDLE)

    def cut(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            lengths, first = _line_lengths(*text_bytes(batch.column("text")))
            n = np.diff(first)
            draws = [np.asarray(batch.column(f"draw{i}")) for i in range(4)]
            one, two = draws[0] % (n + 1), draws[1] % (n + 1)
            lines = SkipList(lengths)
            start, low, high = (lines.offsets(first[:-1] + part) for part in (0, np.minimum(one, two), np.maximum(one, two)))
            prefix, middle = low - start, high - low
            forms, outputs = [], []
            for i, text in enumerate(value.as_py() or "" for value in batch.column("text")):
                if not text or draws[2][i] % 100 >= cut_percent or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                a, b = int(prefix[i]), int(prefix[i] + middle[i])
                parts = [(PREFIX, text[:a]), (SUFFIX, text[b:])]
                forms.append("spm" if draws[3][i] % 100 < suffix_first_percent else "psm")
                parts = parts[::-1] if forms[-1] == "spm" else parts
                outputs.append("".join(mark + part for mark, part in [*parts, (MIDDLE, text[a:b])]))
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain),
                 pa.array(outputs, pa.string())],
                ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *_draws("doc_id", seed)).mapInArrow(
        cut, f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut, with digests of the training text and of the text restored from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
