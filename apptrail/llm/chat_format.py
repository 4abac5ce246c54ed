"""Chat training texts from conversation records of many layouts.

Data sets keep conversations as message lists, prompts with responses, or instructions with inputs
and outputs. A record's layout is known by its fingerprint, a hash of its nested field paths; each
known fingerprint selects a declared mapping to turns of a role and a text. Supporting another
layout means adding a line to `LAYOUTS`.

Turns are then written in one template. Strings that steer a model (the template's marks and those
of common chat formats) are escaped inside texts, so no text can open or close a turn, and can be
restored exactly. The loss mask covers what the assistant says and nothing else.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that never stand unescaped inside a text. None contains another.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
            "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>")
#: Role whose texts are learned.
LEARNED = "assistant"

_REST = "|".join(re.escape(mark[1:]) for mark in CONTROLS)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How the records of one fingerprint become turns.

    `fields` names the top-level fields by role, in order of the turns; several fields of one role
    in a row make one turn of paragraphs. With `messages`, that field is a list of objects whose
    `fields` hold role and text, and `roles` translates its role names.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    messages: str | None = None
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def fingerprint(self) -> str:
        paths = ", ".join(sorted(path for _, path in self.fields))
        shape = f"OBJECT<{self.messages}: ARRAY<OBJECT<{paths}>>>" if self.messages else f"OBJECT<{paths}>"
        return hashlib.md5(shape.encode()).hexdigest()

    def turns(self, record: Column) -> Column:
        if self.messages:
            names = dict(self.fields)
            listed = F.try_variant_get(record, f"$.{self.messages}", "array<struct<{}>>".format(
                ", ".join(f"`{path}`: string" for path in names.values())))

            def turn(message: Column) -> Column:
                role = F.coalesce(message[names["role"]], F.lit(""))
                told = role
                for theirs, ours in self.roles.items():
                    told = F.when(role == theirs, ours).otherwise(told)
                return F.struct(told.alias("role"), F.coalesce(message[names["text"]], F.lit("")).alias("text"))

            return F.transform(listed, turn)
        merged: list[tuple[str, list[Column]]] = []
        for role, path in self.fields:
            value = F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))
            if merged and merged[-1][0] == role:
                merged[-1][1].append(F.when(value != "", value))
            else:
                merged.append((role, [value]))
        return F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *values).alias("text"))
                         for role, values in merged))


LAYOUTS = (
    Layout("messages", (("role", "role"), ("text", "content")), "messages"),
    Layout("from and value", (("role", "from"), ("text", "value")), "conversations",
           {"human": "user", "gpt": "assistant"}),
    Layout("prompt and response", (("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("system, prompt and response", (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", (("user", "instruction"), ("assistant", "output"))),
    Layout("instruction and input", (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of a parsed record's nested field paths; the types of values do not matter."""
    return F.md5(F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\(\d+,\d+\))?(?=[,>])", ""))


def canonical_turns(records: DataFrame, id_column: str = "conv_id", record_column: str = "record",
                    layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """`(id, layout, turns)` of every row, whose record is a JSON text; other columns are not read.

    Missing roles and texts are empty. Records that are null, not JSON or of an unknown layout have
    a null layout and null turns, so that they can be counted and their layout declared.
    """
    parsed = records.select(F.col(id_column), F.try_parse_json(record_column).alias("parsed"))
    known = parsed.select("*", fingerprint(F.col("parsed")).alias("print"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        found = F.col("print") == layout.fingerprint()
        name = F.when(found, layout.name).otherwise(name)
        turns = F.when(found, layout.turns(F.col("parsed"))).otherwise(turns)
    return known.select(id_column, name.alias("layout"), turns.alias("turns"))


def escape(text: str) -> str:
    """The text with a backslash inside every control string, and one more where there is one."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def write_chat(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text, and the places in it that are learned."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{TURN}{escape(turn['role'])}{TEXT}", escape(turn["text"])
        at += len(head)
        if turn["role"] == LEARNED:
            spans.append({"start": at, "end": at + len(text)})
        at += len(text) + len(END)
        parts += head, text, END
    return "".join(parts), spans


def read_chat(text: str) -> list[dict[str, str]]:
    """The turns of a formatted text."""
    turns = (part.removesuffix(END).split(TEXT) for part in text.split(TURN)[1:])
    return [{"role": unescape(role), "text": unescape(said)} for role, said in turns]


def format_chats(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """`(id, chat, loss_mask)` of every row of `canonical_turns`.

    `loss_mask` lists the learned places as (start, end) in code points. Null turns give a null text
    without such places, and no turns an empty one.
    """
    def formatted(batches):
        for batch in batches:
            chats = [(None, []) if row is None else write_chat(row) for row in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in chats], pa.string()),
                 pa.array([spans for _, spans in chats], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [id_column, "chat", "loss_mask"])

    kind = turns.schema[id_column].dataType.simpleString()
    return turns.select(id_column, "turns").mapInArrow(
        formatted, f"`{id_column}` {kind}, chat string, loss_mask array<struct<start: long, end: long>>")


def read_chats(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """`(id, turns, learned, chat_chars)` read back from formatted texts; `learned` is all text under the mask."""
    def read(batches):
        for batch in batches:
            texts = batch.column("chat").to_pylist()
            masks = batch.column("loss_mask").to_pylist()
            learned = [None if text is None else "".join(unescape(text[span["start"]:span["end"]]) for span in mask)
                       for text, mask in zip(texts, masks)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([None if text is None else read_chat(text) for text in texts],
                          pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string()), pa.array([None if text is None else len(text) for text in texts], pa.int64())],
                [id_column, "turns", "learned", "chat_chars"])

    kind = chats.schema[id_column].dataType.simpleString()
    return chats.select(id_column, "chat", "loss_mask").mapInArrow(
        read, f"`{id_column}` {kind}, turns {TURNS}, learned string, chat_chars long")


def summarize_chats(records: DataFrame) -> DataFrame:
    """Turns, learned text and length of every record's formatted text, as read back from it."""
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_chats(format_chats(canonical_turns(records))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chat_chars").alias("formatted_chars"))
