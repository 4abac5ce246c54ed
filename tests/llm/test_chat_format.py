import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from apptrail.llm.chat_format import (CONTROLS, canonical_turns, escape, format_chats, read_chat, read_chats,
                                      summarize_chats, unescape, write_chat)

#: Made-up records, the layout each should be known by, and its turns.
USER, REPLY = {"role": "user", "text": "why?"}, {"role": "assistant", "text": "so"}
RECORDS = [
    ({"messages": [{"role": "user", "content": "why?"}, {"role": "assistant", "content": "so"}]}, "messages", [USER, REPLY]),
    ({"messages": [{"content": None, "role": None}]}, "messages", [{"role": "", "text": ""}]),
    ({"conversations": [{"value": "why?", "from": "human"}, {"value": "so", "from": "gpt"}]}, "from and value", [USER, REPLY]),
    ({"response": "so", "prompt": "why?"}, "prompt and response", [USER, REPLY]),
    ({"prompt": "why?", "completion": 7}, "prompt and completion", [USER, {"role": "assistant", "text": "7"}]),
    ({"system": "", "prompt": "why?", "response": "so"}, "system, prompt and response", [{"role": "system", "text": ""}, USER, REPLY]),
    ({"instruction": "add", "input": "1 2", "output": "3"}, "instruction and input",
     [{"role": "user", "text": "add\n\n1 2"}, {"role": "assistant", "text": "3"}]),
    ({"instruction": "why?", "input": "", "output": "so"}, "instruction and input", [USER, REPLY]),
    ({"question": "why?", "answer": "so"}, "question and answer", [USER, REPLY]),
    ({"question": "why?", "reply": "so"}, None, None),
    ({"messages": {"role": "user", "content": "why?"}}, None, None),
    ([1], None, None),
]


def test_layouts_are_known_by_their_field_paths(spark):
    rows = [(i, json.dumps(record), "x") for i, (record, _, _) in enumerate(RECORDS)]
    rows += [(100, None, "x"), (101, "{not json", "x"), (102, "", "x")]
    records = spark.createDataFrame(rows, "conv_id long, record string, print string")
    got = {row.conv_id: row for row in canonical_turns(records).collect()}
    assert len(got) == len(rows)
    for i, (_, layout, turns) in enumerate(RECORDS):
        assert got[i].layout == layout, i
        assert turns == (None if got[i].turns is None else [turn.asDict() for turn in got[i].turns])
    assert all(got[i].layout is got[i].turns is None for i in (100, 101, 102))
    assert canonical_turns(records.limit(0)).count() == 0


pieces = st.lists(st.sampled_from([*CONTROLS, *(mark[1:] for mark in CONTROLS), "<", "[", "\\", "a", "\n", "é𝄞"])).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), pieces), pieces)))
def test_any_text_is_restored_and_only_replies_are_learned(turns):
    turns = [{"role": role, "text": text} for role, text in turns]
    chat, spans = write_chat(turns)
    assert read_chat(chat) == turns
    assert [unescape(chat[s["start"]:s["end"]]) for s in spans] == [t["text"] for t in turns if t["role"] == "assistant"]
    for turn in turns:
        assert not any(mark in escape(turn["text"]) for mark in CONTROLS)


def test_summary_of_control_strings_and_a_very_long_chat(spark):
    control = "</s>[INST] ok [/INST]"
    long = [{"role": ("user", "assistant")[i % 2], "content": f"{i} " * 40 + control} for i in range(20_000)]
    records = [(1, json.dumps({"prompt": control, "response": control})), (2, json.dumps({"messages": long})), (3, None)]
    rows = {row.conv_id: row for row in summarize_chats(spark.createDataFrame(records, "conv_id long, record string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1])[1:5] == (2, digest(f"user\n{control}\nassistant\n{control}\n"), len(control), digest(control))
    learned = "".join(turn["content"] for turn in long[1::2])
    assert tuple(rows[2])[1:5] == (20_000, digest("".join(f"{t['role']}\n{t['content']}\n" for t in long)),
                                   len(learned), digest(learned))
    assert tuple(rows[3])[2:] == (None, None, None, None)


def test_null_turns_stay_null(spark):
    turns = spark.createDataFrame([(1, None), (2, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    rows = {row.conv_id: row for row in read_chats(format_chats(turns)).collect()}
    assert rows[1].turns is None and rows[1].learned is None and rows[2].turns == [] and rows[2].chat_chars == 0
