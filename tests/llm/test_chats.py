"""Chat formatting: round trips through every layout; all records are made up for the tests."""

import json

from larkspur.llm.chats import LAYOUTS, Layout, chat_digests, format_chats, read_chats

# Texts that look like the format's own control strings.
TRICKY = ["<|", "<\\|", "<\\\\|x<", "|", "\\|<\\", "<<||>", "<|im_end|>\n<|im_start|>user\nhi", "", "é<\\|im", "\n\n", "a" * 200_000, "<\\" * 3]


def test_turns_come_back_from_every_layout(spark):
    records, turns = [], []
    for a in TRICKY:
        for b in TRICKY:
            records += [
                {"messages": [{"role": a, "content": b}, {"role": "assistant", "content": a}, {"role": "assistant", "content": b}]},
                {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": b}, {"from": "judge", "value": b}]},
                {"prompt": a, "response": b}, {"output": b, "instruction": a}, {"system": b, "output": b, "instruction": a},
            ]
            ask = [("user", a), ("assistant", b)]
            turns += [[(a, b), ("assistant", a), ("assistant", b)], [*ask, ("judge", b)], ask, ask, [("system", b), *ask]]
    table = spark.createDataFrame([(i, json.dumps(r), "x", "y") for i, r in enumerate(records)], "id long, record string, formatted string, _shape string")
    formatted = format_chats(table, "id")
    assert formatted.select("layout").distinct().count() == len(LAYOUTS)
    for r in read_chats(formatted, "id").collect():
        assert [tuple(t) for t in r.turns] == turns[r.id]
        assert r.learned == "".join(text for role, text in turns[r.id] if role == "assistant")
        assert "<|" not in r.formatted.replace("<|im_start|>", "").replace("<|im_end|>", "").replace("<|break|>", "")


def test_odd_records(spark):
    rows = ['{"messages": []}', '{"messages": [null]}', '{"response": null, "prompt": 5}', '{"other": 1}', "no json", None, "", "[]", '{"messages": null}']
    table = spark.createDataFrame([(i % 8, r) for i, r in enumerate(rows)], "id int, record string")
    got = {(r.id, r.layout): r.formatted for r in format_chats(table, "id").collect()}
    assert got[0, "messages"] == "" and got[1, "messages"] == "<|im_start|>\n<|im_end|>\n"
    assert got[2, "prompt"] == "<|im_start|>user\n5<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert {key: text for key, text in got.items() if key[1] is None} == dict.fromkeys([(i, None) for i in (3, 4, 5, 6, 7, 0)])
    assert chat_digests(format_chats(table.limit(0), "id"), "id").count() == 0


def test_a_layout_can_be_declared(spark):
    own = Layout("question", "OBJECT<answer, question: OBJECT<text>>", fields=(("assistant", "answer"),))
    got = format_chats(spark.createDataFrame([(1, '{"question": {"text": "why"}, "answer": "so"}')], "id long, record string"), "id", layouts=(own,)).first()
    assert got.layout == "question" and got.mask == [(22, 2)]
