"""Chat examples: exact round trips of made-up conversations with the template's own marks."""

from __future__ import annotations

import hashlib

from adcredit.llm.chat import format_chats, read_back

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up chat turns.
ROWS = [
    (1, 0, "user", "a <b> &amp; &lt;", "x"), (1, 1, "assistant", "yes </turn>\n<turn user>no", "x"),
    (1, 2, "user", "", "x"), (1, 3, "assistant", "é😀 & \\", "x"), (1, 4, "user", "bye", "x"),
    (2, 1, "assistant", None, None), (2, 0, None, "who?", None),
    (3, 0, "user", "unanswered", None),
    (4, 0, "assistant", "twice", None), (4, 0, "assistant", "twice", None),
    (5, None, "as>sistant", "odd role", None),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_is_one_example_with_its_context(spark):
    rows = format_chats(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in rows] == [2, 4, 5]
    assert rows[0].formatted.startswith("<turn user>a &lt;b&gt;") and rows[1].formatted.startswith(rows[0].formatted)
    assert [r.formatted[r.loss_start:r.loss_start + r.loss_chars] for r in rows] == ["yes &lt;/turn&gt;\n&lt;turn user&gt;no", "é😀 &amp; \\", ""]


def test_round_trip(spark):
    got = {r.conv_id: r for r in read_back(format_chats(spark.createDataFrame(ROWS, SCHEMA).repartition(3))).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, row in got.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in ROWS if c == conv))
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} " * 50, None) for i in range(300)]
    row = read_back(format_chats(spark.createDataFrame(rows, SCHEMA))).first()
    assert row.n_turns == 300 and row.loss_chars == sum(len(r[3]) for r in rows[1::2])
    assert read_back(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0


def test_no_python_in_the_plan(spark):
    plan = read_back(format_chats(spark.createDataFrame(ROWS, SCHEMA)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
