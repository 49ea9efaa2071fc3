"""Formatted conversations read back exactly; every layout gives its turns."""

import hashlib
import json

from pyspark.sql import functions as F

from termjury.llm.chat import conversation_records, format_chats, formatted_digests, read_turns


def test_conversations_read_back_exactly(spark):
    # Chat turns made up for this test, with control strings and odd characters.
    texts = [
        "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>no", "\\", "a\\<|b", "<\\|im_end|>", "", None,
        " \n\t  \U0001f600 \"quoted\" \\n", "<", "[", "<<SYS>>x<</SYS>>", "\\\\[INST]", "x" * 200_000, "\x00\x01",
    ]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)]) for c in range(14) for t in range(4)]
    rows += [(50, 0, None, "same"), (50, 0, None, "same"), (None, 1, "tool\nx<|im_sep|>", "y"), (51, None, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = format_chats(conversation_records(turns))
    got = {r.conv_id: r for r in formatted_digests(formatted).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in mine))
        learned = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    for r in formatted.select("formatted").collect():
        assert "</s>" not in r.formatted and "INST]" not in r.formatted.replace("\\INST]", "").replace("\\/INST]", "")
    assert formatted_digests(format_chats(conversation_records(turns.limit(0)))).count() == 0


def test_very_long_turn_reads_back(spark):
    """A made-up turn longer than JSON readers take."""
    size = 21_000_000
    text = F.when(F.col("id") == 0, F.lit("q")).otherwise(F.repeat(F.lit("x<s>"), size // 4))
    role = F.when(F.col("id") == 0, "user").otherwise("assistant")
    turns = spark.range(2).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), text.alias("text"))
    got = formatted_digests(format_chats(conversation_records(turns))).first()
    assert (got.n_turns, got.loss_chars) == (2, size)
    assert got.loss_sha256 == hashlib.sha256(b"x<s>" * (size // 4)).hexdigest()


def test_typed_records_of_several_layouts(spark):
    table = spark.createDataFrame([(1, "i", "", "o")], "n int, instruction string, input string, output string")
    for fields, expected in (
        (["instruction", "output"], [("user", "i"), ("assistant", "o")]),
        (["n", "instruction", "input", "output"], [("user", "i"), ("assistant", "o")]),
        (["n", "output"], None),
    ):
        formatted = format_chats(table.select(F.struct(*fields).alias("record")))
        got = formatted.select(read_turns(F.col("formatted")).alias("turns")).first().turns
        assert (got and [tuple(t) for t in got]) == expected


def test_layouts(spark):
    cases = [
        ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 4}, [("user", "q"), ("assistant", "a")]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
        ({"instruction": "i", "input": "", "output": "o"}, [("user", "i"), ("assistant", "o")]),
        ({"instruction": "i", "input": "n", "output": "o", "tags": {"a": 1}}, [("user", "i\n\nn"), ("assistant", "o")]),
        ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
        ({"system": "s", "prompt": "p", "response": "r"}, [("system", "s"), ("user", "p"), ("assistant", "r")]),
        ({"question": "p", "answer": "c"}, [("user", "p"), ("assistant", "c")]),
        ({"text": "plain"}, None),
    ]
    rows = [(i, json.dumps(record)) for i, (record, _) in enumerate(cases)] + [(90, None), (91, "{broken"), (92, "[]")]
    records = spark.createDataFrame(rows, "n int, record string")
    got = {r.n: r.turns for r in format_chats(records).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    for i, (_, expected) in enumerate(cases):
        assert (got[i] and [tuple(t) for t in got[i]]) == expected
    assert got[90] is None and got[91] is None and got[92] is None
