"""Reply parsing: worked cases, and the column form agreeing with the in-task form."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termjury.functions.markdown import with_table_block, with_verdict
from termjury.functions.verdicts import first_table_block, parse_reply

H = "| relevance_score | reasoning | commentary | looked_up_ancestor |"
S = "|---|---|---|---|"
D = "| 5 | same | N/A | 0 |"
OK = ("5", "same", "N/A", "0")
EMPTY = ("", "", "", "")
CASE1 = "\n".join([H, S, D])

CASES = [
    (CASE1, OK, None),
    ("Here is my answer:\n```\n" + CASE1 + "\n```\nHope it helps.", OK, None),
    (CASE1 + "\n\n| a | b |\n|---|---|\n| 1 | 2 |", OK, None),
    ("\r\n".join([H, S, D]), OK, None),
    ("No table here.", EMPTY, "E1"),
    ("", EMPTY, "E1"),
    ("\n".join([H, D]), EMPTY, "E1"),
    ("\n".join([H, S, "", D]), EMPTY, "E1"),
    ("\n".join([H, S, "| - | - | - | - |"]), EMPTY, "E2"),
    ("\n".join([H, S, D, D]), EMPTY, "E3"),
    ("\n".join([H, "|:--|:-:|--:|---|", D]), EMPTY, "E3"),
    ("\n".join([H, "|---|---|---|---", D]), EMPTY, "E3"),
    ("\n".join([H[:-2], S, D[:-2]]), OK, None),
    ("\n".join(["  " + H, "  " + S, "  " + D]), EMPTY, "E4"),
    ("\n".join([H + " ", S, D]), EMPTY, "E4"),
    ("\n".join([H, S, "| 5 | a \\| b | N/A | 0 |"]), EMPTY, "E4"),
    ("\n".join([H, S, "| 5 | same | N/A ||"]), EMPTY, "E4"),
    ("\n".join([H, S, "| 5 | same | | 0 |"]), ("5", "same", "", "0"), None),
    ("\n".join([H, D, S]), OK, None),
    ("| Score | Why |\n|---|---|\n| 5 | same |", EMPTY, None),
    ("\n".join([H, S, "| **9** | same | N/A | yes |"]), ("**9**", "same", "N/A", "yes"), None),
    ("| relevance_score | relevance_score |\n|---|---|\n| 1 | 2 |", ("2", "", "", ""), None),
    ("| note |\n\n" + CASE1, EMPTY, "E1"),
    ("\n".join([H, S, "|\t5\xa0| same | N/A | 0 |"]), OK, None),
]


def spark_parse(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, reply string")
    parsed = with_verdict(with_table_block(df, "reply"), "table_text")
    rows = parsed.orderBy("i").collect()
    return [
        (r.table_text, (r.relevance_score, r.reasoning, r.commentary, r.looked_up_ancestor), r.error_kind)
        for r in rows
    ]


@pytest.mark.parametrize("text,fields,kind", CASES)
def test_in_task_parser_cases(text, fields, kind):
    assert parse_reply(text) == (fields, kind)


def test_column_parser_cases(spark):
    got = spark_parse(spark, [c[0] for c in CASES])
    for (text, fields, kind), (_, got_fields, got_kind) in zip(CASES, got):
        assert (got_fields, got_kind) == (fields, kind), repr(text)


def test_long_table_block(spark):
    rows = "\n".join(f"| {i} | r | c | 0 |" for i in range(50_000))
    text = "intro\n" + "\n".join([H, S]) + "\n" + rows + "\nthe end"
    (block, fields, kind), = spark_parse(spark, [text])
    assert block == first_table_block(text)
    assert kind == "E3"


pieces = st.sampled_from(
    ["|", " | ", "-", "---", "\n", "\r\n", "\r", "\x0b", "\x1c", "\x1f", "\x85", " ", "\u2028",
     "\t", "\xa0", ":", "\\|", "relevance_score", "reasoning", "commentary", "looked_up_ancestor",
     "5", "**4**", "N/A", "text", "\u00e9", "\u3000", ""]
)
replies = st.lists(pieces, max_size=40).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(replies, min_size=1, max_size=40))
def test_column_parser_agrees_with_in_task_parser(spark, texts):
    for text, (block, fields, kind) in zip(texts, spark_parse(spark, texts)):
        assert block == first_table_block(text), repr(text)
        assert (fields, kind) == parse_reply(text), repr(text)
