"""Call-log jobs against a brute-force Python reading of the same log."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termjury import jobs
from termjury.functions.verdicts import first_table_block, parse_reply
from tests.conftest import data_dir


def log_rows(folder):
    rows = pq.read_table(f"{folder}/model_replies.parquet").to_pylist()
    return list({r["reply_id"]: r for r in rows}.values())


def replay(rows):
    tasks = defaultdict(list)
    for r in rows:
        if 1 <= r["attempt"] <= 5:
            tasks[r["task_id"]].append(r)
    out = {}
    for task, attempts in tasks.items():
        fields, raw, err, kind, ok, used = ("", "", "", ""), "", "", None, False, 0
        for a in sorted(attempts, key=lambda r: (r["attempt"], r["reply_id"])):
            used += 1
            if a["call_error"] is not None:
                err = a["call_error"]
            if a["raw_llm_output"] is not None:
                raw = a["raw_llm_output"]
                got, k = parse_reply(raw)
                if k is None:
                    fields, ok = got, True
                    break
                kind = k
        first = attempts[0]
        out[task] = (task, first["concept_set_id"], first["concept_id"], first["llm_model"],
                     *fields, raw, err, kind, ok, used)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_attempt_log(spark, scale):
    folder = data_dir(scale)
    want = replay(log_rows(folder))
    got = {r.task_id: tuple(r) for r in jobs.replay_attempt_log(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_and_parse(spark, scale):
    folder = data_dir(scale)
    rows = [r for r in log_rows(folder) if r["raw_llm_output"] is not None]
    tables = {r.reply_id: r.table_text for r in jobs.extract_tables(spark, folder).collect()}
    assert tables == {r["reply_id"]: first_table_block(r["raw_llm_output"]) for r in rows}
    verdicts = {
        r.reply_id: ((r.relevance_score, r.reasoning, r.commentary, r.looked_up_ancestor), r.error_kind, r.parse_ok)
        for r in jobs.parse_verdicts(spark, folder).collect()
    }
    expected = {}
    for r in rows:
        fields, kind = parse_reply(r["raw_llm_output"])
        expected[r["reply_id"]] = (fields, kind, kind is None)
    assert verdicts == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_parse_summary_and_attempts(spark, scale):
    folder = data_dir(scale)
    rows = log_rows(folder)
    want = defaultdict(Counter)
    for r in rows:
        c = want[(r["llm_model"], r["attempt"])]
        c["attempts"] += 1
        if r["call_error"] is not None:
            c["failed_calls"] += 1
        if r["raw_llm_output"] is not None:
            c["replies"] += 1
            kind = parse_reply(r["raw_llm_output"])[1]
            c["parsed" if kind is None else kind.lower()] += 1
    got = jobs.reply_parse_summary(spark, folder).collect()
    assert len(got) == len(want)
    for g in got:
        c = want[(g.llm_model, g.attempt)]
        assert (g.attempts, g.failed_calls, g.replies, g.parsed, g.e1, g.e2, g.e3, g.e4) == tuple(
            c[k] for k in ("attempts", "failed_calls", "replies", "parsed", "e1", "e2", "e3", "e4")
        )
    per = Counter((t[3], t[-1], t[-2]) for t in replay(rows).values())
    totals = Counter()
    for (model, _, _), n in per.items():
        totals[model] += n
    got = {(r.llm_model, r.attempts_used, r.parse_success): (r.tasks, r.share)
           for r in jobs.attempts_per_task(spark, folder).collect()}
    assert got.keys() == per.keys()
    for k, n in per.items():
        assert got[k][0] == n and abs(got[k][1] - n / totals[k[0]]) < 1e-12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reparse_stored_results(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/review_results.parquet").to_pylist()
    want = defaultdict(Counter)
    for r in rows:
        fields, kind = parse_reply(r["raw_llm_output"])
        ok = kind is None
        stored = (r["relevance_score"], r["reasoning"], r["commentary"], r["looked_up_ancestor"])
        c = want[(r["concept_set_id"], r["llm_model"])]
        c["rows"] += 1
        c["stored"] += bool(r["parse_success"])
        c["reparsed"] += ok
        c["mismatched"] += (r["parse_success"] and (not ok or fields != stored)) or (not r["parse_success"] and ok)
    got = {(g.concept_set_id, g.llm_model): (g.stored_rows, g.stored_success, g.reparsed_success, g.mismatched)
           for g in jobs.reparse_stored_results(spark, folder).collect()}
    assert got == {k: (c["rows"], c["stored"], c["reparsed"], c["mismatched"]) for k, c in want.items()}
