"""Fingerprints follow edits: equal for equal texts, close for small edits, far for other texts."""

import random

from termjury.llm.editprints import edit_fingerprint, edit_likeness, fingerprint, likeness, near_copies


def prose(draw, n):
    return " ".join(draw.choice(["ba", "deki", "lo", "mura", "steviz", "ona"]) for _ in range(n))


def test_likeness_falls_with_edits():
    draw = random.Random(1)
    for size in (60, 400, 3000):
        a, b = prose(draw, size), prose(draw, size)
        edited = a[: len(a) // 2] + "x" + a[len(a) // 2 + 3 :]
        third = a[: len(a) - len(a) // 3] + b[: len(a) // 3]
        near, part, far = (likeness(fingerprint(a), fingerprint(x)) for x in (edited, third, b))
        assert near > 0.75 and 0.5 < part < 0.9 and far < 0.4
    assert fingerprint(None) == fingerprint("") and likeness(fingerprint(""), fingerprint("")) == 1
    assert likeness(fingerprint(""), fingerprint("some text")) == 0
    assert 0 <= likeness(fingerprint("a"), fingerprint("b" * 300_000)) <= 0.01


def test_near_copies(spark):
    draw = random.Random(2)
    texts = [prose(draw, 200) for _ in range(20)]
    rows = list(enumerate(texts)) + [(100 + n, t[:300] + "zz" + t[302:]) for n, t in enumerate(texts)]
    rows += [(200, texts[0]), (None, texts[1]), (300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.id, r.earlier_id) for r in near_copies(docs).collect()}
    assert len(got & {(100 + n, n) for n in range(20)}) >= 18
    assert (200, 0) in got and (301, 300) in got and all(a % 100 == b % 100 or a == 301 for a, b in got)
    assert near_copies(docs.limit(0)).count() == 0
    assert docs.select(edit_likeness(edit_fingerprint(docs.text), edit_fingerprint(docs.text)).alias("x")).where("x < 1").count() == 0
