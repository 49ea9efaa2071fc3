"""Source mixes against a plain calculation of the targets."""

import re

from termjury.llm.mixing import mix, mixed_documents


def plain_targets(sizes, weights, total, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, total * sum(sizes.values())
    while weight:
        share = {s: left * w / sum(weight.values()) for s, w in weight.items()}
        full = [s for s in share if share[s] >= most * sizes[s]]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del weight[s]
    return target


def test_mix_reaches_targets(spark):
    rows = []
    for i in range(1500):
        source = None if i % 10 == 0 else "b" if i % 3 else f"s{i % 7}"
        rows.append((i, "word " * (1 + i * 37 % 90), source, i))
    rows += [(2000, None, "empty", 0), (2001, " \t", "empty", 0), (None, "a b", "b", 0), (5, "word x", "b", 5), (5, "word x", "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mix(docs).selectExpr("doc.doc_id", "doc.text", "doc.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        assert r.size == len(re.findall(r"[^ \t-\r]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert all(abs(r.target - targets[source]) < 1e-6 * (1 + size) for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - targets[source]) <= 5
        assert all(0 <= r.copies <= 2 for r in mine)
    again = mix(docs.repartition(5)).selectExpr("doc.doc_id", "doc.text", "doc.source", "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, "c", "y", 2)], "doc_id long, text string, source string, copies int")
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.limit(0)).count() == 0
