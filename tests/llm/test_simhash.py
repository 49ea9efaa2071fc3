"""SimHash groups against a comparison of all pairs."""

import numpy as np
import xxhash

from termjury.llm.simhash import (
    bucket_keys,
    codeword_indices,
    drop_simhash_duplicates,
    fingerprint,
    fingerprint_groups,
    simhash_groups,
)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_roots(values):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_matches_plain_version():
    texts = [None, "", " \t\n", "One", "one two", "A b C\x0bd e f É", "the cat " * 500, "x" * 100_000]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_segments_one_bit_apart_share_a_codeword():
    segments = np.random.default_rng(1).integers(0, 1 << 23, 300)
    mine = codeword_indices(segments)
    for bit in range(23):
        other = codeword_indices(segments ^ (1 << bit))
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(mine, other))


def test_fingerprints_three_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    values = rng.integers(-(2**63), 2**63, 400)
    flips = np.array([np.bitwise_xor.reduce(np.int64(1) << rng.choice(64, 3, False)) for _ in values])
    keys_of = lambda v: set(bucket_keys(np.array([v]))[0].tolist())
    assert all(keys_of(a) & keys_of(a ^ f) for a, f in zip(values, flips))


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    values = set(rng.integers(-(2**63), 2**63, 60).tolist())
    for _ in range(240):  # chains and dense clusters
        a = np.int64(rng.choice(sorted(values)))
        values.add(int(a ^ np.bitwise_xor.reduce(np.int64(1) << rng.choice(64, rng.integers(1, 5), False))))
    values = sorted(values)
    expected = plain_roots(values)
    got = dict(fingerprint_groups(spark.createDataFrame([(v,) for v in values], "value long")).collect())
    assert {v: got.get(v, v) for v in values} == expected


def test_odd_rows(spark):
    long_text = "alpha beta gamma delta " * 20_000
    rows = [(3, None), (1, ""), (2, "red fox runs"), (2, "red fox runs"), (None, "red fox runs"), (5, long_text), (4, long_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as value", "2 as root", "3 as fingerprint", "4 as id")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert got == sorted([(3, 1), (1, 1), (2, 2), (2, 2), (None, 2), (5, 4), (4, 4)], key=str)
    kept = drop_simhash_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert simhash_groups(docs.limit(0)).count() == 0
    assert drop_simhash_duplicates(docs.limit(0)).count() == 0
