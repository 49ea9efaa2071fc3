"""Benchmark texts planted in documents are found, whole or with words left out; others are not."""

import random

from pyspark.sql import functions as F

from termjury.llm.contamination import Item, leaked_items
from termjury.llm.wordhashes import PUNCTUATION, Words

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ra", "ste", "vi", "zo", "na", "pel", "tor"]


def prose(draw, n):
    return " ".join("".join(draw.choice(SYLLABLES) for _ in range(draw.choice([1, 1, 2, 2, 3]))) for _ in range(n))


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        previous = 0
        for j, y in enumerate(b):
            previous, row[j + 1] = row[j + 1], previous + 1 if x == y else max(row[j], row[j + 1])
    return row[-1]


def test_share_is_the_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(200):
        a, b = (prose(draw, draw.randint(1, 90)).split() for _ in range(2))
        assert abs(Item(1, a, []).share_in(b) - longest_common(a, b) / len(a)) < 1e-12


def test_planted_items_are_found(spark):
    draw = random.Random(2)
    items = [(i, prose(draw, draw.randint(16, 60))) for i in range(30)]
    rows, planted = [(-1, None), (-2, ""), (-3, prose(draw, 60_000)), (-4, "one"), (-4, "one")], {}
    for i in range(400):
        words = prose(draw, draw.randint(20, 400)).split()
        if i % 4 < 2:
            item, text = draw.choice(items)
            copy = text.upper().split() if i % 4 else [w for w in text.split() if draw.random() > (0.25 if i % 8 else 0.1)]
            at = draw.randint(0, len(words))
            words[at:at] = [w + "," if draw.random() < 0.2 else w for w in copy]
            planted[i] = item
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(1))
    benchmark = spark.createDataFrame([*items, (99, None), (98, ""), (None, "x y"), items[0]], "item_id long, text string")
    got = [(r.doc_id, {x.item_id for x in r.leaks}) for r in docs.select("doc_id", leaked_items(docs, benchmark).alias("leaks")).collect()]
    assert len(got) == len(rows)
    found = sum(planted.get(i) in leaks for i, leaks in got)
    assert found >= 0.9 * len(planted)
    assert not [i for i, leaks in got if leaks - {planted.get(i)}]
    assert docs.limit(0).select(leaked_items(docs.limit(0), benchmark)).count() == 0
    assert docs.select(leaked_items(docs, benchmark.limit(0)).alias("x")).where("size(x) > 0").count() == 0


def test_shares_of_many_passages_agree_with_single_ones():
    import numpy as np

    from termjury.llm.contamination import DIRECTIONS, FEATURES, Index

    draw = random.Random(4)
    items = [Item(n, prose(draw, size).split(), []) for n, size in enumerate([1, 5, 30, 63, 64, 65, 200] * 12)]
    index = Index(items, np.ones((FEATURES, DIRECTIONS), np.float32))
    words = prose(draw, 3000).split()
    spans = sorted((draw.randint(0, 2900), draw.randint(0, 99), draw.randrange(len(items))) for _ in range(400))
    start, size, item = np.array(spans).T
    found = index.shares(index.numbers.of(Words([" ".join(words)]).hashes), start, start + size, item)
    for begin, length, i, share in zip(start, size, item, found):
        assert share == 1 if len(items[i].words) > 64 else abs(share - items[i].share_in(words[begin : begin + length])) < 1e-12


def test_word_hashes_tell_words_apart():
    draw = random.Random(5)
    pick = "aAéßİΣ.,«—-' \t\n\x1c\u3000\u2009\U0001f600\ud800\0"
    texts = [None, "", "...", " a", "x" * 300_000, "b " * 200_000, *("".join(draw.choices(pick, k=draw.randint(0, 60))) for _ in range(3000))]
    words = Words(texts)
    plain = [[w.strip(PUNCTUATION) for w in (t or "").lower().split()] for t in texts]
    assert [len(p) for p in plain] == [b - a for a, b in zip(words.bounds, words.bounds[1:])]
    assert all(words.between(a, b) == p for p, a, b in zip(plain, words.bounds, words.bounds[1:]))
    pairs = set(zip((w for p in plain for w in p), words.hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_directions_come_from_all_texts(spark):
    import numpy as np

    from termjury.llm import contamination as c

    draw = random.Random(4)
    texts = [None, "", *(prose(draw, draw.randint(1, 70)) for _ in range(2500))]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rng = np.random.default_rng(3)
    weights, column, sign = rng.random(c.FEATURES), rng.integers(0, c.SKETCH_COLUMNS, c.FEATURES), rng.choice([-1.0, 1.0], c.FEATURES)
    expected = np.zeros((c.FEATURES, c.SKETCH_COLUMNS))
    for text in texts:
        found = c.features(Words([text]).hashes)
        for at in range(0, len(found), c.FIT_PASSAGE_WORDS):
            passage = found[at : at + c.FIT_PASSAGE_WORDS]
            vector = weights[passage] / np.linalg.norm(weights[passage])
            np.add.at(expected, passage, vector[:, None] * np.bincount(column[passage], vector * sign[passage], c.SKETCH_COLUMNS))
    assert np.abs(c.summed(frame, weights, column, sign) - expected).max() < 1e-3 * np.abs(expected).max()
    summed, read = c.summed, []
    try:
        c.summed = lambda rows, *rest: read.append(rows.count()) or summed(rows, *rest)
        c.word_vectors(frame)
    finally:
        c.summed = summed
    assert read and min(read) == len(texts)
