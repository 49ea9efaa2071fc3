"""Licence notices against a search of every text for every shingle."""

import random

from termjury.llm.licences import NOTICES, WORDS, Notices, licences


def plain_licences(text):
    pieces = lambda t: {tuple(w[n : n + 5]) for w in [WORDS.findall((t or "").lower())] for n in range(len(w) - 4)}
    inside = pieces(text)
    return {name for name, notice in NOTICES if len(pieces(notice) & inside) >= 0.999 * len(pieces(notice))}


def test_notices_are_found_anywhere():
    draw = random.Random(1)
    texts = [None, "", "MIT", "one two three four five"]
    for n in range(600):
        words = [draw.choice(["the", "license", "under", "of", "software", "a", "version"]) for _ in range(draw.randint(0, 300))]
        if n % 3:
            at = draw.randint(0, len(words))
            words[at:at] = draw.choice(NOTICES)[1].split()
        texts.append(" ".join(words))
    texts.append("filler " * 100_000 + NOTICES[4][1].upper())
    found = Notices(NOTICES).found_in(texts)
    expected = [plain_licences(t) for t in texts]
    missed = sum(len(e - set(f)) for e, f in zip(expected, found))
    assert missed <= 0.005 * sum(map(len, expected))
    assert all(share >= 0.8 for f in found for share in f.values())
    assert set(found[-1]) == {"MIT"}


def test_column(spark):
    docs = spark.createDataFrame([(1, "x\nReleased under the MIT License."), (2, None), (2, None)], "doc_id long, text string")
    got = docs.select(licences(docs.text).alias("l")).collect()
    assert [[x.licence for x in r.l] for r in got] == [["MIT"], [], []]
    assert docs.limit(0).select(licences(docs.text)).count() == 0
