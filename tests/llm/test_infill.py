"""Fill-in-the-middle texts: exact order of blocks, and restoring them."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termjury.llm.infill import fill_in_middle, original, rearranged, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_infill(key, text):
    """The same rules on strings, without a buffer or rotations."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_equals_plain_reading_and_restores(spark):
    texts = [None, "", " ", "\n\n", "one", " two words ", "a <P> b", "<", "é ß 漢字 \t😀 end\n", "x y z"]
    rows = [(i, texts[i % len(texts)]) for i in range(120)] + [(None, "no key here"), (7, "word " * 60_000)]
    table = spark.createDataFrame(rows, "id long, text string").withColumn("output", F.lit("clash"))
    made = table.withColumn("made", fill_in_middle(F.col("text"), F.col("id")))
    made = made.withColumn("back", restored_text(F.col("made.output"), F.col("made.form"))).collect()
    assert len(made) == len(rows)
    for r in made:
        assert tuple(r.made) == plain_infill(r.id, r.text), r.id
        assert r.back == (r.text or "")
    assert {r.made.form for r in made} == {"plain", "psm", "spm"}


@given(st.text(alphabet="<>PSM é\n", max_size=30), st.integers(0, 40), st.integers(0, 40), st.sampled_from(["psm", "spm"]))
def test_any_cuts_restore(text, a, b, form):
    data = re.sub("<[PSM]>", "", text).encode()
    if re.search(rb"<[PSM]>", data):
        return
    cuts = tuple(sorted((min(a, len(data)), min(b, len(data)))))
    assert original(rearranged(data, cuts, form), form) == data
