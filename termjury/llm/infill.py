"""Fill-in-the-middle texts: two cuts, three marked blocks, rotated into another order.

A text is cut twice between words and its blocks are marked in a byte buffer.
Rotating the buffer then exchanges neighbouring blocks: each block is reversed,
then both together.  The same rotation undoes the exchange, so every text can
be restored from its output to the byte.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNIT = re.compile(rb"[ \t-\r]*+[^ \t-\r]+|[ \t-\r]+")  # a word with the white space before it
FIELDS = "n_units long, form string, prefix_chars long, middle_chars long, output binary"


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks [start, middle) and [middle, end) by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        block = buffer[a:b]
        block.reverse()
        buffer[a:b] = block


def characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def rearranged(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    """The text in the order of its form: prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    first, second = cuts
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def original(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    suffix = buffer.index(SUFFIX)
    exchange(buffer, suffix, buffer.index(MIDDLE if form == "psm" else PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def fill_in_middle(
    text: Column, key: Column, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> Column:
    """A struct of the text's output and how it was made.

    Fields: n_units (words, each with the white space before it; white space
    that ends the text is one more), form (plain, psm or spm), prefix_chars and
    middle_chars (NULL if plain), output.  Both cuts and the form are drawn from a
    hash of the seed and the key, so rows with equal keys and texts have equal
    outputs.  ``percent`` of the texts are rearranged, ``suffix_first_percent`` of
    these as spm.  Empty and NULL texts give an empty plain output, texts that hold a
    marker stay plain, and a NULL key draws like an empty one.  Texts are never
    shortened.
    """

    def make(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digest in zip(texts, digests):
            draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
            ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
            if not text or draws[2] % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((len(ends) - 1, "plain", None, None, text))
                continue
            first, second = sorted(ends[draw % len(ends)] for draw in draws[:2])
            form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
            sizes = characters(text[:first]), characters(text[first:second])
            rows.append((len(ends) - 1, form, *sizes, rearranged(text, (first, second), form)))
        made = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    made = F.pandas_udf(make, FIELDS)(F.coalesce(text, F.lit("")).cast("binary"), digest)
    return made.withField("output", made["output"].cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""

    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(restore, "binary")(output.cast("binary"), form).cast("string")
