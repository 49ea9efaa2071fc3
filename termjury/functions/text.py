"""Concept text and prompt expressions, and text-handling constants.

Model replies are parsed with the same notion of white space and line breaks
as Python's ``str.strip`` and ``str.splitlines``.  Java's ``\\s`` and ``\\R``
miss some of those characters, so the classes are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: tab to carriage return,
# the four information separators, space, NEL, NBSP, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow NBSP,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the body of a Java regex character class.
WHITESPACE_CLASS_BODY = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Line boundaries of str.splitlines(): CRLF, LF, VT, FF, CR, the file, group
# and record separators, NEL, line separator and paragraph separator.
LINE_BREAK_PATTERN = r"\r\n|[\n\x0b\f\r\x1c-\x1e\x85\x{2028}\x{2029}]"


def strip_ws(col: Column) -> Column:
    """Remove white space from both ends, as ``str.strip()`` does."""
    return F.btrim(col, F.lit(WHITESPACE))


def lstrip_ws(col: Column) -> Column:
    return F.ltrim(col, F.lit(WHITESPACE))


def split_lines(col: Column) -> Column:
    """Split at every line break; unlike splitlines, a trailing break yields ''."""
    return F.split(col, LINE_BREAK_PATTERN, -1)


def concept_text(name: Column, synonyms: Column, ancestors: Column) -> Column:
    """The one line of text a model grades for a term.

    ``concept_name: "N"; concept_synonym: "Y"; concept_ancestor: "A"`` where a
    NULL name renders as "", and NULL synonyms or ancestors fall back to the
    name.  Empty strings do not fall back; nothing is escaped or trimmed.
    """
    n = F.coalesce(name, F.lit(""))
    return F.concat(
        F.lit('concept_name: "'),
        n,
        F.lit('"; concept_synonym: "'),
        F.coalesce(synonyms, n),
        F.lit('"; concept_ancestor: "'),
        F.coalesce(ancestors, n),
        F.lit('"'),
    )


def prompt(rubric: str, clinical_prompt: Column, text: Column) -> Column:
    """Rubric, clinical prompt and term text separated by blank lines.

    A NULL clinical prompt counts as empty; an empty one keeps both separators.
    """
    return F.concat(
        F.lit(rubric + "\n\n"),
        F.coalesce(clinical_prompt, F.lit("")),
        F.lit("\n\n"),
        text,
    )
