"""The reply-parsing rules for a single string, used inside model-call tasks.

The retry loop must know whether a reply parses before it decides to call
again, so each task parses its replies in Python.  These functions follow the
same rules as the column expressions in :mod:`termjury.functions.markdown`
(``str.strip`` and ``str.splitlines`` define white space and line breaks
there too); tests hold the two equal on arbitrary text.
"""

from __future__ import annotations

import itertools
import re

from termjury.functions.markdown import PARSE_ERROR_MESSAGES
from termjury.schema import VERDICT_FIELDS

_SEPARATOR = re.compile(r"\s*\|[\s\-|]+\|\s*")
_EMPTY = ("",) * len(VERDICT_FIELDS)


def _in_table(line: str) -> bool:
    return line.strip().startswith("|")


def first_table_block(text: str) -> str:
    """The first run of table lines of ``text``, joined with LF; '' if none."""
    after_prose = itertools.dropwhile(lambda line: not _in_table(line), text.splitlines())
    return "\n".join(itertools.takewhile(_in_table, after_prose))


def _cells(line: str) -> list[str]:
    return [cell.strip() for cell in line.strip("|").split("|")]


def parse_table_block(block: str) -> tuple[tuple[str, ...], str | None]:
    """Verdict fields and error kind of a table block.

    Returns ``(fields, None)`` on success and ``(('', '', '', ''), kind)``
    with kind ``E1`` to ``E4`` on failure.
    """
    header, *rest = block.strip().splitlines() or [""]
    if len(rest) < 2:
        return _EMPTY, "E1"
    data = [line for line in rest if _SEPARATOR.fullmatch(line) is None]
    if len(data) != 1:
        return _EMPTY, "E2" if not data else "E3"
    heads, cells = _cells(header), _cells(data[0])
    if len(heads) != len(cells):
        return _EMPTY, "E4"
    by_head = {h: c for h, c in zip(heads, cells)}
    return tuple(by_head.get(f, "") for f in VERDICT_FIELDS), None


def parse_reply(text: str) -> tuple[tuple[str, ...], str | None]:
    """Extract the first table of a reply and parse it."""
    return parse_table_block(first_table_block(text))


def error_message(kind: str) -> str:
    return PARSE_ERROR_MESSAGES[kind]
