"""Cut the first Markdown table out of model replies and parse its one row.

Both steps are column expressions, so a stored table of replies can be parsed
again at any scale without calling a model.  Intermediate arrays are built in
separate projections so that Spark computes each one once per row.

Rules for the table block: split the reply at line breaks; a line belongs to
the table when, stripped of white space, it starts with ``|``.  The block is
the first such line and every directly following one, kept unstripped and
joined with LF; no such line gives ''.

Rules for the verdict, checked in this order:

* ``E1`` - the stripped block has fewer than three lines;
* the first line is the header; a later line is a separator when it is
  optional white space, ``|``, one or more of white space, ``-`` or ``|``,
  then ``|`` and optional white space; every other later line is data;
* ``E2`` - no data line; ``E3`` - more than one;
* leading and trailing pipes are removed from header and data line (white
  space is not stripped first), both are split on ``|`` and every cell is
  stripped; ``E4`` - the cell counts differ;
* each verdict field is the cell under the header of that exact name, the
  last one when a header repeats, and '' when it is absent (still a success).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.functions.text import WHITESPACE_CLASS_BODY, lstrip_ws, split_lines, strip_ws
from termjury.schema import VERDICT_FIELDS

SEPARATOR_PATTERN = (
    rf"^[{WHITESPACE_CLASS_BODY}]*\|[{WHITESPACE_CLASS_BODY}\-|]+\|[{WHITESPACE_CLASS_BODY}]*$"
)

# Human-readable text stored in `parse_error` for each error kind.
PARSE_ERROR_MESSAGES = {
    "E1": "reply table has fewer than three lines (header, separator, data)",
    "E2": "reply table has no data row",
    "E3": "reply table has more than one data row; exactly one is expected",
    "E4": "reply table header and data row have different numbers of cells",
}

_TMP = "__tj_"


def _drop_tmp(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_TMP)])


def with_table_block(df: DataFrame, reply: str, out: str = "table_text") -> DataFrame:
    """Add the first Markdown table block of column ``reply`` as ``out``.

    A NULL reply gives NULL.
    """
    lines, marks = f"{_TMP}lines", f"{_TMP}marks"
    staged = df.withColumn(lines, split_lines(F.col(reply))).withColumn(
        marks, F.transform(F.col(lines), lambda line: lstrip_ws(line).startswith("|"))
    )
    first = F.array_position(F.col(marks), True)
    start = F.greatest(first, F.lit(1))
    after = F.slice(F.col(marks), start, F.size(F.col(marks)))
    stop = F.array_position(after, False)
    length = F.when(stop == 0, F.size(after)).otherwise(stop - 1)
    block = F.when(
        first > 0, F.array_join(F.slice(F.col(lines), start, length), "\n")
    ).otherwise(F.lit(""))
    return _drop_tmp(staged.withColumn(out, F.when(F.col(reply).isNotNull(), block)))


def _cells(line: Column) -> Column:
    return F.transform(F.split(F.btrim(line, F.lit("|")), r"\|", -1), strip_ws)


def with_verdict(df: DataFrame, block: str) -> DataFrame:
    """Parse the table block in column ``block`` into verdict columns.

    Adds the four verdict fields (``''`` unless the parse succeeds),
    ``parse_ok`` and ``error_kind`` (``E1`` to ``E4``, NULL on success).
    """
    lines, count, data = f"{_TMP}plines", f"{_TMP}pcount", f"{_TMP}pdata"
    heads, cells = f"{_TMP}heads", f"{_TMP}cells"
    staged = df.withColumn(lines, split_lines(strip_ws(F.col(block))))
    staged = staged.withColumn(count, F.size(F.col(lines))).withColumn(
        data,
        F.filter(
            F.slice(F.col(lines), 2, F.greatest(F.size(F.col(lines)) - 1, F.lit(0))),
            lambda line: ~line.rlike(SEPARATOR_PATTERN),
        ),
    )
    staged = staged.withColumn(heads, _cells(F.try_element_at(F.col(lines), F.lit(1)))).withColumn(
        cells, _cells(F.try_element_at(F.col(data), F.lit(1)))
    )
    kind = (
        F.when(F.col(count) < 3, F.lit("E1"))
        .when(F.size(F.col(data)) == 0, F.lit("E2"))
        .when(F.size(F.col(data)) > 1, F.lit("E3"))
        .when(F.size(F.col(heads)) != F.size(F.col(cells)), F.lit("E4"))
    )
    staged = staged.withColumn("error_kind", F.when(F.col(block).isNotNull(), kind))
    ok = F.col(block).isNotNull() & F.col("error_kind").isNull()
    for field in VERDICT_FIELDS:
        from_end = F.array_position(F.reverse(F.col(heads)), field).cast("int")
        staged = staged.withColumn(
            field,
            F.when(ok & (from_end > 0), F.try_element_at(F.col(cells), -from_end)).otherwise(
                F.lit("")
            ),
        )
    staged = staged.withColumn("parse_ok", ok)
    return _drop_tmp(staged)
