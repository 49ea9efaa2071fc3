"""Chat formatting: records of several layouts to one marked-up text.

A record is a JSON object or a struct that holds a conversation in some layout: a list of
messages, an instruction with its output, a prompt with its completion.  The
layout is recognised by a hash of the record's nested field paths, which picks
one of the mappings declared below.  Fields that no mapping uses are ignored.

The formatted text holds ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each
turn.  A backslash is put inside every control string in a role or text, and
doubled where the text has one, so a text can neither end its turn nor start
one, and reading back gives the very same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# A backslash, or the first character of <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL = r"(\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

# Lists of turns: field paths -> (list, role field, text field).
TURN_LISTS = {
    ("messages", "messages.content", "messages.role"): ("messages", "role", "content"),
    ("conversations", "conversations.from", "conversations.value"): ("conversations", "from", "value"),
}
# Single exchanges: field paths -> (role, fields joined by an empty line) per turn.
EXCHANGES = {
    ("instruction", "output"): (("user", ("instruction",)), ("assistant", ("output",))),
    ("input", "instruction", "output"): (("user", ("instruction", "input")), ("assistant", ("output",))),
    ("completion", "prompt"): (("user", ("prompt",)), ("assistant", ("completion",))),
    ("prompt", "response"): (("user", ("prompt",)), ("assistant", ("response",))),
    ("prompt", "response", "system"): (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
    ("answer", "question"): (("user", ("question",)), ("assistant", ("answer",))),
}
TURNS = "array<struct<role: string, text: string>>"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

FIELDS = sorted({p for paths in (*TURN_LISTS, *EXCHANGES) for p in paths})
RECORD_TYPE = ", ".join(
    [f"{name} array<struct<`{role}`: string, `{text}`: string>>" for name, role, text in TURN_LISTS.values()]
    + sorted({f"{field} string" for paths in EXCHANGES for field in paths})
)


def layout(record: Column) -> Column:
    """Hash of the sorted nested field paths that some mapping uses."""

    def inside(key: Column) -> Column:
        first = F.call_function("get_json_object", record, F.concat(F.lit("$['"), key, F.lit("'][0]")))
        return F.transform(
            F.coalesce(F.json_object_keys(first), F.array().cast("array<string>")),
            lambda inner: F.concat(key, F.lit("."), inner),
        )

    used = lambda path: path.isin(FIELDS)
    keys = F.filter(F.json_object_keys(record), used)
    nested = F.flatten(F.transform(keys, lambda key: F.filter(inside(key), used)))
    return layout_hash(F.array_sort(F.array_union(keys, nested)))


def layout_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def listed_turns(record: Column, name: str, role: str, text: str) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    turn = lambda t: F.struct(
        filled(F.coalesce(names[t[role]], t[role])).alias("role"), filled(t[text]).alias("text")
    )
    return F.transform(record[name], turn)


def exchanged_turns(record: Column, *exchange: tuple[str, tuple[str, ...]]) -> Column:
    joined = lambda fields: F.array_join(F.filter(F.array(*[record[f] for f in fields]), lambda x: x != ""), "\n\n")
    return F.array(*[F.struct(F.lit(role).alias("role"), joined(fields).alias("text")) for role, fields in exchange])


# Field paths -> the function that reads such records, and what to call it with.
MAPPINGS = {paths: (listed_turns, mapping) for paths, mapping in TURN_LISTS.items()} | {
    paths: (exchanged_turns, mapping) for paths, mapping in EXCHANGES.items()
}


def turns_of(record: Column) -> Column:
    """The turns of a JSON record as an array of (role, text); NULL if no mapping fits."""
    parsed, found = F.from_json(record, RECORD_TYPE, {"maxStringLen": str(2**31 - 1)}), layout(record)
    turns = F.lit(None).cast(TURNS)
    for paths, (read, mapping) in MAPPINGS.items():
        turns = F.when(found == layout_hash(F.array(*map(F.lit, paths))), read(parsed, *mapping)).otherwise(turns)
    return turns


def turns_of_struct(record: Column, kind: T.StructType) -> Column:
    """The same for a record with typed fields, whose schema has the field paths; no text is parsed."""
    paths = set(kind.names)
    for field in kind:
        inner = getattr(field.dataType, "elementType", field.dataType)
        paths |= {f"{field.name}.{name}" for name in getattr(inner, "names", ())}
    read, mapping = MAPPINGS.get(tuple(sorted(paths & set(FIELDS))), (None, ()))
    return read(record, *mapping) if read else F.lit(None).cast(TURNS)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Add ``pieces`` and ``formatted`` to every row.

    A record is a JSON text or a struct.  Texts of any length are kept whole in a
    struct; JSON readers refuse single texts above 20 million characters, and such a record
    counts as malformed.

    ``pieces`` cuts the formatted text into (text, learn); a model is trained on
    the pieces with learn true, which are the assistant's texts.  A NULL or
    malformed record and one of an unknown layout have NULL in both; a record
    with no turns has an empty text.
    """
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    record, kind = F.col(f"`{record_column}`"), records.schema[record_column].dataType
    pieces = F.flatten(
        F.transform(
            turns_of_struct(record, kind) if isinstance(kind, T.StructType) else turns_of(record),
            lambda t: F.array(
                piece(F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == "assistant"),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    return records.withColumn("pieces", pieces).withColumn(
        "formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda x: x != "")
    half = lambda turn, n: unescaped(F.split(F.substr(turn, F.lit(len(START) + 1)), r"<\|im_sep\|>")[n])
    return F.transform(turns, lambda t: F.struct(half(t, 0).alias("role"), half(t, 1).alias("text")))


def learned_text(pieces: Column) -> Column:
    """All text that a model is trained on, in order and unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learn"]), lambda p: unescaped(p["text"])), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to one record of messages per conversation.

    Turns are in order of turn, then role and text; repeated rows stay, and
    NULL roles and texts count as empty.
    """
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .select("conv_id", F.struct(F.transform("messages", lambda m: m.dropFields("turn")).alias("messages")).alias("record"))
    )


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when read back."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.select(
        "*", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("pieces")).alias("learned")
    ).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
