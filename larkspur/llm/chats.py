"""Chat records of many layouts as one training format with a loss mask.

A record is a JSON object.  The names and nesting of its fields, without their types
and values, are hashed; the hash selects a declared layout, which says where the turns
stand.  Turns are then written with control strings around them.  Texts that contain
such a string are escaped, so that the format can always be read back.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role.
_BREAK = "<|break|>"
_LEARNED = "assistant"


class Layout(NamedTuple):
    """Where a record keeps its turns: in a list of objects, or in one field per role."""

    name: str
    #: Field names as nested objects and lists, in alphabetical order.
    shape: str
    #: ``(role, field)`` pairs of single fields, in the order of the turns.
    fields: tuple = ()
    #: ``(list, role, text)``: a list and the names of its objects' fields.
    each: tuple = ()
    #: Other names for the usual roles.
    roles: tuple = ()


LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", each=("messages", "role", "content")),
    Layout("speakers", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", each=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", "OBJECT<prompt, response>", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", "OBJECT<instruction, output>", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("system instruction", "OBJECT<instruction, output, system>", fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field names of a JSON record; null where it can't be parsed."""
    kinds = F.schema_of_variant(F.try_parse_json(record))
    names = F.regexp_replace(kinds, r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]+\))?(?=[,>])", "")
    return F.when(names.isNotNull(), F.xxhash64(names))


def _turns(layout: Layout, record: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a record of this layout."""
    empty = lambda text: F.coalesce(text, F.lit(""))
    if layout.fields:
        read = F.from_json(record, ", ".join(f"`{field}` string" for _, field in layout.fields))
        return F.array(*[F.struct(F.lit(role).alias("role"), empty(read[field]).alias("text")) for role, field in layout.fields])
    items, role, text = layout.each
    read = F.from_json(record, f"`{items}` array<struct<`{role}`: string, `{text}`: string>>")[items]

    def usual(name: Column) -> Column:
        found = name
        for other, known in layout.roles:
            found = F.when(name == other, known).otherwise(found)
        return empty(found)

    return F.transform(read, lambda m: F.struct(usual(m[role]).alias("role"), empty(m[text]).alias("text")))


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``: one backslash more stands before the bar wherever only backslashes do."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_chats(records: DataFrame, id_col: str, record_col: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """One row per record: its id, ``layout``, ``formatted`` and ``mask``.

    ``mask`` has a ``skip`` and a ``take`` per turn: so many characters (code points)
    that aren't learned, then so many that are, which are the assistant's texts.  A
    missing role or text counts as empty.  A record whose fields no layout declares, or
    that isn't JSON, has nulls for all three; repeated records give repeated rows.
    """
    record, shape = F.col(record_col), F.col("_shape")
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts:
        shapes = [layout.shape, *([f"OBJECT<{layout.each[0]}: ARRAY<VOID>>"] if layout.each else [])]
        fits = shape.isin([F.xxhash64(F.lit(s)) for s in shapes])
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, _turns(layout, record)).otherwise(turns)
    read = records.select(F.col(id_col), record, fingerprint(record).alias("_shape")).select(id_col, name.alias("layout"), turns.alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.regexp_replace(escaped(t["role"]), "\n", _BREAK), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == _LEARNED).alias("learned")))
    closing = lambda i: F.when(i > 0, len(END)).otherwise(0)
    mask = F.transform("parts", lambda p, i: F.struct(
        (closing(i) + F.length(p["head"]) + F.when(p["learned"], 0).otherwise(F.length(p["text"]))).alias("skip"),
        F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("take"),
    ))
    joined = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return read.withColumn("parts", parts).select(id_col, "layout", joined.alias("formatted"), mask.alias("mask"))


def _original(text: str) -> str:
    """The text that :func:`escaped` was given."""
    first, *others = text.split("<\\")
    # Only where backslashes lead to a bar was one added.
    return first + "".join(("<" if rest.lstrip("\\")[:1] == "|" else "<\\") + rest for rest in others)


def _read(batches):
    for batch in batches:
        turns, learned = [], []
        for text, mask in zip(batch["formatted"], batch["mask"], strict=True):
            if text is None:
                turns.append(None)
                learned.append(None)
                continue
            found = [part[: -len(END)].split("\n", 1) for part in text.split(START)[1:]]
            turns.append([{"role": _original(role.replace(_BREAK, "\n")), "text": _original(body)} for role, body in found])
            at, pieces = 0, []
            for run in mask:
                at += run["skip"]
                pieces.append(_original(text[at : at + run["take"]]))
                at += run["take"]
            learned.append("".join(pieces))
        yield pd.concat([batch.drop(columns="mask"), pd.DataFrame({"turns": turns, "learned": learned}, dtype=object)], axis=1)


def read_chats(formatted: DataFrame, id_col: str) -> DataFrame:
    """The output of :func:`format_chats` read back: id, ``formatted``, ``turns`` and ``learned``, the text under the mask."""
    kind = formatted.schema[id_col].dataType.simpleString()
    wanted = f"`{id_col}` {kind}, formatted string, turns array<struct<role: string, text: string>>, learned string"
    return formatted.select(id_col, "formatted", "mask").mapInPandas(_read, wanted)


def chat_digests(formatted: DataFrame, id_col: str) -> DataFrame:
    """Sizes and SHA-256 digests of what formatted chats hold, as read back from them."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(formatted, id_col).select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
