r"""Bringing conversations of many layouts into one chat format.

The nested field paths of a JSON record, hashed, form its fingerprint. The fingerprint picks
a declared mapping that turns the record into canonical turns of role and text. The turns
are then written with one template, together with the ranges a model should learn from.

A template mark or another model's control string inside a text is broken up by a backslash
after its first character (one more if some are there already), so it never acts as a mark
and ``unescape`` restores the text exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
CONTROL_STRINGS = [TURN, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>",
                   "[INST]", "[/INST]"]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)


LONGEST_STRING = 20_000_000  # characters of one string that Spark's JSON parser reads


class Mapping(NamedTuple):
    """A record layout and the SQL that reads its turns from the variant ``record``.

    ``layout`` lists the fields as Spark writes a variant's schema, without scalar types.
    """

    name: str
    layout: str
    turns: str


def _text(field: str) -> str:
    return f"variant_get(record, '$.{field}', 'string')"


def _turn(role: str, field: str) -> str:
    return f"struct('{role}' AS role, {_text(field)} AS text)"


def _listed(field: str, role: str, text: str) -> str:
    kind = f"array<struct<{role}:string,{text}:string>>"
    return (f"transform(variant_get(record, '$.{field}', '{kind}'), "
            f"t -> struct(t.`{role}` AS role, t.`{text}` AS text))")


MAPPINGS = [
    Mapping("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
            _listed("messages", "role", "content")),
    Mapping("conversations", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
            _listed("conversations", "from", "value")),
    Mapping("prompt", "OBJECT<prompt, response>",
            f"array({_turn('user', 'prompt')}, {_turn('assistant', 'response')})"),
    Mapping("instruction", "OBJECT<instruction, output>",
            f"array({_turn('user', 'instruction')}, {_turn('assistant', 'output')})"),
    Mapping("instruction with system", "OBJECT<instruction, output, system>",
            f"array({_turn('system', 'system')}, {_turn('user', 'instruction')}, "
            f"{_turn('assistant', 'output')})"),
]


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types of its values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z_]+(\([0-9,]+\))?", "")
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, json: str = "json",
                    mappings: list[Mapping] | None = None) -> DataFrame:
    """``records`` with ``layout`` (the mapping's name) and ``turns`` (role, text) in place
    of the column ``json``. Text that is no JSON and layouts without a mapping get null in
    both. Null roles and texts become empty. A record that may hold a string too long for Spark's
    JSON parser and was not read raises an error instead of being lost; give such conversations to
    ``format_chats`` as turns. A column of ``records`` named layout or turns is replaced."""
    mappings = MAPPINGS if mappings is None else mappings
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    mark, layout, turns = F.col("_mark"), F.lit(None).cast("string"), F.lit(None)
    for m in mappings:
        known = mark == F.xxhash64(F.lit(m.layout))
        layout = F.when(known, m.name).otherwise(layout)
        turns = F.when(known, F.expr(m.turns.replace("record", "_record"))).otherwise(turns)
    clean = F.transform(turns, lambda t: F.struct(
        F.coalesce(F.try_element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    parsed = F.try_parse_json(F.col(json))
    too_long = parsed.isNull() & (F.char_length(json) > LONGEST_STRING)
    record = F.when(too_long, F.raise_error(F.lit("a string of this record is too long for the JSON parser"))
                    .cast("variant")).otherwise(parsed)
    return (records.withColumn("_record", record).drop(json)
            .withColumn("_mark", fingerprint(F.col("_record")))
            .withColumn("layout", layout).withColumn("turns", clean).drop("_record", "_mark"))


def escape(text: Column) -> Column:
    """Break up control strings inside a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_TAILS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_TAILS}))", r"$1$2")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``turns`` with ``formatted`` and ``loss`` in place of the column ``turns``.

    ``loss`` lists the start (from 0) and length, in characters of ``formatted``, of every
    text of role ``learn_from``. No turns give an empty text; null turns give null.
    """
    head = lambda t: F.concat(F.lit(TURN), F.url_encode(t["role"]), F.lit("\n"))
    written = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == learn_from).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))

    def step(state: Column, t: Column) -> Column:
        begin, length = state["at"] + F.char_length(t["head"]), F.char_length(t["body"])
        found = F.when(t["learn"], F.array_append(state["found"], F.struct(
            begin.alias("start"), length.alias("length")))).otherwise(state["found"])
        return F.struct((begin + length + len(END) + 1).alias("at"), found.alias("found"))

    return (turns.withColumn("_written", written)
            .withColumn("formatted", F.array_join(F.transform("_written", lambda t: F.concat(
                t["head"], t["body"], F.lit(END + "\n"))), ""))
            .withColumn("loss", F.aggregate("_written", start, step, lambda s: s["found"]))
            .drop("_written", "turns"))


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` and ``learned`` (all text under the loss ranges) as read from
    ``formatted`` and ``loss`` alone."""
    pieces = F.split("formatted", re.escape(END + "\n"))
    turn = lambda p: F.struct(
        F.url_decode(F.substr(F.substring_index(p, "\n", 1), F.lit(len(TURN) + 1))).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (chats.withColumn("turns", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn))
            .withColumn("learned", learned))
