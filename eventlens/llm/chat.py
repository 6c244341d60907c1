"""Conversations in many JSON layouts, turned into one marked-up training text.

A record's layout is recognised by its schema fingerprint: a hash of its
nested field paths, without values and types. Each known fingerprint
selects a declarative mapping that lists the record's turns. All work is
done by Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields that any mapping reads.
RECORD = ("system string, messages array<struct<role string, content string>>, "
          "conversations array<struct<from string, value string>>, "
          "prompt string, response string, instruction string, input string, output string")

TURN_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
# Start of a string that a template or tokenizer may take for a control mark: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL_START = r"<(?=\||/?s>)|\[(?=/?INST\])"

# Type of a field or list item that holds no further fields.
VALUE_TYPE = r"(: |(?<=ARRAY<))(STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\([0-9,]*\))(?=[,>])"

# Role names of the conversations layouts. Messages name their roles as they are meant.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Field paths of a record, as an outline, and the SQL expression of its turns."""

    name: str
    outline: str
    turns: str


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


_SYSTEM = "array(named_struct('role', 'system', 'text', record.system))"
_MESSAGES = "transform(record.messages, t -> named_struct('role', t.role, 'text', t.content))"
_ROLE = f"coalesce(element_at(map({', '.join(f"'{name}', '{role}'" for name, role in ROLES.items())}), lower(t.from)), t.from)"
_SHARED = f"transform(record.conversations, t -> named_struct('role', {_ROLE}, 'text', t.value))"
_TASK = _pair("if(record.input = '', record.instruction, concat_ws('\\n\\n', record.instruction, record.input))",
              "record.output")

LAYOUTS = [
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", _MESSAGES),
    Layout("messages", "OBJECT<messages: ARRAY<>>", _MESSAGES),
    Layout("messages with system", "OBJECT<messages: ARRAY<OBJECT<content, role>>, system>",
           f"concat({_SYSTEM}, {_MESSAGES})"),
    Layout("conversations", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", _SHARED),
    Layout("conversations with system", "OBJECT<conversations: ARRAY<OBJECT<from, value>>, system>",
           f"concat({_SYSTEM}, {_SHARED})"),
    Layout("prompt", "OBJECT<prompt, response>", _pair("record.prompt", "record.response")),
    Layout("prompt with system", "OBJECT<prompt, response, system>",
           f"concat({_SYSTEM}, {_pair('record.prompt', 'record.response')})"),
    Layout("instruction", "OBJECT<instruction, output>", _pair("record.instruction", "record.output")),
    Layout("instruction with input", "OBJECT<input, instruction, output>", _TASK),
]


def outline(record: Column) -> Column:
    """Nested field paths of a JSON text, sorted, such as ``OBJECT<prompt, response>``; null if it isn't JSON."""
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), VALUE_TYPE, "")


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and behind the first character of a control string.

    No control string is left, and ``unescape`` gives back the text: it drops
    one backslash behind each of the marked characters, reading from the left.
    """
    return F.regexp_replace(text, r"\\|" + CONTROL_START, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``schema_fingerprint, layout, segments, formatted`` to every row of ``records``.

    ``segments`` are the pieces of the formatted text in order, each with a
    flag ``loss`` that is true for assistant texts only; joined they are
    ``formatted``. Null roles and texts count as empty. A record that isn't
    JSON or has an unknown layout keeps its row, with null in ``layout``,
    ``segments`` and ``formatted``; a record without turns has an empty text.
    A conversation is one row, so it must fit into a task's memory.
    """
    mark = F.xxhash64(outline(F.col(record)))
    parsed = F.from_json(F.col(record), RECORD)
    chosen, name = None, None
    for layout in LAYOUTS:
        is_it = F.col("schema_fingerprint") == F.xxhash64(F.lit(layout.outline))
        turns = F.expr(layout.turns.replace("record.", "_record."))
        chosen = F.when(is_it, turns) if chosen is None else chosen.when(is_it, turns)
        name = F.when(is_it, layout.name) if name is None else name.when(is_it, layout.name)

    def pieces(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))

        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(piece(F.concat(F.lit(TURN_MARK), escape(role), F.lit(TEXT_MARK)), F.lit(False)),
                       piece(escape(F.coalesce(turn["text"], F.lit(""))), role == "assistant"),
                       piece(F.lit(END_MARK), F.lit(False)))

    return (records.withColumn("schema_fingerprint", mark).withColumn("layout", name).withColumn("_record", parsed)
            .withColumn("segments", F.flatten(F.transform(chosen, pieces))).drop("_record")
            .withColumn("formatted", F.array_join(F.col("segments")["text"], "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    return F.transform(F.filter(F.split(formatted, rf"\Q{TURN_MARK}\E"), lambda x: x != ""), lambda x: F.struct(
        unescape(F.substring_index(x, TEXT_MARK, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, TEXT_MARK, -1), END_MARK, 1)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that the loss covers, as it was before escaping, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
