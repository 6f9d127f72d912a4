"""Chat logs to training text.

A log is a series of events: a ``message`` opens a message, ``delta`` appends
streamed text to it, ``edit`` replaces its text, ``regenerate`` clears it for
new deltas. ``fold_events`` rebuilds the final messages from them, ``render``
writes each as a marked turn, and ``read_back`` restores roles, texts and the
loss mask from what was written.

A turn reads ``<|turn|>role<|text|>text<|end|>``. A control string is thus
``<|``, and it is escaped inside roles and texts by a backslash between its two
characters; where backslashes stand there already, by one more. Taking one away
restores any text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.texts import fields

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PIECE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
ESCAPED = re.compile(r"<\\(\\*)\|")


def fold_events(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The final messages of every conversation, one row each.

    ``events`` has the conversation, ``seq`` (order in the log), ``message``
    (which message an event is about), ``op``, ``role`` and ``text``. Work is
    spread by message, so a conversation of any length is folded by many tasks.
    Rows with equal ``seq`` go by operation, role and text. NULL roles and texts
    count as empty, NULL ``seq`` comes first, and deltas, edits or regenerations
    before a message opens make one with the role they carry. A message opened
    twice is two messages. Result: conversation, ``seq`` and ``message`` of the
    opening event, ``copy`` (1, 2, ... for repeats), ``role``, ``text``; messages
    stand in the order of ``seq, message, copy``.
    """
    key = F.col(conversation)
    events = events.select(key, "seq", "message", "op", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    order = F.array_position(F.array(*map(F.lit, ("message", "regenerate", "edit", "delta"))), F.col("op"))
    log = Window.partitionBy(conversation, "message").orderBy("seq", order, "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events
            .withColumn("copy", F.greatest(F.lit(1), F.sum((F.col("op") == "message").cast("int")).over(log)))
            .withColumn("state", F.sum((F.col("op") != "delta").cast("int")).over(log))
            .withColumn("line", F.count("*").over(log))
            .groupBy(conversation, "message", "copy", "state")
            .agg(F.min_by("role", "line").alias("role"), F.min_by("seq", "line").alias("seq"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "text"))), lambda x: x["text"]), "").alias("text"))
            .groupBy(conversation, "message", "copy")
            .agg(F.min_by("seq", "state").alias("seq"), F.min_by("role", "state").alias("role"), F.max_by("text", "state").alias("text"))
            .select(conversation, "seq", "message", "copy", "role", "text"))


def escape(column):
    """A text column with every control string made harmless."""
    return F.regexp_replace(column, r"<(\\*)\|", r"<\\$1|")


def render(messages: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Each message as a turn: ``formatted``, and the ``loss_start`` and ``loss_length`` of what is trained on.

    Positions are code points in ``formatted``; both are 0 for roles that are
    not trained on. A conversation's text is its turns in order, without
    anything between.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    learnt = F.col("role").isin(*trained)
    return messages.select(
        *(c for c in messages.columns if c not in ("role", "text", "formatted", "loss_start", "loss_length")),
        F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END)).alias("formatted"),
        F.when(learnt, F.length(role) + len(TURN) + len(TEXT)).otherwise(0).alias("loss_start"),
        F.when(learnt, F.length(text)).otherwise(0).alias("loss_length"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in PIECE.findall(formatted)]


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation with digests of what its formatted turns say.

    The turns of a conversation are read in order and never held together.
    """
    schema = T.StructType([turns.schema[conversation], *fields(DIGESTS)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows = None, None, []
        for batch in batches:
            for key, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or key != current:
                    if state:
                        rows.append((current, *_closed(state)))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learnt = unescape(text[start:start + length])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(text)
            yield _rows(rows, arrow)
            rows = []
        if state:
            yield _rows([(current, *_closed(state))], arrow)

    return (turns.repartition(conversation).sortWithinPartitions(conversation, "seq", "message", "copy")
            .select(conversation, "formatted", "loss_start", "loss_length").mapInArrow(run, schema))


def _closed(state: list) -> tuple:
    return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def format_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Format a table of finished turns (conversation, ``turn``, ``role``, ``text``); each row opens a message."""
    return render(fold_events(turns.select(conversation, F.col("turn").alias("seq"), F.col("turn").alias("message"),
                                           F.lit("message").alias("op"), "role", "text"), conversation))
