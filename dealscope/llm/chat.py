r"""Writes conversations as training text, with a mask of the characters to learn from.

A conversation becomes ``### role: text</turn>`` per speaker, one line each. Adjacent turns of the same
role are merged under one heading, with ``</part>`` between them, so the single turns can be told apart
again. Inside texts and roles the control strings are escaped with a backslash, and backslashes are
doubled; ``read_back`` undoes both. The loss mask covers the assistant's texts and nothing else.

Formatting uses Spark expressions only. A conversation's turns are collected into one row, as the result
is one text; nothing is collected across conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD = "###"
TURN_END = "</turn>"
PART_END = "</part>"
LEARNED_ROLE = "assistant"
#: Letter after the backslash, and what the pair stands for.
ESCAPES = {"\\": "\\", "h": HEAD, "t": TURN_END, "p": PART_END, "c": ":"}


def _escaped(text: Column, controls: str) -> Column:
    for letter in controls:
        text = F.replace(text, F.lit(ESCAPES[letter]), F.lit("\\" + letter))
    return text


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, n_turns, n_blocks (turns after merging), text and runs.

    Turns are sorted by turn, then role and text. ``runs`` has the lengths, in characters, of stretches
    that are by turns outside and inside the loss mask, starting outside. Null roles and texts are
    empty. Rows without a conv_id form one conversation. Repeated rows are turns of their own.
    """
    turn = F.struct(
        "turn",
        _escaped(F.coalesce("role", F.lit("")), "\\htpc").alias("role"),
        _escaped(F.coalesce("text", F.lit("")), "\\htp").alias("text"),
    )
    collected = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def lead(turn: Column, at: Column) -> Column:
        """What stands between the previous turn's text and this one's."""
        heading = F.concat(F.lit(f"{HEAD} "), turn["role"], F.lit(": "))
        before = F.get("turns", at - 1)["role"]
        return (
            F.when(at == 0, heading)
            .when(before == turn["role"], F.lit(PART_END))
            .otherwise(F.concat(F.lit(f"{TURN_END}\n"), heading))
        )

    parts = F.transform("turns", lambda t, i: F.struct(lead(t, i).alias("lead"), t["text"].alias("text"), t["role"].alias("role")))

    def run(part: Column) -> Column:
        before, own = F.length(part["lead"]), F.length(part["text"])
        learned = part["role"] == LEARNED_ROLE
        return F.when(learned, F.array(before, own)).otherwise(F.array(before + own, F.lit(0)))

    blocks = F.aggregate("parts", F.lit(0), lambda n, p: n + F.when(p["lead"] == PART_END, 0).otherwise(1))
    pieces = F.transform("parts", lambda p: F.concat(p["lead"], p["text"]))
    return collected.withColumn("parts", parts).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        blocks.cast("long").alias("n_blocks"),
        F.concat(F.array_join(pieces, ""), F.lit(TURN_END)).alias("text"),
        F.flatten(F.transform("parts", run)).alias("runs"),
    )


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: ESCAPES[m[1]], text, flags=re.S)


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    turns = []
    for block in text.removesuffix(TURN_END).split(f"{TURN_END}\n"):
        role, _, said = block.removeprefix(f"{HEAD} ").partition(": ")
        turns += [(_plain(role), _plain(part)) for part in said.split(PART_END)]
    return turns


def learned_text(text: str, runs: list[int]) -> str:
    """All text under the loss mask, as it was said."""
    found, at = [], 0
    for outside, inside in zip(runs[::2], runs[1::2]):
        found.append(_plain(text[at + outside : at + outside + inside]))
        at += outside + inside
    return "".join(found)


def chat_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of its turns and its learned text, read back from the formatted text."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                turns, learned = read_back(text), learned_text(text, runs)
                said = sha256("".join(f"{role}\n{words}\n" for role, words in turns))
                rows.append((len(turns), said, len(learned), sha256(learned), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    return formatted_conversations(conversations).select("conv_id", "text", "runs").mapInArrow(
        report,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
