"""Conversations put back in order: faulty turns found, and repaired by the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.turn_search import DELETE, INSERT, NEXT, REROLE, START, SYSTEM, cheapest_edits
from flowlens.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """(role, text) of the turns after edits; given and inserted roles follow from the place in the conversation."""
    rest, state, out = iter(turns), START, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if state == START and role[:1] == "s" and edit not in (INSERT, REROLE):
            state = SYSTEM
        else:
            initial, state = NEXT[state]
            role = ROLES[initial] if edit in (INSERT, REROLE) else role
        out.append((role, text))
    return out


def examine(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation, its turns given in order with their numbers."""
    seen, kinds, counts = set(), [], dict.fromkeys(COUNTS, 0)
    for role, text in turns:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        kinds.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    counts["illegal"] = sum(a + b not in LEGAL_NEIGHBOURS for (a, _, _), (b, _, _) in zip(kinds, kinds[1:]))
    if known := {n for n in numbers if n is not None}:
        counts["gaps"] = max(known) - min(known) + 1 - len(known)
    counts["cost"], audit = cheapest_edits(kinds)
    return counts | {"audit": audit, "turns": [{"role": r, "text": t} for r, t in repaired(turns, audit)]}


RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            turns = [(t["role"], t["text"]) for t in row["rows"]]
            found.append({"conv_id": row["conv_id"]} | examine([t["turn"] for t in row["rows"]], turns))
        yield pa.RecordBatch.from_pylist(found, RESULT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of (conv_id, turn, role, text), with its faults and its repaired turns.

    Turns are taken by number, nulls first, equal numbers by role and text. The first
    fault of each counts: blank (white space only), duplicate (role and text stood
    earlier) or truncated (doesn't end a sentence). gaps counts missing numbers, illegal
    the neighbours whose roles don't follow each other. cost and audit tell the cheapest
    edits (D, I, K and R for delete, insert, keep and give another role), and ``turns``
    holds what they make of the conversation.

    A null role or text counts as one space, rows with a null conv_id form one
    conversation, and an empty table gives no rows. A conversation is one training
    example and passes through one task whole.
    """
    ship_package(turns.sparkSession)
    of_text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").cast("long").alias("turn"), of_text("role"), of_text("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return grouped.mapInArrow(_examined, f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, turns array<struct<role: string, text: string>>")
