"""Rendering conversations as chat text, after repairing their roles at the least cost.

A legal conversation is an optional system message, then user and assistant messages in turn, beginning
with the user. An automaton has a state for the message that is open: none, system, user or assistant.
A turn can join the open message, open the next one, take another role first, or have an empty message
put in before it; each departure has a price, and dynamic programming finds the cheapest way.

Costs of taking a run of turns from one state to another combine by adding and taking the least, in any
grouping. So a long conversation is cut into segments that many tasks handle: first each segment's
costs, then the states between segments, and then the repair within each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import table

ROLES = ("system", "user", "assistant")
OTHER_NAMES = {"human": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NONE, SYSTEM), (NONE, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 2.5, 0.5
SEGMENT_TURNS = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """Cost of each role (unknown first), from state to state; and the role of the empty message where one goes in between."""
    costs, between = np.full((4, 4, 4), np.inf), {}
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            if before == after:
                cost = MERGE
            elif (before, after) in NEXT:
                cost = 0.0
            else:
                via = [role for role in (USER, ASSISTANT) if (before, role) in NEXT and (role, after) in NEXT]
                if not via:
                    continue
                cost, between[before, after] = INSERT, via[0]
            for role in range(4):
                costs[role, before, after] = cost + (0 if role == after else NAME_UNKNOWN if role == NONE else RELABEL)
    return costs, between


COSTS, BETWEEN = _steps()


def role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = OTHER_NAMES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else NONE


def segment_costs(roles: list[int]) -> np.ndarray:
    """Least cost of taking these turns from each state to each other."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(axis=1)
    return total


def cheapest_path(costs: list[np.ndarray], enter: int, leave: int | None = None) -> list[int]:
    """The states after each step, for steps with these costs; ties go to the state that comes first."""
    reached, came = np.where(np.arange(4) == enter, 0.0, np.inf), []
    for step in costs:
        ways = reached[:, None] + step
        came.append(ways.argmin(axis=0))
        reached = ways.min(axis=0)
    path = [int(reached.argmin()) if leave is None else leave]
    for origin in reversed(came[1:]):
        path.append(int(origin[path[-1]]))
    return path[::-1] if costs else []


def render(roles: list[int], texts: list[str], enter: int, leave: int | None, last: bool) -> dict:
    """The text of a segment whose turns begin in state ``enter``, and what the repair did."""
    state, out = enter, []
    done = {"merged": 0, "relabelled": 0, "inserted": 0}
    for role, text, after in zip(roles, texts, cheapest_path([COSTS[role] for role in roles], enter, leave)):
        text = text.replace("<|im_", "< |im_")
        done["relabelled"] += role != after
        if after == state:
            done["merged"] += 1
            out.append(f"\n{text}")
        else:
            out.append(f"{CLOSE}\n" if state else "")
            if (state, after) in BETWEEN:
                done["inserted"] += 1
                out.append(f"{OPEN}{ROLES[BETWEEN[state, after] - 1]}\n{CLOSE}\n")
            out.append(f"{OPEN}{ROLES[after - 1]}\n{text}")
        state = after
    return {"text": "".join(out) + (f"{CLOSE}\n" if last else ""), **done}


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [segment_costs([role_number(turn["role"]) for turn in turns]).ravel() for turns in batch.column("turns").to_pylist()]
        yield pa.record_batch([batch.column("conv_id"), batch.column("segment"), pa.array(made, pa.list_(pa.float64()))], ["conv_id", "segment", "costs"])


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, segments in zip(batch.column("conv_id").to_pylist(), batch.column("segments")):
            numbers = segments.values.field("segment")
            costs = segments.values.field("costs").flatten().to_numpy().reshape(-1, 4, 4)
            leave = cheapest_path(list(costs), NONE)
            n = len(leave)
            yield pa.record_batch([pa.array([conv_id] * n, pa.int64()), numbers, pa.array([NONE, *leave[:-1]], pa.int32()), pa.array(leave, pa.int32()), pa.array([False] * (n - 1) + [True])],
                                  ["conv_id", "segment", "enter", "leave", "last"])


RENDERED = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()), ("turns", pa.int32()), ("merged", pa.int32()), ("relabelled", pa.int32()), ("inserted", pa.int32())])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = row["turns"]
            made = render([role_number(t["role"]) for t in turns], [t["text"] for t in turns], row["enter"], row["leave"], row["last"])
            rows.append({"conv_id": row["conv_id"], "segment": row["segment"], "turns": len(turns), **made})
        yield pa.RecordBatch.from_pylist(rows, RENDERED)


def format_chats(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """``conv_id``, ``segment``, ``text`` and the number of turns, and of turns merged, relabelled and preceded by an empty message.

    Each row is a segment: the turns whose numbers lie between two multiples of ``segment_turns``. The texts of
    a conversation's segments, in order, make up its text, however many there are. Turns stand in order of
    their number, and those without one come right before number 0. ``<|im_`` within a message gets a space after its first
    character, so that no message can end itself or begin another. Turns of the
    same number in order of role, then of a hash of their text, and repeated rows count once. Null texts are empty, unknown
    and null roles take whichever role is cheapest, and turns without ``conv_id`` belong to no conversation.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(0)).cast("long").alias("segment"),
                                                     F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), text.alias("text"))
    together = lambda *content: rows.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_set(F.struct("turn", "role", *content))).alias("turns"))
    costs = together(F.sha1("text").alias("text")).mapInArrow(_costs, "conv_id long, segment long, costs array<double>")
    states = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("segments")).mapInArrow(
        _between, "conv_id long, segment long, enter int, leave int, last boolean")
    return together(F.sha1("text").alias("order"), "text").join(states, ["conv_id", "segment"]).mapInArrow(
        _render, "conv_id long, segment long, text string, turns int, merged int, relabelled int, inserted int")


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as chat text."""
    return format_chats(table(spark, root, "conversations"))
