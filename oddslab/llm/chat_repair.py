"""Repair and rendering of conversations whose turns are out of order.

A legal conversation is an optional system message, then user and assistant in
turn, ending with the assistant.  Real ones have doubled, mislabelled and missing
turns.  Dynamic programming over these rules finds the cheapest repair: a turn can
keep its role, take another, or join the message before it, and empty messages can
be put in between.

Long conversations are cut into segments of bounded size.  Each segment is reduced
to a small table, the cheapest way from every state to every other; chaining the
tables gives each segment its first and last state, and then all segments are
repaired independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.storage import new_run_dir

ROLES = ("system", "user", "assistant")
_START = 3

#: Costs of a repair.  A turn of unknown role takes any for the lower price.
RELABEL, RELABEL_UNKNOWN, MERGE, INSERT = 3.0, 1.0, 1.0, 2.0

#: Empty messages needed between two neighbouring messages, by state and next role;
#: a pair that is missing can't be repaired by insertion.
_BETWEEN = {
    (_START, 0): (),
    (_START, 1): (),
    (_START, 2): (1,),
    (0, 1): (),
    (0, 2): (1,),
    (1, 2): (),
    (1, 1): (2,),
    (2, 1): (),
    (2, 2): (1,),
}
#: Empty messages that close a conversation in each state.
_CLOSING = {_START: (), 0: (1, 2), 1: (2,), 2: ()}
_NEVER = float("inf")


def _step(state: int, role: str | None, new: int) -> tuple[float, bool]:
    """Cost of giving a turn the role ``new`` after ``state``, and whether it merges."""
    own = 0.0 if role == ROLES[new] else RELABEL if role in ROLES else RELABEL_UNKNOWN
    inserted = INSERT * len(_BETWEEN[state, new]) if (state, new) in _BETWEEN else _NEVER
    merged = MERGE if state == new else _NEVER
    return own + min(inserted, merged), merged < inserted


_STEPS = {(r, s): [_step(s, r, n)[0] for n in range(3)] for r in (*ROLES, None) for s in range(4)}


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def segment_costs(roles: list[str | None]) -> list[float]:
    """Cheapest cost from each of the four states to each of the three roles."""
    out: list[float] = []
    for start in range(4):
        costs = [0.0 if s == start else _NEVER for s in range(4)]
        for role in roles:
            costs = [min(costs[s] + _STEPS[role, s][n] for s in range(4)) for n in range(3)] + [_NEVER]
        out += costs[:3]
    return out


def repair_roles(roles: list[str | None], start: int = _START, end: int | None = None) -> list[tuple[int, bool]]:
    """New role and "joins the message before" for each turn, at the lowest cost.

    Of equally cheap repairs the one with the smaller role numbers from the end wins.
    ``end`` fixes the last role; else the price of closing the conversation counts.
    """
    costs, back = [0.0 if s == start else _NEVER for s in range(4)], []
    for role in roles:
        ways = [min((costs[s] + _STEPS[role, s][n], s) for s in range(4)) for n in range(3)]
        costs = [w[0] for w in ways] + [_NEVER]
        back.append([w[1] for w in ways])
    if end is None:
        end = min(range(3), key=lambda n: costs[n] + INSERT * len(_CLOSING[n]))
    out = []
    for role, ways in zip(reversed(roles), reversed(back)):
        out.append((end, _step(ways[end], role, end)[1]))
        end = ways[end]
    return out[::-1]


def chain_segments(tables: list[list[float]]) -> list[tuple[int, int]]:
    """First state and last role of each segment of one conversation, from its costs."""
    costs, back = [_NEVER] * 3 + [0.0], []
    for table in tables:
        ways = [min((costs[s] + table[3 * s + n], s) for s in range(4)) for n in range(3)]
        costs = [w[0] for w in ways] + [_NEVER]
        back.append([w[1] for w in ways])
    end = min(range(3), key=lambda n: costs[n] + INSERT * len(_CLOSING[n]))
    states = []
    for ways in reversed(back):
        states.append((ways[end], end))
        end = ways[end]
    return states[::-1]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chain_segments`` for rows of ``conv_id, part, costs`` in that order."""

    def ends() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            _, parts, tables = zip(*group)
            for part, (first, last) in zip(parts, chain_segments(tables)):
                yield conv_id, part, first, last, part == parts[-1]

    found = ends()
    while some := list(islice(found, 5000)):
        types = pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names=["conv_id", "part", "first", "last", "final"])


def _message(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


def _render(rows: list[tuple], first: int, last: int, final: bool) -> Iterator[tuple]:
    """One piece of the rendered conversation for each turn of a segment."""
    state = first
    repaired = repair_roles([_known(r[3]) for r in rows], first, last)
    for k, ((conv_id, place, turn, role, text), (new, merged)) in enumerate(zip(rows, repaired)):
        if merged:
            head = "\n\n"
        else:
            close = "" if state == _START else "<|end|>\n"
            head = close + "".join(f"{_message(n)}<|end|>\n" for n in _BETWEEN[state, new]) + _message(new)
        tail = ""
        if final and k == len(rows) - 1:
            tail = "<|end|>\n" + "".join(f"{_message(n)}<|end|>\n" for n in _CLOSING[new])
        action = "merge" if merged else "keep" if _known(role) == ROLES[new] else "relabel"
        yield conv_id, place, turn, role, ROLES[new], action, head + (text or "").replace("<|", "< |") + tail
        state = new


_RESULT = "conv_id long, place long, turn long, role string, new_role string, action string, piece string"
_TYPES = {"long": pa.int64(), "string": pa.string()}
_RESULT_ARROW = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in _RESULT.split(", ")])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of each (conversation, part), the first two columns, in their order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, key=lambda r: r[:2]):
        yield key, list(group)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired and rendered turns: one row for each row of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``.  The ``piece`` texts of a
    conversation, joined in order of ``place``, are the whole rendered conversation;
    ``action`` says what happened to the turn.  Turns are ordered by number, then
    role and text; null numbers come first.  Null ids form one conversation, a null
    or unknown role is free to take any, and a null text is empty.  A text can't
    forge a message: ``<|`` is written ``< |``.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "chat")
    order = ["conv_id", "turn", "role", "text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(range((part << 32) + place, (part << 32) + place + batch.num_rows), pa.int64())
            place += batch.num_rows
            parts = pa.array([part] * batch.num_rows, pa.int32())
            yield pa.record_batch([batch.column(0), parts, places, *batch.columns[1:]], names=["conv_id", "part", "place", *order[1:]])

    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    numbered = own.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number, "conv_id long, part int, place long, turn long, role string, text string")
    numbered.write.parquet(f"{folder}/turns")
    segments = spark.read.parquet(f"{folder}/turns").repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*key, segment_costs([_known(r[3]) for r in rows])) for key, rows in _segments(batches)]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.list_(pa.float64())))], names=["conv_id", "part", "costs"])

    costs = segments.select("conv_id", "part", "place", "role").mapInArrow(reduce, "conv_id long, part int, costs array<double>")
    costs = costs.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    ends = costs.mapInArrow(_chained, "conv_id long, part int, first int, last int, final boolean")
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends").toDF("id", "p", "first", "last", "final")
    joined = segments.join(ends, segments["conv_id"].eqNullSafe(ends["id"]) & (segments["part"] == ends["p"]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = (piece for _, rows in _segments(batches) for piece in _render([(r[0], *r[2:6]) for r in rows], *rows[0][6:]))
        while some := list(islice(out, 5000)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), _RESULT_ARROW)], schema=_RESULT_ARROW)

    columns = ["conv_id", "part", "place", "turn", "role", "text", "first", "last", "final"]
    return joined.select(columns).sortWithinPartitions("conv_id", "part", "place").mapInArrow(render, _RESULT)


def repaired_conversations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render all ``conversations`` of a data folder."""
    return repair_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
