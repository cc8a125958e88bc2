"""Removal of long repeated byte strings, found with a run-length compressed index.

Anchors bring together the places where a repeat can lie.  An anchor is a short
string with the smallest hash of some ``length``-byte stretch, so every stretch
holds an anchor that depends on its bytes only, and equal stretches hold equal
anchors.  Where the whole surroundings of an anchor occur twice, all of them
repeat.  Where an anchor has different surroundings, one copy of each goes into an
index of that anchor's bucket: the Burrows-Wheeler transform of the surroundings,
compressed to its runs, with the suffix positions sampled at the run ends.

Inside a run the longest match of a position is that of the position before it, one
byte shorter.  So the matches at the run ends are all there is to compute, and each
of them marks one stretch of repeated bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.llm.rolling import range_hashes
from oddslab.storage import new_run_dir

_GRAM = 32  # bytes of an anchor
_COMPARED = 1 << 17  # neighbours in the index that are compared at once
_END = 0xFF  # ends a piece of text; no byte of UTF-8


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values; the result is shorter."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of texts laid end to end.

    ``ends`` has the end of each text.  Texts under ``length`` bytes have none.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - _GRAM + 1)
    codes = range_hashes(data, at, at + _GRAM)
    short = (codes >> np.uint64(33)).astype(np.int32)
    width = length - _GRAM + 1
    least = _sliding(short, width, np.minimum)
    crosses = np.zeros(len(data) + 1, np.int32)
    np.add.at(crosses, np.maximum(ends - length + 1, np.append(0, ends[:-1])), 1)
    np.add.at(crosses, ends, -1)
    least[np.cumsum(crosses)[: len(least)] > 0] = -1
    edge = np.full(width - 1, -1, np.int32)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == short)
    return chosen, codes[chosen]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` ordered by the ``depth`` bytes or more that follow.

    Ranks by the first eight bytes are doubled in reach until all differ or reach
    ``depth``; only positions whose rank is still shared are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + n]
    order = np.argsort(keys, kind="stable").astype(np.int32)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    del keys, padded
    rank = np.zeros(n + 1, np.int32)
    reach = 8
    slots = np.arange(n, dtype=np.int32)
    while True:
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots), dtype=np.int32), 0))]
        rank[order[slots]] = first + 1
        shared = ~new | np.append(~new[1:], False)
        slots = slots[shared]
        if reach >= depth or not len(slots):
            return order
        members = order[slots]
        keys = rank[members].astype(np.int64) << 32 | rank[np.minimum(members + reach, n)]
        by_key = np.argsort(keys, kind="stable")
        order[slots] = members[by_key]
        keys = keys[by_key]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        reach *= 2


def common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common bytes from each ``a`` and ``b``, up to ``limit`` or more."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    found = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        x, y = a[open_] + found[open_], b[open_] + found[open_]
        inside = np.maximum(x, y) < len(data)
        open_, x, y = open_[inside], x[inside], y[inside]
        equal = np.logical_and.accumulate(words[x] == words[y], 1).sum(1)
        found[open_] += equal
        open_ = open_[(equal == 8) & (found[open_] < limit)]
    return found


def repeated_stretches(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Stretches ``(piece, start, end)`` made of strings of ``length`` bytes that
    also start elsewhere in the pieces.  Stretches may overlap."""
    data = np.frombuffer(b"".join(p + bytes([_END]) for p in pieces), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    longest = max(map(len, pieces), default=0)
    if longest < length:
        return []
    order = suffix_order(data, longest)
    before = data[order - 1]
    run_start = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == _END)) + 1
    found = []
    for k in range(0, len(run_start), _COMPARED):
        upper, lower = order[run_start[k : k + _COMPARED] - 1], order[run_start[k : k + _COMPARED]]
        match = common_prefixes(data, upper, lower, longest)
        long = match >= length
        found += [(upper[long], match[long]), (lower[long], match[long])]
    sampled, match = (np.concatenate(c).astype(np.int64) for c in zip(*found)) if found else np.zeros((2, 0), np.int64)
    piece = np.searchsorted(ends, sampled)
    piece_start = ends[piece] - [len(pieces[k]) for k in piece] if len(piece) else piece
    stop = np.minimum(sampled + match, ends[piece])
    long = stop - sampled >= length
    return list(zip(piece[long].tolist(), (sampled - piece_start)[long].tolist(), (stop - piece_start)[long].tolist()))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, around, doc_id, at``: each anchor with a hash of its surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in _slices(batches):
            data = np.frombuffer(b"".join(t for t in batch.column(1).to_pylist()), np.uint8)
            ends = np.cumsum(sizes)
            at, codes = find_anchors(data, ends, length)
            row = np.searchsorted(ends, at, side="right")
            start = (ends - sizes)[row]
            left = np.maximum(at - (length - _GRAM), start)
            around = range_hashes(data, left, np.minimum(at + length, ends[row])) ^ (at - left).astype(np.uint64)
            columns = [codes.view(np.int64), around.view(np.int64), batch.column(0).take(pa.array(row)), (at - start).astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "around", "doc_id", "at"])

    return docs.mapInArrow(run, "anchor long, around long, doc_id long, at int")


def _slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of about ``most`` bytes of text each, with the size of each text."""
    for batch in batches:
        sizes = np.array([len(t) for t in batch.column(1).to_pylist()], np.int64)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), sizes[a:b]


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """Cut the bytes around each wanted anchor out of ``doc_id, text, wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                rows = []
                for doc_id, text, wanted in zip(*(c.to_pylist() for c in whole.slice(k, 200).columns)):
                    for w in wanted:
                        start = max(0, w["at"] - length + _GRAM)
                        rows.append((w["anchor"], doc_id, start, text[start : w["at"] + length]))
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=_PIECE)

    return texts.mapInArrow(run, "anchor long, doc_id long, start long, piece binary")


_PIECE = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])
_SPAN = "doc_id long, start long, end long"


def _index_buckets(pieces: DataFrame, length: int, most: int = 2 << 20) -> DataFrame:
    """Repeated stretches among the pieces of each anchor.

    Anchors are indexed together up to about ``most`` bytes.  Pieces of one document
    that overlap are joined first, so that no text matches itself.
    """

    def stretches(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        joined: list[list] = []
        for doc_id, start, piece in sorted(rows):
            if joined and joined[-1][0] == doc_id and start <= joined[-1][1] + len(joined[-1][2]):
                last = joined[-1]
                last[2] += piece[last[1] + len(last[2]) - start :]
            else:
                joined.append([doc_id, start, bytearray(piece)])
        found = repeated_stretches([bytes(p) for _, _, p in joined], length)
        spans = [(joined[k][0], joined[k][1] + a, joined[k][1] + b) for k, a, b in found]
        columns = list(zip(*spans)) or [(), (), ()]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size >= most:
                    yield stretches(held)
                    held, size = [], 0
                held.append(tuple(row))
                size += len(row[2])
                last = anchor
        if held:
            yield stretches(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _SPAN)


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same stretches for anchors with too many surroundings for one task.

    Every string of ``length`` bytes around them is hashed, and Spark counts the
    places of each hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, piece in zip(*(c.to_pylist() for c in batch.columns[1:])):
                at = np.arange(max(0, len(piece) - length + 1))
                codes = range_hashes(np.frombuffer(piece, np.uint8), at, at + length).view(np.int64)
                yield pa.record_batch([pa.array(codes), pa.array(np.full(len(at), doc_id)), pa.array(at + start)], names=["code", "doc_id", "start"])

    windows = pieces.mapInArrow(run, "code long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    again = windows.groupBy("code").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("code")
    return windows.join(again, "code").select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, surroundings_in_task: int = 20_000) -> DataFrame:
    """``doc_id, start, end``: byte ranges of whole texts that repeat elsewhere.

    Every byte inside a ``length``-byte string that also starts at another place of
    the table, the same text included, is in some range.  Ranges may overlap and may
    reach past the end of a text.  ``docs`` has ``doc_id`` and a binary ``text``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    # Finding the anchors twice costs less than storing them all: most occur once.
    anchors = _anchor_rows(docs, length)
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    anchors.join(repeated, "anchor", "left_semi").write.parquet(f"{folder}/repeated")
    anchors = spark.read.parquet(f"{folder}/repeated")
    around = anchors.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("place"))
    around.join(around.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")), "anchor").where("n > 1 or kinds > 1").write.parquet(f"{folder}/around")
    around = spark.read.parquet(f"{folder}/around")

    whole = anchors.join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    left = F.greatest(F.lit(0), F.col("at") - (length - _GRAM)).cast("long")
    spans = whole.select("doc_id", left.alias("start"), (F.col("at") + length).cast("long").alias("end"))

    wanted = around.where("kinds > 1").select("anchor", "kinds", "place.*")

    def pieces(some: DataFrame) -> DataFrame:
        by_doc = some.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("wanted"))
        return _surroundings(docs.join(by_doc, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "wanted"), length)

    spans = spans.unionByName(_index_buckets(pieces(wanted.where(F.col("kinds") <= surroundings_in_task)), length))
    crowded = wanted.where(F.col("kinds") > surroundings_in_task)
    return spans if crowded.isEmpty() else spans.unionByName(_count_windows(pieces(crowded), length))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    ``kept`` has the UTF-8 bytes that are left when all repeated strings of
    ``length`` bytes are taken out; ``n_spans`` counts the gaps.  Whether a string
    repeats is judged on the input.  Null texts are empty.  A row that repeats an id
    is a copy like any other; rows without an id keep their text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                batch = whole.slice(k, 200)
                rows = [_cut(text.as_py(), s) for text, s in zip(batch.column(1), batch.column(2))]
                yield pa.record_batch([batch.column(0), *(pa.array(c) for c in zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cut(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    if not spans.is_valid:
        return len(text), 0, 0, text
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, spans.values.field(0).to_numpy(), 1)
    np.add.at(depth, np.minimum(spans.values.field(1).to_numpy(), len(text)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), len(text) - len(kept), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])), kept


def repeats_removed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without repeated strings of 200 bytes."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
