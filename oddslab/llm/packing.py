"""Packing of token sequences by best-fit decreasing, with certified bin counts.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to
groups of bounded size, and each group packs its own by best-fit decreasing.  A
lower bound from dual-feasible functions then certifies the group's number of
sequences: where the two agree, no better packing of the group exists.  Groups
that are not certified release the pieces of their unfilled sequences, certified ones
those of their emptiest sequence.  These pieces change groups and are packed again.
A round that saves nothing is undone and ends the exchange.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.llm.word_tokens import word_tokenizer
from oddslab.storage import new_run_dir

_PIECES = "piece_id long, doc_id long, piece int, start long, length long"
_PLACED = "piece_id long, length long, sequence_id long, offset long, filled boolean"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the fill of each bin.

    Each length goes to the fullest bin that can still take it, longest first and
    in the given order among equals.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fill: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some bin has s free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = at, fill[at]
        fill[at] += size
        if left := space - size:
            by_space[left].append(at)
            spaces |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    The largest of the bounds from two families of dual-feasible functions: one
    drops lengths under a threshold and rounds those above its complement up to a
    whole bin, the other rounds each length to a multiple of ``1 / k``.
    """
    if not len(lengths):
        return 0
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, volume = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    middle = volume[capacity - t] - np.where(t > 0, volume[np.maximum(t - 1, 0)], 0)
    best = int(np.max(whole + -(-middle // capacity)))
    for k in range(1, 33):
        scaled = (k + 1) * size
        units = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # in 1 / (k * capacity)
        best = max(best, -(-int(np.dot(count, units)) // (k * capacity)))
    return best


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, seed: int) -> DataFrame:
    def pack(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("piece_id", ignore_index=True)
        lengths = items["length"].to_numpy()
        bins, offsets, fill = best_fit_decreasing(lengths, capacity)
        certified = len(fill) == bin_lower_bound(lengths, capacity)
        settled = (fill == capacity) | (certified & (np.arange(len(fill)) != fill.argmin()))
        return pd.DataFrame(
            {
                "piece_id": items["piece_id"],
                "length": lengths,
                "sequence_id": (seed << 56) + (int(items["group"].iloc[0]) << 32) + bins,
                "offset": offsets,
                "filled": settled[bins],
            }
        )

    group = F.pmod(F.xxhash64("piece_id", F.lit(seed)), F.lit(groups)).alias("group")
    return pieces.select("piece_id", "length", group).groupBy("group").applyInPandas(pack, _PLACED)


def place_pieces(pieces: DataFrame, capacity: int, group_size: int = 50_000) -> DataFrame:
    """``piece_id, sequence_id, offset`` for each piece.

    ``pieces`` has a unique ``piece_id`` and a ``length`` from 1 to ``capacity``.
    One task packs about ``group_size`` pieces.  Full sequences are settled, and so are all
    but the emptiest of a group whose number of sequences is proven least.  The other
    pieces change groups and are packed again, until a round saves no sequence.  Each round
    writes its placements, so a lost executor costs only its own tasks.
    """
    spark = pieces.sparkSession
    run = new_run_dir(spark, "packing")
    settled, waiting = [], pieces
    for k in count():
        groups = max(1, -(-waiting.count() // group_size))
        _pack_groups(waiting, capacity, groups, k).write.parquet(f"{run}/round={k}")
        placed = spark.read.schema(_PLACED).parquet(f"{run}/round={k}")
        if k and _sequences(placed) >= _sequences(waiting):
            break
        settled.append(placed.where("filled"))
        waiting = placed.where("not filled")
        if groups == 1 or waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled, waiting).select("piece_id", "sequence_id", "offset")


def _sequences(placed: DataFrame) -> int:
    return placed.select("sequence_id").distinct().count()


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``piece_id, doc_id, piece, start, length, ids``: each text's token ids and an end id.

    Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    Null and empty texts are the end id alone.  Repeated rows repeat their pieces;
    columns other than ``doc_id`` and ``text`` are ignored.  The pieces are written
    once and read back, so that later steps don't tokenise again.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        next_id = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                each = [np.append(ids, np.int32(end_id)) for ids in tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])]
                sizes = np.array([len(x) for x in each])
                cuts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(each)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(np.concatenate(each)))
                piece_id = next_id + np.arange(len(row))
                next_id += len(row)
                columns = [piece_id, batch.column(0).take(pa.array(row)), piece.astype(np.int32), start, length, ids]
                yield pa.record_batch([pa.array(c) for c in columns], names=["piece_id", "doc_id", "piece", "start", "length", "ids"])

    path = f"{new_run_dir(docs.sparkSession, 'pieces')}/pieces"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, f"{_PIECES}, ids array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of all documents with their place in a training sequence.

    Columns ``doc_id, piece, start, length, ids, sequence_id, offset``; a sequence
    is its pieces in order of ``offset``, without gaps.
    """
    pieces = token_pieces(docs, vocabulary, capacity, end_id)
    return _with_places(pieces, pieces, capacity)


def _with_places(rows: DataFrame, pieces: DataFrame, capacity: int) -> DataFrame:
    return rows.join(place_pieces(pieces, capacity), "piece_id").drop("piece_id")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(5)
        raw, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
        yield pa.record_batch([*batch.columns[:5], sums], names=["piece_id", "doc_id", "piece", "start", "length", "ids_crc32"])


def packed_report(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Places of all pieces, with a checksum instead of the token ids."""
    pieces = token_pieces(docs, vocabulary, capacity)
    sums = pieces.mapInArrow(_checksums, f"{_PIECES}, ids_crc32 long")
    return _with_places(sums, pieces, capacity)


def packed_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_report(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
