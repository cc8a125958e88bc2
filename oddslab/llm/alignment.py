"""Alignment of two tokenizers over a corpus, each distinct text aligned once.

A byte-level vocabulary (A) and a SentencePiece model (B) cut the same bytes at
different places.  Wherever both end a token, a group ends; every A token of a group
is linked with every B token of it.  How many documents link two ids tells which
piece usually stands for a token, for example to carry embeddings over from one
vocabulary to the other.

Copies are taken out by a shuffle on the full text.  A distinct text is encoded and
aligned once, its links count for as many documents as have the text, and its
measures go back to all their ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddslab.llm.word_tokens import _byte_letters
from oddslab.storage import new_run_dir

_ALIGNED = (
    "text_id string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, links array<int>"
)
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_CHARACTERS_TOGETHER = 500_000
# How byte-level vocabularies of this kind cut a text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{1000}")


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when they follow one another, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class _ByteTokens:
    """Encodes texts by a byte-level vocabulary file of the ``tokenizers`` library.

    Its merges are ordinary byte-pair ranks, so another library's faster encoder gives
    the same ids.  Very long runs of white space, which that encoder's pattern can't
    take, go through the file's own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._exact = Tokenizer.from_file(path)
        self._exact.encode_special_tokens = True
        letters, special = _byte_letters(), {t["id"] for t in spec["added_tokens"]}
        self.bytes = [bytes(letters[c] for c in self._exact.id_to_token(i)) for i in range(self._exact.get_vocab_size())]
        ranks = {token: i for i, token in enumerate(self.bytes) if i not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _LONG_BLANK.search(text):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class Aligner:
    """Encodes texts by both vocabularies and aligns the tokens by their bytes."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self._a = _ByteTokens(byte_vocabulary)
        self._b = SentencePieceProcessor(model_file=piece_model)
        self._bytes_a = self._a.bytes
        self._bytes_b = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._length_a = np.array([len(t) for t in self._bytes_a])
        self._length_b = np.array([len(t) for t in self._bytes_b])
        a, b = range(len(self._bytes_a)), range(len(self._bytes_b))
        # How an id is written: within its side of a group, and as the side's last.
        written = [f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b]
        self._written = np.array(written, object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> dict[str, list | pa.Array]:
        """Columns with one entry for each text: counts, digest of the groups, and the
        distinct linked ids with their number of links.

        A text has no tokens if one of the vocabularies does not give its bytes back."""
        spaced = [" " + t for t in texts]
        ids_a = list(map(self._a.encode, spaced))
        ids_b = self._b.encode(texts, num_threads=1)
        for k, text in enumerate(spaced):
            raw = text.encode()
            if not texts[k] or any(b"".join(map(table.__getitem__, ids[k])) != raw for table, ids in ((self._bytes_a, ids_a), (self._bytes_b, ids_b))):
                ids_a[k], ids_b[k] = [], []
        n_a, n_b = np.array([len(i) for i in ids_a]), np.array([len(i) for i in ids_b])
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        return {"n_a": n_a, "n_b": n_b, **self._link(a, b, _starts(n_a), _starts(n_b))}

    def _link(self, a: np.ndarray, b: np.ndarray, text_a: np.ndarray, text_b: np.ndarray) -> dict[str, list | pa.Array]:
        # Both sides of each text have the same bytes, so offsets agree over the joined texts too.
        end_a, end_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        in_a, in_b = _starts(np.bincount(group_a, minlength=groups)), _starts(np.bincount(group_b, minlength=groups))
        text_groups = np.concatenate([[0], np.cumsum(last_a)])[text_a]
        text_of = np.repeat(np.arange(len(text_a) - 1), np.diff(text_groups))
        all_links = _starts(np.diff(in_a) * np.diff(in_b))

        codes = np.empty(len(a) + len(b), np.int64)
        size_a, size_b = len(self._length_a), len(self._length_b)
        codes[np.arange(len(a)) + in_b[group_a]] = a + size_a * last_a
        codes[np.arange(len(b)) + in_a[group_b + 1]] = 2 * size_a + b + size_b * last_b
        ends = (text_a + text_b).tolist()
        digests = [
            hashlib.sha256("".join(self._written[codes[s:e]].tolist())[:-1].encode()).hexdigest() if e > s else ""
            for s, e in zip(ends, ends[1:])
        ]

        pairs = self._pairs(a, b, group_a, group_b, text_of, groups)
        offsets = pa.array(_starts(np.bincount(pairs[0], minlength=len(text_a) - 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(column, pa.int32())) for column in pairs[1:]]
        return {
            "n_groups": np.diff(text_groups),
            "n_links": np.diff(all_links[text_groups]),
            "groups_sha256": digests,
            **dict(zip(("a", "b", "links"), lists)),
        }

    def _pairs(self, a, b, group_a, group_b, text_of, groups: int) -> tuple[np.ndarray, ...]:
        """Text, A id, B id and number of links of each distinct pair in a text.

        Equal ids of a group are counted before they are paired, so a long group of one
        repeated token stays small."""
        size_a, size_b = len(self._length_a), len(self._length_b)
        key_a, times_a = np.unique(group_a * size_a + a, return_counts=True)
        key_b, times_b = np.unique(group_b * size_b + b, return_counts=True)
        group, id_a = np.divmod(key_a, size_a)
        in_b = _starts(np.bincount(key_b // size_b, minlength=groups))
        partners = np.diff(in_b)[group]
        left = np.repeat(np.arange(len(key_a)), partners)
        right = np.arange(len(left)) - np.repeat(_starts(partners)[:-1] - in_b[group], partners)
        key = (text_of[group[left]] * size_a + id_a[left]) * size_b + key_b[right] % size_b
        order = np.argsort(key, kind="stable")
        key, links = key[order], (times_a[left] * times_b[right])[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        text_and_a, id_b = np.divmod(key[first], size_b)
        return *np.divmod(text_and_a, size_a), id_b, np.add.reduceat(links, first) if len(first) else links


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _slices(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts of about ``_CHARACTERS_TOGETHER`` characters, or a single longer one."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _CHARACTERS_TOGETHER:
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def align_texts(texts: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align each row of ``text_id, text, copies``; the result has the columns of ``_ALIGNED``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in batches:
            found = batch.column("text").to_pylist()
            for part in _slices(found):
                rows = batch.slice(part.start, part.stop - part.start)
                columns = {"text_id": rows.column("text_id"), "copies": rows.column("copies"), **aligner.align(found[part])}
                yield pa.RecordBatch.from_pydict(columns)

    return texts.select("text_id", "text", "copies").mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: how many documents link two ids, and whether no other
    partner of ``a`` is linked in more."""
    pairs = aligned.select("copies", F.explode(F.arrays_zip("a", "b")).alias("pair"))
    counts = pairs.groupBy("pair.a", "pair.b").agg(F.sum("copies").alias("documents"))
    # At most one row for each id of the first vocabulary.
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(F.broadcast(highest), "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _link_sums(aligned: DataFrame, counts: DataFrame, frequent_pairs: int) -> DataFrame:
    """``text_id, n_best, count_sum`` of each aligned text.

    Pairs that hold at least one in ``frequent_pairs`` of all (document, pair)
    combinations can't number more than that, so they are broadcast; this also keeps the
    commonest pairs out of the shuffle that the others go through."""
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * frequent_pairs >= total
    links = aligned.select("text_id", F.explode(F.arrays_zip("a", "b", "links")).alias("pair")).select("text_id", "pair.*")
    common = F.broadcast(counts.where(frequent))
    rare = links.join(common, ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])

    def sums(joined: DataFrame) -> DataFrame:
        return joined.groupBy("text_id").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
        )

    both = sums(links.join(common, ["a", "b"])).unionByName(sums(rare))
    return both.groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, frequent_pairs: int = 200_000, salts: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Measures of each document, and the counts of linked ids behind them.

    The first frame has a row for each row of ``docs``: ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``.  ``n_best`` counts the links whose pair
    is the commonest of its A id, ``count_sum`` adds up the pairs' documents over all
    links.  Null and empty texts, and texts that a vocabulary does not give back byte by
    byte, have zeros and an empty digest.  Repeated rows count as documents of their own;
    columns other than ``doc_id`` and ``text`` are ignored; an empty table gives an empty
    result.  The second frame is that of :func:`pair_counts`.

    The ids of a text's copies are dealt to ``salts`` parts, so that a text with very many
    copies gets its measures back in as many tasks.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    distinct = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    align_texts(distinct.withColumn("text_id", F.sha2("text", 256)), byte_vocabulary, piece_model).write.parquet(f"{folder}/texts")
    aligned = spark.read.schema(_ALIGNED).parquet(f"{folder}/texts")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")

    measures = aligned.drop("copies", "a", "b", "links").join(_link_sums(aligned, counts, frequent_pairs), "text_id", "left")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("part")
    ids = docs.select("doc_id", F.sha2("text", 256).alias("text_id"), part)
    answers = ids.select("text_id", "part").distinct().join(measures, "text_id")
    joined = ids.join(answers, ["text_id", "part"], "left")
    return (
        joined.select(
            "doc_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _MEASURES],
            F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        ),
        counts,
    )


def aligned_documents_at(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment measures of all ``documents`` of a data folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
