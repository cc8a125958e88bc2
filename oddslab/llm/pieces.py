"""SentencePiece encoding and decoding by a batched lattice search.

Words of equal length advance together, one character at a time.  At each position
the hashes of all substrings that end there probe the sorted hashes of the
vocabulary.  The pieces found compete for the position, and a vectorised maximum
over those that may stand there is stored as a back pointer.

The vocabulary is a byte-pair one, whose encoding is defined by merges and not by a
sum of scores.  What makes the search exact is a property of merging: a sequence of
pieces is the encoding of its text if and only if each pair of neighbours is the
encoding of theirs.  So a piece may only follow the winner before it if merging
leaves the two apart.  Which pairs do is found out once and remembered in a table of
fixed size.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = "▁"
_BASE = np.uint64(0x5851F42D4C957F2D)
_REMEMBERED = 500_000
_PAIR_BITS = 21


class PieceTokenizer:
    """Encoder and decoder for one model file.

    The library that wrote the file reads its vocabulary and normalises texts; the
    search is done here.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._normalize = model.normalize
        size = model.vocab_size()
        pieces = [model.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self._pieces = [pieces[k] for k in range(size)]
        self._rank = {pieces[k]: -model.get_score(k) for k in plain}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._raw = [p.replace(_SPACE, " ").encode() for p in pieces]
        for b, k in enumerate(self._bytes):
            self._raw[k] = bytes([b])
        for k in range(size):
            if model.is_control(k):
                self._raw[k] = b""
        self._unknown = size  # stands for a character that has no piece
        self._longest = max(len(pieces[k]) for k in plain)
        keys = np.array([self._key(pieces[k]) for k in plain], np.uint64)
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], np.array(plain)[order]
        single = {p for p in self._rank if len(p) == 1}
        if any(c not in single or "\n" in p or _SPACE in p.lstrip(_SPACE) for p in self._rank if len(p) > 1 for c in p):
            raise ValueError("the vocabulary has pieces across words, or characters without a piece of their own")
        self._filter = np.zeros(1 << 20, bool)
        self._filter[self._keys >> np.uint64(44)] = True
        # No piece crosses from a letter to these marks, so words end before them.
        marks = "".join(m for m in ".,;:!?" if not any(re.search(rf"[^\W_]\{m}", p) for p in self._rank))
        ended = f"{_SPACE}*[^\\W_]+(?=[{marks}])|" if marks else ""
        self._words = re.compile(f"{ended}{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")
        # Checked pairs by the hash of their code: twice the code, plus one if merging leaves them apart.
        self._pairs = np.full(1 << _PAIR_BITS, -1, np.int64)
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) & (1 << 64) - 1
        return key

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether byte-pair merging of two joined pieces gives the two back."""
        parts, rank = [*self._pieces[a], *self._pieces[b]], self._rank
        ranks = [rank.get(x + y, np.inf) for x, y in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != np.inf:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            for j in range(max(k - 1, 0), min(k + 1, len(ranks))):
                ranks[j] = rank.get(parts[j] + parts[j + 1], np.inf)
        return parts == [self._pieces[a], self._pieces[b]]

    def _compatible(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for arrays.  No merge reaches a character without a piece."""
        apart = np.ones(len(piece), bool)
        plain = np.flatnonzero((before != self._unknown) & (piece != self._unknown))
        codes = before[plain].astype(np.int64) * self._unknown + piece[plain]
        slots = self._slots(codes)
        stored = self._pairs[slots]
        found = (stored & 1).astype(bool)
        if (missing := stored >> 1 != codes).any():
            new, place = np.unique(codes[missing], return_inverse=True)
            checked = np.array([self._stay_apart(*divmod(c, self._unknown)) for c in new.tolist()])
            self._pairs[self._slots(new)] = new << 1 | checked
            found[missing] = checked[place]
        apart[plain] = found
        return apart

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return codes.astype(np.uint64) * _BASE >> np.uint64(64 - _PAIR_BITS)

    def _search(self, words: list[str]) -> list[list[int]]:
        """Encode words of one length together."""
        n, length = len(words), len(words[0])
        letters = np.array(words, f"U{length}").view(np.uint32).reshape(n, length).astype(np.uint64) + np.uint64(1)
        sums = np.zeros((n, length + 1), np.uint64)
        for k in range(length):
            sums[:, k + 1] = sums[:, k] * _BASE + letters[:, k]
        powers = np.multiply.accumulate(np.full(self._longest + 1, _BASE, np.uint64)) * pow(int(_BASE), -1, 1 << 64)
        last = np.zeros((n, length + 1), np.int64)
        back = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self._longest) + 1)
            keys = sums[:, end, None] - sums[:, end - sizes] * powers[sizes]
            likely = np.nonzero(self._filter[keys >> np.uint64(44)])
            at = np.searchsorted(self._keys, keys[likely]).clip(max=len(self._keys) - 1)
            piece = np.full(keys.shape, -1)
            piece[likely] = np.where(self._keys[at] == keys[likely], self._ids[at], -1)
            piece[:, 0] = np.where(piece[:, 0] < 0, self._unknown, piece[:, 0])
            # One candidate fits each word; the longest mostly does, so it is tried first.
            left, length_of = np.arange(n), np.where(piece >= 0, sizes, 0)
            while len(left):
                size = length_of[left].max(1)
                start, ids = end - size, piece[left, size - 1]
                fits = start == 0
                inner = np.flatnonzero(~fits)
                fits[inner] = self._compatible(last[left[inner], start[inner]], ids[inner])
                back[left[fits], end], last[left[fits], end] = size[fits], ids[fits]
                length_of[left, size - 1] = 0
                left = left[~fits]
        return self._trace(words, last, back)

    def _trace(self, words: list[str], last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Follow the back pointers of all words, and pack each word's ids."""
        row, end = np.arange(len(words)), np.full(len(words), len(words[0]))
        ids = np.zeros((last.shape[1], len(words)), np.int32)
        first = np.full(len(words), len(ids))
        while end.any():
            open_ = end > 0
            first -= open_
            ids[first[open_], row[open_]] = last[row, end][open_]
            end = end - back[row, end]
        raw, width = np.ascontiguousarray(ids.T).tobytes(), 4 * len(ids)
        out = [raw[k * width + 4 * f : (k + 1) * width] for k, f in enumerate(first.tolist())]
        for k in np.flatnonzero((last == self._unknown).any(1)).tolist():
            strange = iter(c for c in words[k] if c not in self._rank)
            ids_k = np.frombuffer(out[k], np.int32).tolist()
            spelled = [[i] if i != self._unknown else [self._bytes[b] for b in next(strange).encode()] for i in ids_k]
            out[k] = np.array([i for one in spelled for i in one], np.int32).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, equal to those of the library's own encoder."""
        split = [self._words.findall(t) for t in self._normalize(texts)]
        used = set().union(*split)
        new = used.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known, new = {}, used
        by_length = defaultdict(list)
        for word in new:
            by_length[len(word)].append(word)
        for length, words in by_length.items():
            together = max(1, 200_000 // length)
            for k in range(0, len(words), together):
                self._known.update(zip(words[k : k + together], self._search(words[k : k + together])))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of id sequences; bytes that are no UTF-8 become U+FFFD."""
        return [b"".join(map(self._raw.__getitem__, one.tolist())).decode(errors="replace").removeprefix(" ") for one in ids]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a model file, loaded once in each process."""
    return PieceTokenizer(path)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``; null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])
                ends = np.append(0, np.cumsum([len(one) for one in ids]))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch([batch.column(0), lists], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` of its column ``ids``; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model_file)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                ids = [one.values.to_numpy() if one.is_valid else None for one in batch.column(at)]
                texts = [None if one is None else tokenizer.decode([one])[0] for one in ids]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    at = encoded.columns.index("ids")
    return encoded.mapInArrow(run, encoded.select("*", F.lit(None).cast("string").alias("text")).schema)


def encoded_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all ``documents``, with a digest of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
    return decode_pieces(encoded, model_file).select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))
