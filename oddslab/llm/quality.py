"""Quality rules: repetition and length limits, and divergence from the language.

Two histograms describe a text: how many characters of each class it has, and how
often it uses the common words of a language.  References for every language come
from the corpus itself.  A text whose histograms are further than a limit, in
Jensen-Shannon distance, from those of every language is not running text of any
of them: symbol noise, word lists, shouting or boilerplate.  Short texts give
unreliable histograms, so the verdict is left to the plain rules there.

A text without any common word is hardly further from a language than a clean text
of 50 words, so the share of common words is also compared with the language's own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(128, 192))
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Character classes by UTF-8 byte; continuation bytes count for nothing.
CHAR_CLASSES = ("lower", "upper", "digit", "space", "stop", "quote", "symbol", "other", "beyond ascii")


def _class_table() -> np.ndarray:
    table = np.full(256, 7)
    for code, members in enumerate(
        (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", _SPACE, b".,;:!?", b"'\"()-", _SYMBOLS)
    ):
        table[list(members)] = code
    table[192:] = 8
    table[128:192] = 9
    return table


_CLASS = _class_table()


def char_histogram(raw: bytes) -> np.ndarray:
    """Characters of each class in a UTF-8 text."""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return np.bincount(_CLASS, counts, 10)[:9]


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of histograms along the last axis, from 0 to 1.

    An empty histogram is at distance 1 from any other.
    """
    p, q = np.asarray(p, float), np.asarray(q, float)
    totals = p.sum(-1, keepdims=True), q.sum(-1, keepdims=True)
    p, q = (h / np.where(t > 0, t, 1) for h, t in zip((p, q), totals))
    middle = (p + q) / 2

    def divergence(h: np.ndarray) -> np.ndarray:
        return np.sum(h * np.log2(np.where(h > 0, h, 1) / np.where(middle > 0, middle, 1)), -1)

    distance = np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))
    return np.where((totals[0] * totals[1])[..., 0] > 0, distance, 1.0)


def language_references(docs: DataFrame, common_words: int = 50) -> dict[str, tuple[np.ndarray, dict[str, int]]]:
    """Character histogram and most common words, with counts, of each language.

    All documents with a language count.  The result has one small entry per
    language; ``common_words`` is the size of the feature, not a cut of the corpus.
    The entry ``""`` among the words counts all other words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, Counter())
                own.update(text.split())
                own.update({f" {k}": int(n) for k, n in enumerate(char_histogram(text.encode())) if n})
            for own in counts.values():
                own[" 9"] = sum(n for key, n in own.items() if key[0] != " ")
            rows = [(lang, key, n) for lang, own in counts.items() for key, n in own.items()]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)] if rows else [[], [], []], schema=_COUNTS)

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.mapInArrow(count, "lang string, key string, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key")
    top = counts.withColumn("is_word", ~F.startswith("key", F.lit(" "))).withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= common_words)
    references: dict[str, tuple[np.ndarray, dict[str, int]]] = {}
    for r in top.collect():
        chars, words = references.setdefault(r["lang"], (np.zeros(10), {}))
        if r["is_word"]:
            words[r["key"]] = r["n"]
        else:
            chars[int(r["key"])] = r["n"]
    for chars, words in references.values():
        words[""] = int(chars[9]) - sum(words.values())
    return {lang: (chars[:9], words) for lang, (chars, words) in references.items()}


_COUNTS = pa.schema([("lang", pa.string()), ("key", pa.string()), ("n", pa.int64())])


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that the text has twice or more."""
    if len(words) <= size:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - size + 1
    window = np.zeros(n, np.uint64)
    for k in range(size):
        window = (window ^ codes[k : k + n]) * _MIX
        window ^= window >> np.uint64(29)
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[size : size + n] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


_SCORES = (
    ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
    ["char_distance", "word_distance", "common_share"],
)


def quality_scores(docs: DataFrame, references: dict[str, tuple[np.ndarray, dict[str, int]]]) -> DataFrame:
    """Counts and distances of each text: one row for each row of ``docs``.

    Null texts have no words.  The distances are those to the nearest language, 1
    where there is no reference or no word.  ``common_share`` is the share of common
    words over that of the language itself, for the language where it is largest.
    """
    features = [(chars, words, np.array(list(words.values()), float)) for chars, words in references.values()]

    def score(text: str) -> tuple:
        raw = text.encode()
        words = raw.split()
        solid = raw.translate(None, _SPACE + _CONTINUATION)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        nearest, common_share = (1.0, 1.0), 0.0
        if words and features:
            plain = text.split()
            chars, counts, size = char_histogram(raw), Counter(plain), max(1, len(plain))
            near = []
            for ref_chars, common, ref_words in features:
                own = np.array([counts.get(w, 0) for w in common], float)
                own[-1] = size - own[:-1].sum()
                common_share = max(common_share, float((1 - own[-1] / size) / (1 - ref_words[-1] / ref_words.sum())))
                near.append((float(js_distance(chars, ref_chars)), float(js_distance(own, ref_words))))
            nearest = min(near, key=lambda d: d[0] + d[1])
        n_symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
        return (len(words), len(solid), n_symbols, len(lines) - len(set(lines)), repeated_window_words(words), *nearest, common_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score(t or "") for t in batch.column(1).to_pylist()]
            columns = [pa.array(c) for c in zip(*rows)] if rows else [[]] * 8
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", *_SCORES[0], *_SCORES[1]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = [f"doc_id {id_type}", *(f"{c} long" for c in _SCORES[0]), *(f"{c} double" for c in _SCORES[1])]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(fields))


def judge_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    judged_words: int = 50,
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.45,
    min_common_share: float = 0.25,
) -> DataFrame:
    """Scores with ``base_failed`` and ``kept``, one row for each row of ``docs``.

    ``base_failed`` marks texts under ``min_words`` words, or with more than
    ``max_repeated_percent`` of their words in repeated windows.  Others are kept
    unless they have at least ``judged_words`` words and one of their distances to
    the nearest language is above its limit, or common words are less than
    ``min_common_share`` times as frequent as in any language.  Where no document has a
    language, there is nothing to compare with, and only the base rules count.
    """
    references = language_references(docs)
    scored = quality_scores(docs, references)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    near = (F.col("char_distance") <= max_char_distance) & (F.col("word_distance") <= max_word_distance) & (F.col("common_share") >= min_common_share)
    near = near if references else F.lit(True)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (near | (F.col("n_words") < judged_words)))


def quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all ``documents`` of a data folder."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
