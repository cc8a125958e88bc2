"""Alignment of two tokenizers against a plain computation, token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddslab.llm import alignment

WORDS = "the river-stone's 2031 unbelievable colour, naïve über größer 東京 🙂🙂 word  two   blanks\n\tx=1; aaaaaaaaaaaaaaaa".split(" ")


def _texts() -> list[str | None]:
    """Made-up texts with copies, odd characters and strings of special tokens."""
    draw = random.Random(11)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(40)]
    odd = [None, "", " ", "  \n ", "▁ marked", "a <|endoftext|> b", "<s> x </s> <0x41>", "é" * 3000, "ab " * 20000, "x" + " " * 300_000 + "y", "\u0000 nul"]
    return texts + texts[:5] * 8 + odd


def _ends(parts: list[bytes]) -> list[int]:
    ends, at = [], 0
    for part in parts:
        at += len(part)
        ends.append(at)
    return ends


def _expected(texts, byte_vocabulary: str, piece_model: str) -> list[tuple]:
    first, second = Tokenizer.from_file(byte_vocabulary), SentencePieceProcessor(model_file=piece_model)
    first.encode_special_tokens = True
    by_letter = {c: b for b, c in enumerate(_letters_in_byte_order())}

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes.fromhex(text[3:5]) if second.is_byte(i) else text.replace("▁", " ").encode()

    linked, measured = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw_a = [bytes(by_letter[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [piece(i) for i in b]
        if b"".join(raw_a) != whole or b"".join(raw_b) != whole:
            a, b, raw_a, raw_b = [], [], [], []
        ends_a, ends_b = _ends(raw_a), _ends(raw_b)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            stop_a, stop_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:stop_a], b[j:stop_b]))
            i, j = stop_a, stop_b
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        linked.append(links)
        measured.append((len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    documents = Counter(pair for links in linked for pair in links)
    highest: dict[int, int] = {}
    for (x, _), n in documents.items():
        highest[x] = max(highest.get(x, 0), n)
    return [
        (
            *m[:3],
            sum(links.values()),
            sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()),
            m[3],
        )
        for m, links in zip(measured, linked)
    ]


def _letters_in_byte_order() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as they are, the
    others, in order, from U+0100 on."""
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare)) for b in range(256)]


@pytest.mark.parametrize("frequent_pairs", [1, 40, 10**6])
def test_measures_match_a_plain_computation(spark, frequent_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, a string, links int")
    measures, counts = alignment.align_documents(docs.repartition(4), *files, frequent_pairs=frequent_pairs)
    got = {r.doc_id: tuple(r)[1:] for r in measures.collect()}
    assert len(got) == len(texts)
    for k, expected in enumerate(_expected(texts, *files)):
        assert got[k] == expected, texts[k]
    assert counts.groupBy("a").agg({"documents": "max"}).count() == counts.where("best").select("a").distinct().count()


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, *files)[0].collect() == []
