"""Fast token ids for a lower-casing byte-pair vocabulary with word ends.

The vocabulary file is one of the ``tokenizers`` library.  Its own encoder spends
most of its time on bookkeeping that packing does not need, so plain Latin text
takes another way to the same ids: words are split by the file's own pattern, and
a marker byte stands for the word end, which makes the merges ordinary byte-pair
ranks.  Texts with any other character, or with a special token's name, go
through the file's own encoder.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

_END = "\x01"
_TOGETHER = 500
_NOT_PLAIN = re.compile(r"[^\t\n\r\x20-\x7e¡-¬®-įı-ňŊ-ž‐-‧]|<\|")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTokenizer:
    """``encode(texts)`` gives each text's ids as a numpy array.

    No token crosses white space, so each word is encoded once and remembered.
    The memory is emptied when it holds ``remembered`` words, which bounds it
    without changing any result.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._exact = Tokenizer.from_file(path)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._parts = f"({split['pattern']['Regex']})"
        special = {t["id"] for t in spec["added_tokens"]}
        letters, suffix, ranks = _byte_letters(), spec["model"]["end_of_word_suffix"], {}
        self._ends = np.zeros(max(spec["model"]["vocab"].values()) + 1, np.int64)
        for token, rank in spec["model"]["vocab"].items():
            if rank not in special:
                ends = token.endswith(suffix)
                raw = bytes(letters[c] for c in (token[: -len(suffix)] if ends else token))
                ranks[raw + _END.encode() * ends] = rank
                self._ends[rank] = ends
        self._fast = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def _learn(self, words: list[str]) -> None:
        marked = pc.replace_substring_regex(pa.array(words), self._parts, f"\\1{_END}")
        ids = np.array(self._fast.encode_ordinary("".join(marked.to_pylist())), np.int32)
        parts = np.cumsum(pc.count_substring(marked, _END).to_numpy())
        stops = np.searchsorted(np.cumsum(self._ends[ids]), parts) + 1
        raw, start = ids.tobytes(), 0
        for word, stop in zip(words, (4 * stops).tolist()):
            self._known[word] = raw[start:stop]
            start = stop

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [ids for k in range(0, len(texts), _TOGETHER) for ids in self._encode(texts[k : k + _TOGETHER])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        known = self._known
        split = [None if _NOT_PLAIN.search(t) else t.lower().split() for t in texts]
        used = set().union(*(words for words in split if words))
        new = used.difference(known)
        if len(known) + len(new) > self._remembered:
            known.clear()
            new = used
        if new:
            self._learn(list(new))
        return [
            np.array(self._exact.encode(text, add_special_tokens=False).ids, np.int32)
            if words is None
            else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
            for text, words in zip(texts, split)
        ]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each process."""
    return WordTokenizer(path)
