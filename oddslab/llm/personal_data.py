"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs before
a digit, junctions between digits, address schemes and words that announce an
identifier.  From each anchor a small parser expands to the boundaries of the
candidate and validates it.  Everything between anchors is skipped.

Kinds: ``email``, ``ip`` (four parts, each at most 255), ``card`` (14 to 19
digits that pass the Luhn check) and ``phone`` (international, 10 to 15 digits)
are the base kinds.  ``address`` is a contact or log-in address with a scheme
(``tel:``, ``sip:``, ``xmpp:``, or a web address that carries a user name), and
``account`` an identifier after a cue such as "IBAN" or "account number".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

#: Schemes whose whole target is a contact, and schemes that may carry a log-in.
_CONTACT_SCHEMES = ("tel:", "sip:", "sips:", "xmpp:")
_WEB_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
_CONTACT = re.compile(r"\+?[0-9][0-9().-]{5,18}[0-9]|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s@/]*)?@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?(?:/[^\s<>\"]*)?")

#: Words that announce an identifier, in lower case.
_CUES = ("iban", "account number", "account no", "account", "acct", "passport number", "passport no", "passport", "ssn", "social security number")
_AFTER_CUE = re.compile(r"\.?(?: is)?[ :#=]{1,3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
_IDENTIFIER = re.compile(r"[A-Z]{0,3}[0-9](?:-?[0-9]){5,17}")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for a in "0123456789":
        found.add_word(f"+{a}", ("phone", 2))
        for b in "0123456789":
            found.add_word(f"{a}.{b}", ("ip", 3))
            found.add_word(f"{a}{b}", ("card", 2))
            found.add_word(f"{a} {b}", ("card", 3))
            found.add_word(f"{a}-{b}", ("card", 3))
    for kind, words in (("contact", _CONTACT_SCHEMES), ("login", _WEB_SCHEMES), ("account", _CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize(), word.title()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban_end(text: str, at: int) -> int | None:
    """End of the longest valid IBAN that starts at ``at``."""
    m = _IBAN.match(text, at)
    while m:
        code = m[0].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return m.end()
        m = _IBAN.match(text, at, m.end() - 1)
    return None


def _account(text: str, at: int) -> tuple[int, int] | None:
    gap = _AFTER_CUE.match(text, at)
    if not gap:
        return None
    start = gap.end()
    end = _iban_end(text, start)
    if end is None:
        m = _SSN.match(text, start) or _IDENTIFIER.match(text, start)
        end = m.end() if m else None
    if end is None or end < len(text) and text[end].isalnum():
        return None
    return start, end


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of a text, by start and then kind.

    Offsets are code points, the end exclusive.  Matches of one kind never
    overlap; the leftmost wins, and one that fails its check is dropped.  Spans of
    different kinds may overlap.  A null or empty text has none.
    """
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(("email", "ip", "card", "phone", "contact", "login", "account"), 0)
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if at < done[kind]:
            continue
        if kind == "email":
            m = _DOMAIN.match(text, last + 1)
            start = at
            while m and start > done[kind] and text[start - 1] in _LOCAL:
                start -= 1
            if m and start < at:
                spans.append(("email", start, m.end()))
                done[kind] = m.end()
        elif kind == "ip":
            while at > done[kind] and text[at - 1] in "0123456789":
                at -= 1
            chain = _DOTTED.match(text, at)
            parts = chain[0].split(".")
            for k in range(0, len(parts) - 3, 4):
                four = parts[k : k + 4]
                start, at = at, at + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                    spans.append(("ip", start, at))
                at += 1
            done[kind] = chain.end()
        elif kind == "card":
            m = _CARD.match(text, at)
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", at, m.end()))
            done[kind] = m.end()
        elif kind == "phone":
            if m := _PHONE.match(text, at):
                if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    spans.append(("phone", at, m.end()))
                done[kind] = m.end()
        elif at == 0 or not text[at - 1].isalnum():
            if kind == "account":
                if found := _account(text, last + 1):
                    spans.append(("account", *found))
                    done[kind] = found[1]
            elif m := (_CONTACT if kind == "contact" else _LOGIN).match(text, last + 1):
                spans.append(("address", at, m.end()))
                done["contact"] = done["login"] = m.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += (text[at:start], f"<{kind.upper()}>")
        at = max(at, end)
    return "".join((*out, text[at:]))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``, one row for each row of ``docs``.

    Whole texts are searched.  Null and empty texts have no spans; repeated rows
    are reported each; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, _ARROW_SPANS)], names=["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, spans {SPANS_TYPE}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets.

    Overlapping spans become one placeholder, named for the first.  A null text
    stays null; the other columns are unchanged.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            clean = pa.array([_mask(t, find_spans(t)) if t else t for t in texts], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    at = docs.columns.index("text")
    return docs.mapInArrow(mask, docs.schema)


def personal_data_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by base kind and a digest of the spans, for all ``documents``."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
