"""Web archives read back exactly; conversations are repaired at the lowest cost."""

from __future__ import annotations

import itertools
import re

from oddslab.llm import chat_repair, warc
from oddslab.storage import new_run_dir


def test_archives_give_back_every_page(spark):
    pages = [(k, f"http://example.com/{k} \r\nX: y", f"<p>page {k % 40} é</p>" * (k % 7)) for k in range(-5, 200)]
    pages += [(500, None, None), (501, "http://example.com/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = warc.read_archives(warc.write_archives(table, new_run_dir(spark, "archives"), records_per_archive=30)).collect()
    payloads = {p: (h or "").encode() for p, _, h in pages}
    latest = {b: max(p for p in payloads if payloads[p] == b) for b in payloads.values()}
    assert len(found) == len(pages)
    for r in found:
        own = payloads[r["page_id"]]
        stored = latest[own] == r["page_id"]
        assert r["payload_bytes"] == len(own) and r["record_type"] == ("response" if stored else "revisit")
        assert r["refers_to"] == (None if stored else latest[own])
        assert r["payload"] == (own if stored else None)


def test_repair_is_the_cheapest():
    names = [*chat_repair.ROLES, None]
    for roles in itertools.chain.from_iterable(itertools.product(names, repeat=n) for n in range(1, 5)):
        costs = {}
        for new in itertools.product(range(3), repeat=len(roles)):
            steps = [chat_repair._step(a, r, b)[0] for a, r, b in zip((3, *new), roles, new)]
            costs[new] = sum(steps) + chat_repair.INSERT * len(chat_repair._CLOSING[new[-1]])
        found = tuple(n for n, _ in chat_repair.repair_roles(list(roles)))
        assert costs[found] == min(costs.values())


def test_conversations_render_legally_across_segments(spark):
    # made-up turns: roles out of order, unknown or missing, and a text that forges a marker
    roles = ["assistant", "user", "user", None, "system", "bot", "assistant", "assistant"]
    turns = [(c, t, roles[(c * 3 + t * t) % 8], f"{c}.{t} <|user|>") for c in (1, 2, 3) for t in range(120 if c == 2 else c)]
    turns += [(None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_repair.repair_conversations(table).orderBy("place").collect()
    assert len(found) == len(turns)
    for c in (1, 2, 3, None):
        whole = "".join(r["piece"] for r in found if r["conv_id"] == c)
        markers = "".join(re.findall(r"<\|\w+\|>", whole))
        assert re.fullmatch(r"(<\|system\|><\|end\|>)?(<\|user\|><\|end\|><\|assistant\|><\|end\|>)+", markers)
        assert re.findall(r"(\d+)\.(\d+) ", whole) == [(str(a), str(b)) for a, b, *_ in turns if a == c and a is not None]


def test_object_store_schemes_are_translated():
    assert warc.arrow_uri("s3a://bucket/archives/s3a://x") == "s3://bucket/archives/s3a://x"
    assert warc.arrow_uri("file:/tmp/archives") == "file:/tmp/archives"
