"""Operators on texts against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddslab.llm import exact_dedup, language, packing, personal_data, pieces, quality, repeats, similarity_join
from oddslab.storage import new_run_dir

SCHEMA = "doc_id long, text string, lang string, spans int, size int"
WORDS = "the of and river stone light under a window seven green carry paper north slow".split()


def _documents(seed: int = 3) -> list[tuple]:
    """Made-up texts: random words, copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 200))) for _ in range(40)]
    passage = " ".join(draw.choices(WORDS, k=60))
    texts += [f"{draw.random()} {passage} {draw.random()}" for _ in range(5)]
    texts += texts[:6] + [t + " end" for t in texts[6:12]]
    texts += [None, "", " \n\t ", "x", "é" * 500, "ab" * 400, "日本語 テキスト", "a\x01b <|endoftext|>", "word " * 9000]
    return [(k * 7 - 20, t, "en", 1, 2) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_match_sql(docs, rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(docs, fan_in=2).collect())) == sorted(expected)
    kept = {r["doc_id"] for r in exact_dedup.drop_exact_copies(docs).collect()}
    assert kept == {r[0] for r in expected if r[3]}


def test_personal_data_spans_match_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = re.sub(r"\D", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    draw = random.Random(5)
    for _ in range(3000):  # made-up character salad, dense in candidates
        text = "".join(draw.choices("0123456789..--  ++@@ab()é", k=60)) + draw.choice(["4111 1111 1111 1111", "4012-8888-8888-1881", "1.2.3.4.5.6.7.8"])
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        found = [s for s in personal_data.find_spans(text) if s[0] in patterns]
        assert sorted(found) == sorted(expected), text


def test_personal_data_adds_announced_identifiers(spark):
    # made-up identifiers
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account number 12345678, tel:+44-20-555-0100, http://ann:pw@example.com/x"
    assert [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "account"] == ["GB82 WEST 1234 5698 7654 32", "12345678"]
    assert sum(k == "address" for k, *_ in personal_data.find_spans(text)) == 2
    table = spark.createDataFrame([(1, "write to a.b@example.org now"), (2, None)], "spans int, text string")
    assert [tuple(r) for r in personal_data.mask_personal_data(table).collect()] == [(1, "write to <EMAIL> now"), (2, None)]


def test_packing_keeps_ids_and_fills_sequences(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_file(path), {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected |= {(doc_id, k): ids[k * 512 : k * 512 + 512] for k in range(-(-len(ids) // 512))}
    packed = packing.pack_documents(docs, path, 512).collect()
    assert {(r["doc_id"], r["piece"]): r["ids"] for r in packed} == expected and len(packed) == len(expected)
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and r["start"] == 512 * r["piece"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 512
    report = packing.packed_report(docs, path, 512).collect()
    assert all(r["ids_crc32"] == zlib.crc32(np.array(expected[r["doc_id"], r["piece"]], "<u4").tobytes()) for r in report)


def test_small_groups_exchange_until_little_is_left_open(spark):
    draw = random.Random(4)  # made-up lengths
    lengths = [min(512, int(draw.expovariate(1 / 90)) + 1) for _ in range(6000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    placed = packing.place_pieces(pieces, 512, group_size=200).collect()
    assert sorted(r["piece_id"] for r in placed) == list(range(6000))
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += lengths[r["piece_id"]]
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(lengths) // 512) + 1


def test_merged_runs_match_a_count(spark):
    draw = random.Random(2)  # made-up digests; one of them has a third of all entries
    rows = [(k if k % 50 else None, "00" * 8 if k % 3 == 0 else f"{draw.randrange(300):016x}") for k in range(20_000)]
    table = spark.createDataFrame(rows, "id long, digest string")
    for largest, pick in ((True, max), (False, min)):
        found = exact_dedup.copy_groups(table, "id", ["digest"], fan_in=2, largest=largest).collect()
        groups = {}
        for own, digest in rows:
            groups.setdefault(digest, []).append(own)
        assert len(found) == len(rows)
        for r in found:
            group = groups[r["digest"]]
            assert (r["keep_id"], r["group_size"]) == (pick(i for i in group if i is not None), len(group))


def test_bin_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        bins, offsets, fill = packing.best_fit_decreasing(lengths, 100)
        assert packing.bin_lower_bound(lengths, 100) <= len(fill) and fill.max() <= 100
        assert (np.bincount(bins, lengths) == fill).all()
    assert packing.bin_lower_bound(np.full(7, 51), 100) == 7


def test_quality_counts_match_brute_force(docs, rows):
    found = _by_id(quality.judge_quality(docs))
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.js_distance(np.array([1, 0]), np.array([0, 2])) == 1 and quality.js_distance(np.array([1, 3]), np.array([2, 6])) == 0


def test_quality_drops_texts_without_common_words(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    references = quality.language_references(docs)
    words = [w for r in docs.where("lang = 'en'").collect() for w in (r["text"] or "").split() if w.islower()]
    rare = sorted(set(words).difference(*(common for _, common in references.values())))
    draw = random.Random(4)  # made-up texts: random letters, word lists, and words as frequent as in the documents
    noise = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(500)) for _ in range(5)]
    lists = [" ".join(draw.sample(rare, min(len(rare), 300))) for _ in range(5)]
    clean = [" ".join(draw.choices(words, k=n)) for n in (60, 100, 500) for _ in range(10)]
    rows = [(-1 - k, text, None) for k, text in enumerate(noise + lists + clean)]
    found = _by_id(quality.judge_quality(docs.unionByName(spark.createDataFrame(rows, docs.schema))).where("doc_id < 0"))
    assert [found[-1 - k]["kept"] for k in range(len(rows))] == [False] * 10 + [True] * 30


@pytest.mark.parametrize("percent", [80, 50])
def test_similar_texts_match_brute_force(docs, rows, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {a: {b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} for a in sets}
    classes = {}
    for a in sets:
        todo, seen = [a], {a}
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        classes[a] = frozenset(seen)
    found = _by_id(similarity_join.similar_texts(docs, percent / 100, bucket_size=4))
    assert {a: r["n_links"] for a, r in found.items()} == {a: len(b) for a, b in linked.items()}
    assert all(found[a]["class_id"] in c and len({found[b]["class_id"] for b in c}) == 1 for a, c in classes.items())


def test_similar_texts_meet_in_deeply_split_buckets(spark):
    draw = random.Random(11)  # made-up contracts: each takes 40 of 100 standard clauses, its near copy exchanges four
    clauses = [" ".join(f"w{draw.getrandbits(40)}" for _ in range(4)) for _ in range(100)]
    rows = []
    for pair in range(600):
        order = draw.sample(range(100), 100)
        for side, chosen in enumerate((order[:40], order[4:44])):
            rows.append((2 * pair + side, "\n".join(clauses[k] + " ." * 4 for k in sorted(chosen))))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = similarity_join._signatures(table, 5).cache()
    buckets, _ = similarity_join._repeated_buckets(table, sets, 5, 0.8, 0.9999, 2, new_run_dir(spark, "buckets"))
    met, early = {}, {}
    for r in buckets.collect():
        met.setdefault(r["doc_id"], set()).add(r["node"])
        early.setdefault(r["doc_id"], set()).update([r["node"]] if r["run"] < 10 else [])

    def parted(nodes: dict) -> list[int]:
        return [k for k in range(0, len(rows), 2) if not nodes.get(k, set()) & nodes.get(k + 1, set())]

    assert parted(early) and not parted(met), (parted(early), parted(met))


def test_repeats_match_brute_force(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    counts = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    for found in (_by_id(repeats.remove_repeats(docs)),):
        for doc_id, text in texts.items():
            gone = bytearray(len(text))
            for k in range(len(text) - 199):
                if counts[text[k : k + 200]] > 1:
                    gone[k : k + 200] = b"\1" * 200
            assert found[doc_id]["kept"] == bytes(c for c, g in zip(text, gone) if not g)
            assert found[doc_id]["n_spans"] == len(re.findall(b"\1+", gone))


def test_crowded_anchors_give_the_same_spans(spark, docs):
    texts = docs.selectExpr("doc_id", "cast(coalesce(text, '') as binary) text")
    covered = []
    for most in (20_000, 1):
        spans = repeats.repeated_spans(texts, 200, surroundings_in_task=most).collect()
        covered.append({(r["doc_id"], k) for r in spans for k in range(r["start"], r["end"])})
    sizes = {r["doc_id"]: len(r["text"]) for r in texts.collect()}
    inside = [{(d, k) for d, k in c if k < sizes[d]} for c in covered]
    assert inside[0] == inside[1] and inside[0]


def test_pieces_equal_the_library_and_decode_exactly(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = _by_id(pieces.decode_pieces(pieces.encode_pieces(docs, path), path))
    for doc_id, text, *_ in rows:
        assert found[doc_id]["ids"] == library.encode(text or "") and found[doc_id]["text"] == (text or "")


def test_language_of_held_out_documents(spark, sf_mid):
    labelled = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = language.languages_at(spark, sf_mid).join(labelled, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)


def test_language_without_letters_and_forward_backward():
    model = language.fit_language_model(["the house and the river " * 20, "das haus und der fluss " * 20], ["en", "de"])
    assert language.predict_languages([None, "", "12 !"], model)[0].tolist() == ["und"] * 3
    assert [r[0] for r in language.language_runs("the house and the river das haus und der fluss", model)] == ["en", "de"]
    draw = np.random.default_rng(2)
    scores, moves = draw.normal(size=(4, 3)), draw.normal(size=(3, 3))
    paths = {p: np.exp(sum(scores[k, s] for k, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in np.ndindex(3, 3, 3, 3)}
    expected = [[sum(v for p, v in paths.items() if p[k] == s) / sum(paths.values()) for s in range(3)] for k in range(4)]
    assert np.allclose(language.forward_backward(scores, moves, np.array([4])), expected)


def test_languages_learned_from_many_shares(spark):
    # Made-up texts; each has a word of its own, which is not for the lexicon.
    texts = [("en", "the house and the river"), ("de", "das haus und der fluss")]
    rows = [(k, *texts[k % 2]) for k in range(60)]
    docs = spark.createDataFrame([(k, lang, f"{text} own{'abcdefghij'[k % 10]}{'uvwxyz'[k // 10]}") for k, lang, text in rows], "doc_id long, lang string, text string")
    model = language.learn_languages(docs, share=3)
    dealt = docs.repartition(21, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").withColumn("share", F.spark_partition_id())
    shares = {}
    for row in dealt.collect():
        shares.setdefault(row["share"], []).append(row)
    fits = []
    for own in shares.values():
        fits.append(language._Learner(["de", "en"]))
        fits[-1].learn([language._split(r["text"]) for r in own], [r["lang"] for r in own], 1)
    seen = [fit.seen for fit in fits]
    assert len(fits) > 8
    assert np.allclose(model.weights, np.average([fit.weights for fit in fits], 0, seen), atol=1e-6)
    assert np.allclose(model.transitions, np.average([fit.transitions for fit in fits], 0, seen), atol=1e-6)
    lexicon = language.learn_lexicon(docs, model).lexicon
    assert lexicon.has(["house", "haus", "the", "ownau", "river", "other"]).tolist() == [True, True, True, False, True, False]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for operator in (
        exact_dedup.exact_copies,
        personal_data.personal_data,
        quality.judge_quality,
        similarity_join.similar_texts,
        repeats.remove_repeats,
        lambda d: packing.pack_documents(d, path),
        lambda d: language.identify_languages(d, language.learn_languages(d)),
    ):
        assert operator(empty).collect() == []


def test_digest_of_reports(docs):
    digest = hashlib.sha256(b"").hexdigest()
    assert _by_id(exact_dedup.exact_copies(docs.where("text is null")))[docs.where("text is null").first()["doc_id"]]["text_sha256"] == digest
