"""The whole way from documents to packed sequences, and what its stages keep."""

from __future__ import annotations

import pickle
import random

import pytest

import corpus_pipeline
from oddslab.llm import exact_dedup, language, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Made-up sentences of two languages, from common words.
ENGLISH = "the of and to in is that it was for on with as his they at be this from have or by one had not but what all were when".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def _texts(count: int = 60, seed: int = 2) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    pick = [(ENGLISH, "en"), (GERMAN, "de")]
    return [(" ".join(draw.choices(words, k=draw.randint(60, 90))), lang) for words, lang in (pick[k % 2] for k in range(count))]


def _documents(spark, labelled: bool):
    rows = [(k, t, lang if labelled else None, "s", len(t)) for k, (t, lang) in enumerate(_texts())]
    rows += rows[:4]  # delivered twice
    rows += [(100, rows[0][1], None, None, None), (100, " ".join(ENGLISH[::3]), None, None, None)]
    rows += [(200, None, None, None, None), (201, "½ ² 7", None, None, None), (None, rows[5][1], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_packs_each_clean_text_once(spark, tmp_path, labelled):
    _documents(spark, labelled).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The text of document 0 is also that of 100, which has the larger id; 200 and 201 have no letters.
    assert sorted(r.doc_id for r in packed) == [*range(1, 60), 100, 100]


def test_rows_of_an_id_with_two_texts_are_judged_apart(spark):
    some = _documents(spark, True).where("doc_id = 100 or doc_id = 0")
    kept = [(r.doc_id, r.text) for r in exact_dedup.drop_exact_copies(some).collect()]
    assert sorted(kept) == sorted([(100, _texts()[0][0]), (100, " ".join(ENGLISH[::3]))])


def test_texts_of_no_known_language_go(spark):
    draw = random.Random(9)
    # Random letters, made up for the test.
    noise = " ".join("".join(draw.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(80))
    mixed = " ".join(t for t, _ in _texts()[:2])
    model = language.fit_language_model(*map(list, zip(*_texts(200))))
    docs = spark.createDataFrame([(1, noise, "x", None, 1), (2, mixed, "x", None, 1), (3, "two words", "x", None, 1), (4, "½ ²", "x", None, 1)], SCHEMA)
    assert sorted(r.doc_id for r in language.keep_identified(docs, model).collect()) == [2, 3]
    assert language.predict_languages(["½ ²", None, "x" * 500], model)[0].tolist()[:2] == ["und", "und"]


def test_languages_are_learned_from_every_document(spark):
    # Made-up words, each used by two of 2,400 short texts alone.
    texts = [(k, f"{t[:30]} {''.join(chr(97 + int(d)) for d in str(10_000 + k // 2))}q", lang) for k, (t, lang) in enumerate(_texts(2400))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.learn_lexicon(docs, language.learn_languages(docs))
    assert model.lexicon.issuperset(t.split()[-1] for _, t, _ in texts)
    words = [t.split()[-1] for _, t, _ in texts]
    assert (model.word_scores(words) != 0).any(1).all()


def test_every_letter_of_a_text_without_blanks_counts():
    model = language.fit_language_model(*map(list, zip(*_texts(200))))
    german = "".join(w for t, lang in _texts(40, 5) if lang == "de" for w in t.split())
    whole = "thethe" * 3 + german + "thethe" * 3
    assert language.predict_languages([whole], model)[0][0] == "de"


def test_quality_without_labels_leaves_the_base_rules(spark):
    judged = quality.judge_quality(_documents(spark, False)).collect()
    assert all(r.kept != r.base_failed for r in judged) and sum(r.kept for r in judged) >= 60


def test_a_lexicon_takes_few_bytes_for_each_word():
    # Made-up words, each used by two texts.
    words = ["".join(chr(97 + int(d)) for d in str(10**12 + 7919 * k)) for k in range(5000)]
    texts = [" ".join(words[k : k + 100]) for k in range(0, 5000, 100)] * 2
    model = language.fit_language_model(texts, ["en", "de"] * 50, epochs=1)
    assert model.lexicon.issuperset(words) and not model.lexicon.issuperset(["other"])
    assert len(pickle.dumps(model.lexicon)) < 9 * len(words)
