"""Language of texts and of their words, by a linear-chain conditional random field.

Every word gets a score for each language from its beginning, its end, its letter
trigrams and a lexicon of whole words.  Learned transitions between neighbouring
words hold a language until the words speak against it, so single words that two
languages share don't flicker.  The forward-backward algorithm turns both into the
probability of each language at each word; a document's language is the one with
the highest mean probability.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"

_WIDTH = 32  # most letters of a word; longer runs of letters are cut into several
_WORD = regex.compile(rf"\p{{L}}{{1,{_WIDTH}}}")
_BITS = 16
_REMEMBERED = 100_000
_AT_ONCE = 500  # texts whose words are held together where each text is judged for itself
_ADDED = 8  # models of shares that are added up at once
_FIT = "seen long, total binary"  # stretches that a model saw, and its numbers times these


def _codes(kind: int, *letters: np.ndarray) -> np.ndarray:
    code = np.full(letters[0].shape, kind + 1, np.uint64)
    for c in letters:
        code = (code ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(31)
    return code


def _hashed(kind: int, *letters: np.ndarray) -> np.ndarray:
    return (_codes(kind, *letters) >> np.uint64(64 - _BITS)).astype(np.int64) | 1  # row 0 is left for padding


def word_codes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return _codes(0, *np.array(words, f"U{_WIDTH}").view(np.uint32).reshape(len(words), _WIDTH).T)


class WordSet:
    """A set of words that takes eight bytes for each, as it keeps their sorted hashes.

    Among a million words, another word is taken for one of them once in 10^13 times."""

    def __init__(self, codes: np.ndarray = np.zeros(0, np.uint64)):
        self._sorted = np.unique(codes)

    def has(self, words: list[str]) -> np.ndarray:
        """Whether each word is in the set."""
        place: defaultdict[str, int] = defaultdict()
        place.default_factory = place.__len__
        at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        if not len(self._sorted) or not words:
            return np.zeros(len(words), bool)
        codes = word_codes(list(place))
        nearest = np.minimum(np.searchsorted(self._sorted, codes), len(self._sorted) - 1)
        return (self._sorted[nearest] == codes)[at]

    def issuperset(self, words: Iterable[str]) -> bool:
        return bool(self.has(list(words)).all())


def word_features(words: list[str]) -> np.ndarray:
    """Rows of feature numbers for lower-case words; 0 pads shorter words."""
    codes = np.array(words, f"U{_WIDTH}").view(np.uint32).reshape(len(words), _WIDTH)
    size = np.minimum([len(w) for w in words], _WIDTH)
    codes = np.pad(codes, ((0, 0), (1, 2)))[:, : int(size.max(initial=1)) + 3]
    row = np.arange(len(words))
    first, last = [codes[:, k] for k in (1, 2, 3)], [codes[row, np.maximum(size - k, 0)] for k in (0, 1, 2)]
    rows = np.empty((len(words), codes.shape[1] + 3), np.int32)
    for k, letters in enumerate([codes.T, first[:2], first, last[:2], last]):
        rows[:, k] = _hashed(k, *letters)
    for k in range(codes.shape[1] - 2):
        rows[:, k + 5] = np.where(size > k - 1, _hashed(5, *codes[:, k : k + 3].T), 0) * (size + 2 > k + 2)
    return rows


def forward_backward(scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Label probabilities for words of several sequences laid end to end.

    ``scores`` has a row for each word, ``sizes`` the words of each sequence.  All
    sequences advance together, so the number of steps is that of the longest.
    """
    if not len(scores):
        return scores
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    order = np.argsort(-sizes, kind="stable")
    start = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max())), side="left")
    forward, state = np.empty_like(emit), None
    for t, n in enumerate(active):
        at = start[:n] + t
        state = emit[at] if state is None else emit[at] * (state[:n] @ step)
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    after = np.ones((len(sizes), emit.shape[1]), emit.dtype)
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        at = start[:n] + t
        before = (emit[at] * after[:n]) @ step.T
        forward[at] *= after[:n]
        after[:n] = before / before.sum(1, keepdims=True)
    forward[start[: active[0]]] *= after[: active[0]]
    return forward / forward.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Feature weights and transitions between the languages in ``labels``.

    ``lexicon`` has the words that several training texts use.  A text of which less than
    ``least_identified`` is recognised (see :func:`identified_shares`) is in none of the
    languages; a model that could learn nothing rules out no text."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: WordSet = WordSet()
    least_identified: float = 0.0
    _index: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, init=False, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word; scores of earlier words are remembered."""
        new = list(set(words).difference(self._index))
        if len(self._index) + len(new) > _REMEMBERED:
            self._index, self._scores = {}, []
            new = list(set(words))
        if new:
            known = len(self._index)
            self._index.update(zip(new, range(known, known + len(new))))
            parts = [self._score(new[k : k + 20_000]) for k in range(0, len(new), 20_000)]
            self._scores = [np.concatenate([*self._scores, *parts])]
        return self._scores[0][np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))]

    def _score(self, words: list[str]) -> np.ndarray:
        return sum(self.weights[column] for column in word_features(words).T)

    def probabilities(self, texts: list[list[str]]) -> np.ndarray:
        sizes = np.array([len(words) for words in texts])
        flat = [w for words in texts for w in words]
        if not flat or not self.labels:
            return np.zeros((len(flat), len(self.labels)), np.float32)
        return forward_backward(self.word_scores(flat), self.transitions, sizes)


class _Learner:
    """Weights and transitions that improve with every text, by stochastic gradient steps.

    The texts are cut into stretches of 16 words, the last one padded.  Half of the
    sequences of a step are four stretches in a row, the other half four stretches of
    different texts, which is where the transitions learn how switching looks.
    """

    def __init__(self, labels: list[str], rate: float = 0.3, seed: int = 7):
        self.place = {language: k for k, language in enumerate(labels)}
        self.weights = np.zeros((1 << _BITS, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)
        self.squares, self.moved = np.full_like(self.weights, 1e-3), np.full_like(self.transitions, 1e-3)
        self.rate, self.draw, self.seen = rate, np.random.default_rng(seed), 0

    def learn(self, texts: Iterable[list[str]], languages: list[str], epochs: int) -> None:
        """Go through every word of some texts ``epochs`` times.

        The words of one text at a time are held as strings, those of all texts as numbers."""
        vocabulary: defaultdict[str, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        ids, sizes = array("i"), []
        pad = vocabulary[""]  # a word without features
        for words in texts:
            ids.extend(map(vocabulary.__getitem__, words))
            ids.extend([pad] * (-len(words) % 16))
            sizes.append(-(-len(words) // 16))
        if not ids:
            return
        stretches = np.array(ids, np.int32).reshape(-1, 16)
        gold = np.repeat([self.place[language] for language in languages], sizes)
        features = word_features(list(vocabulary))
        features[pad] = 0
        self.seen += len(stretches)
        for _ in range(epochs):
            rows = np.resize(np.arange(len(stretches)), -(-len(stretches) // 4) * 4).reshape(-1, 4)
            mixed = self.draw.permutation(len(rows))[: len(rows) // 2]
            rows[mixed] = self.draw.permutation(rows[mixed].ravel()).reshape(-1, 4)
            size = min(max(len(rows) // 32, 16), 512)
            for batch in np.array_split(self.draw.permutation(rows), max(1, len(rows) // size)):
                self._step(features, stretches[batch].ravel(), np.repeat(gold[batch].ravel(), 16), len(batch))

    def _step(self, features: np.ndarray, words: np.ndarray, truth: np.ndarray, n: int) -> None:
        distinct, at = np.unique(words, return_inverse=True)
        used = features[distinct]
        used = used[:, used.any(0)]
        scores = sum((self.weights[column] for column in used.T), np.zeros((len(distinct), len(self.place)), np.float32))[at]
        found = forward_backward(scores, self.transitions, np.full(n, 64))
        error = found.copy()
        error[np.arange(len(truth)), truth] -= 1
        by_word = (np.repeat(np.bincount(at, e, len(distinct)), used.shape[1]) for e in error.T)
        gradient = np.stack([np.bincount(used.ravel(), e, 1 << _BITS) for e in by_word], 1) / n
        gradient[0] = 0
        self.squares += gradient**2
        self.weights -= self.rate * gradient / np.sqrt(self.squares)
        pair = (_expected_pairs(scores, self.transitions, found, n) - _pairs(truth, len(self.place), n)) / n
        self.moved += pair**2
        self.transitions -= self.rate * pair / np.sqrt(self.moved)


def _split(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _words(texts: list[str | None]) -> list[list[str]]:
    return [_split(t) for t in texts]


def fit_language_model(texts: list[str], languages: list[str], epochs: int = 4) -> LanguageModel:
    """Fit a model with its lexicon on a few texts of known language; see
    :func:`learn_languages` and :func:`learn_lexicon` for tables."""
    learner = _Learner(sorted(set(languages)))
    words = _words(texts)
    learner.learn(words, languages, epochs)
    used_by = Counter(w for own in words for w in set(own))
    model = LanguageModel(list(learner.place), learner.weights, learner.transitions, WordSet(word_codes([w for w, n in used_by.items() if n > 1])))
    return replace(model, least_identified=float(np.quantile(identified_shares(words, model), 0.05)) / 2)


def _pairs(truth: np.ndarray, k: int, n: int) -> np.ndarray:
    by_row = truth.reshape(n, -1)
    return np.bincount((by_row[:, :-1] * k + by_row[:, 1:]).ravel(), minlength=k * k).reshape(k, k)


def _expected_pairs(scores: np.ndarray, transitions: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """Expected transitions, from each word's probability and its neighbour's evidence."""
    k = found.shape[1]
    by_row, evidence = found.reshape(n, -1, k), np.exp(scores - scores.max(1, keepdims=True)).reshape(n, -1, k)
    pair = by_row[:, :-1, :, None] * np.exp(transitions) * evidence[:, 1:, None, :]
    return (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")


def learn_languages(docs: DataFrame, share: int = 5000) -> LanguageModel:
    """Fit weights and transitions on every labelled document (``doc_id, text, lang``).

    The documents are dealt by their id into shares of about ``share``.  Each task fits a
    model on one of them, and the result is the mean of these models by the words they saw.
    A table of a single share is gone through four times, a larger one once.
    """
    labelled = _labelled(docs)
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    labels, shares = sorted(counts), sum(counts.values()) // share + 1
    epochs = 4 if shares == 1 else 1
    shape = (1 << _BITS) + len(labels), len(labels)  # the transitions follow the weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = _Learner(labels)
        for whole in batches:
            for k in range(0, whole.num_rows, 2000):
                batch = whole.slice(k, 2000)
                learner.learn(map(_split, batch.column(1).to_pylist()), batch.column(0).to_pylist(), epochs)
        if learner.seen:
            total = np.concatenate([learner.weights, learner.transitions]).astype(np.float64) * learner.seen
            yield _fit_row(learner.seen, total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _fit_row(*_sum_fits(batches, shape))

    # In the order of a hash, the languages are mixed and a repeated task learns the same.
    dealt = labelled.repartition(shares, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    fits = dealt.select("lang", "text").mapInArrow(run, _FIT)
    while shares > _ADDED:  # so that no task and not the driver receives many models
        shares = -(-shares // _ADDED)
        fits = fits.repartition(shares).mapInArrow(add, _FIT)
    seen, total = _sum_fits(fits.toArrow().to_batches(), shape)
    mean = (total / max(seen, 1)).astype(np.float32)
    return LanguageModel(labels, mean[: 1 << _BITS], mean[1 << _BITS :])


def _fit_row(seen: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([seen], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["seen", "total"])


def _sum_fits(batches: Iterable[pa.RecordBatch], shape: tuple[int, int]) -> tuple[int, np.ndarray]:
    seen, total = 0, np.zeros(shape)
    for batch in batches:
        for n, values in zip(*batch.columns):
            seen += n.as_py()
            total += np.frombuffer(values.as_buffer()).reshape(shape)
    return seen, total


def _code_counts(used_by: Counter[str]) -> pa.RecordBatch:
    """How many texts use each word, by the words' hashes, which are smaller than the words."""
    codes = word_codes(list(used_by)).view(np.int64)
    return pa.record_batch([pa.array(codes), pa.array(used_by.values(), pa.int64())], names=["code", "texts"])


def learn_lexicon(docs: DataFrame, model: LanguageModel, rarest: float = 1e-5) -> LanguageModel:
    """``model`` with a lexicon and the least share that marks a text as identified, both
    from every labelled document.

    The lexicon has the words that two texts or more use, and at least the share ``rarest``
    of all texts, so its size follows the languages and not the number of texts.  The least
    share is half of what all but one in twenty of the texts reach."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_by: Counter[str] = Counter()
        for whole in batches:
            for k in range(0, whole.num_rows, _AT_ONCE):
                for text in whole.column(0).slice(k, _AT_ONCE).to_pylist():
                    used_by.update(set(_split(text)))
                if len(used_by) > _REMEMBERED:
                    yield _code_counts(used_by)
                    used_by.clear()
        yield _code_counts(used_by)

    texts = _labelled(docs).select("text")
    counts = texts.mapInArrow(count, "code long, texts long").groupBy("code").agg(F.sum("texts").alias("texts"))
    codes = counts.where(F.col("texts") >= max(2, rarest * texts.count())).select("code").toArrow()["code"].to_numpy()
    model = replace(model, lexicon=WordSet(codes.view(np.uint64)))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, _AT_ONCE):
                found = identified_shares(_words(whole.column(0).slice(k, _AT_ONCE).to_pylist()), model)
                yield pa.record_batch([pa.array(found, pa.float64())], names=["share"])

    low = texts.mapInArrow(shares, "share double").approxQuantile("share", [0.05], 0.001)
    return replace(model, least_identified=low[0] / 2 if low else 0.0)


def identified_shares(texts: list[list[str]], model: LanguageModel) -> np.ndarray:
    """How much of each text the model recognises, from 0 to 1.

    The mean, over a text's words, of the likeliest language's probability; a word that
    training did not know counts 0.  Texts that switch between known languages lose
    nothing.  Texts without words have 0."""
    sizes = np.array([len(words) for words in texts], np.int64)
    known = model.lexicon.has([w for words in texts for w in words])
    best = model.probabilities(texts).max(1, initial=0) * known
    return np.bincount(np.repeat(np.arange(len(texts)), sizes), best, len(texts)) / np.maximum(sizes, 1)


def predict_languages(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; ``und`` and 0 for one without a letter."""
    split = _words(texts)
    sizes = np.array([len(words) for words in split], np.int64)
    some = sizes > 0
    names, scores = np.full(len(split), UNDETERMINED, object), np.zeros(len(split))
    if some.any() and model.labels:
        mean = np.add.reduceat(model.probabilities(split), (np.cumsum(sizes) - sizes)[some]) / sizes[some, None]
        names[some], scores[some] = np.array(model.labels, object)[mean.argmax(1)], mean.max(1).clip(0, 1)
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text.

    A text that is null or has no letter is ``und`` with score 0.  Only the text
    is looked at; repeated rows get equal answers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                names, scores = predict_languages(batch.column(1).to_pylist(), model)
                yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, judged_words: int = 10) -> DataFrame:
    """``docs`` without the texts that have no letter or are in none of the model's languages.

    Texts under ``judged_words`` words are too short to rule out and stay, as do texts that
    mix known languages.  Without labels to learn from, all texts with letters stay.
    Repeated rows are judged alike; nulls in other columns don't matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, _AT_ONCE):
                batch = whole.slice(k, _AT_ONCE)
                texts = _words(batch.column(at).to_pylist())
                size = np.array([len(words) for words in texts])
                known = identified_shares(texts, model) >= model.least_identified
                yield batch.filter(pa.array((size > 0) & (known | (size < judged_words))))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)


def language_runs(text: str | None, model: LanguageModel) -> list[tuple[str, int, int]]:
    """Stretches ``(language, start, end)`` of a code-switched text.

    Neighbouring words of one language form a stretch; offsets are code points.
    """
    runs: list[tuple[str, int, int]] = []
    words = list(_WORD.finditer(text or ""))
    best = model.probabilities([[w[0].lower() for w in words]]).argmax(1) if words else []
    for word, k in zip(words, best):
        if runs and runs[-1][0] == model.labels[k]:
            runs[-1] = (*runs[-1][:2], word.end())
        else:
            runs.append((model.labels[k], *word.span()))
    return runs


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def languages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from three quarters of ``documents`` and predict the language of all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
