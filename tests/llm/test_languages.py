"""Language models against plain sums over segmentations; all words are made up."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillpace.llm.languages import PieceIndex, _distinct_words, language_predictions, train

LONGER = ["ab", "ba", "aba", "ßa", "漢字", "漢字漢", "abababababababab", "xx"]
PIECES = [bytes([b]) for b in range(256)] + [p.encode() for p in LONGER]
WORDS = ["a", "abab", "ababababababababa", "qßab", "漢字漢字漢字漢字漢字漢字漢字漢字", "zzz"]


def segmentations(word: bytes):
    if not word:
        yield []
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([i, *rest] for rest in segmentations(word[len(piece):]))


def test_all_segmentations_are_summed():
    p = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattices, word, doc = _distinct_words(pa.array([" ".join(WORDS), None, "1 abab"]), PieceIndex(PIECES))
    got = np.concatenate([x.totals(np.log(p)) for x in lattices])[word]
    assert doc.tolist() == [0] * len(WORDS) + [2]
    for text, found in zip([*WORDS, "abab"], got):
        for k in (0, 1):
            assert found[k] == pytest.approx(math.log(sum(math.prod(p[i, k] for i in s) for s in segmentations(text.encode()))))


def test_learning_steps_use_expected_counts():
    p, words = np.full(len(PIECES), 1 / len(PIECES)), Counter({"abab": 3, "ßab": 1, "漢字漢字": 2})
    for _ in range(2):
        uses = np.full(len(PIECES), 0.01)
        for word, n in words.items():
            ways = list(segmentations(word.encode()))
            chance = np.array([math.prod(p[i] for i in s) for s in ways])
            for s, share in zip(ways, n * chance / chance.sum()):
                np.add.at(uses, s, share)
        p = uses / uses.sum()
    assert train([" ".join(words.elements())], PIECES, rounds=2) == pytest.approx(p)


def test_long_words_without_spaces(spark):
    chars = {"zh": "的一是不了人我在有他", "ja": "のにはをたがでてとし"}
    rows = [(i, "".join(chars[lang][(i * k + k // 7) % 10] for k in range(3000)), lang) for i in range(1, 20) for lang in chars]
    docs = spark.createDataFrame([*rows, (99, "x" * 300_000, None)], "doc_id long, text string, lang string")
    got = language_predictions(docs, docs.where("doc_id < 10")).collect()
    assert len(got) == len(rows) + 1 and all(r.lang == r.lang_pred for r in got if r.lang) and all(0 <= r.score <= 1 for r in got)


def test_copies_are_learned_from_once(spark):
    texts = ["the house and the water", "das haus und das wasser"]
    docs = spark.createDataFrame([(texts[0], "en"), *[(texts[1], "de")] * 50], "text string, lang string")
    once = {(r.text, r.lang_pred, round(r.score, 9)) for r in language_predictions(docs, docs).collect()}
    assert once == {(r.text, r.lang_pred, round(r.score, 9)) for r in language_predictions(docs, docs.distinct()).collect()}
