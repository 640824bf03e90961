"""Scores of the language model against the same model worked out token by token."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tillpace.llm.interpolation import interpolated_scores


def bucket(n):
    return math.frexp(max(n, 0))[1]


def mixture_weights(cases, floor):
    """Expectation-maximisation on the estimates themselves, for each bucket of contexts."""
    weights = {}
    for b, rows in cases.items():
        w = [0.3, 0.6, 0.1] if b else [0, 0.9, 0.1]
        for _ in range(60):
            sums = [1e-3 * x for x in w]
            for pair, word in rows:
                parts = [w[0] * pair, w[1] * word, w[2] * floor]
                sums = [s + x / sum(parts) for s, x in zip(sums, parts)]
            w = [s / sum(sums) for s in sums]
        weights[b] = w
    return weights


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(150):
        at, words = rng.randrange(60), []
        for _ in range(rng.randrange(1, 30)):
            at = (at * 7 + 1) % 60 if rng.random() < 0.6 else int(60 * rng.random() ** 2)
            words.append(vocabulary[at])
        texts.append(words)
    learn = [i % 3 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, " ".join(t), x) for i, (t, x) in enumerate(zip(texts, learn))], "doc_id long, text string, learn boolean").repartition(4)
    tokens = [list(zip([None, *t], [*t, "</s>"])) for t in texts]
    pairs = Counter(p for t, x in zip(tokens, learn) if x for p in t)
    words, total = Counter(), sum(pairs.values())
    for (_, word), n in pairs.items():
        words[word] += n
    before, floor = words | {None: sum(learn)}, 1 / (len(words) + 1)

    # Each token is left out of the counts that predict it.
    cases = defaultdict(list)
    for t, x in zip(tokens, learn):
        for c, w in t if x else ():
            cases[bucket(before[c] - 1)].append(((pairs[c, w] - 1) / max(before[c] - 1, 1), (words[w] - 1) / (total - 1)))
    weights = mixture_weights(cases, floor)

    got = {r.doc_id: r.score for r in interpolated_scores(docs).collect()}
    for i, t in enumerate(tokens):
        score = 0.0
        for c, w in t:
            a, b, rest = weights[bucket(before.get(c, 0))]
            score += math.log10(a * pairs[c, w] / before[c] + b * words[w] / total + rest * floor)
        assert got[i] == pytest.approx(score, rel=0.01)

    # Many small batches, whose questions are merged and divided in four steps of two bits.
    again = interpolated_scores(docs, batch_bytes=200, part_keys=10, step_bits=2)
    assert {r.doc_id: r.score for r in again.collect()} == pytest.approx(got)
