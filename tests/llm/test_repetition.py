"""Repetition figures against plain counts, over small made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from tillpace.llm.repetition import RepetitionRules, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def later_copies(items):
    """Positions of the items that equal an earlier one."""
    seen = set()
    return [i for i, x in enumerate(items) if x in seen or seen.add(x)]


def expected(text, rules):
    words = WORD.findall(text)
    chars = sum(map(len, words))
    shares = {}
    for n, _ in rules.ngram_shares:
        inside = {i + k for i in later_copies([tuple(words[i:i + n]) for i in range(len(words) - n + 1)]) for k in range(n)}
        shares[n] = sum(len(words[i]) for i in inside) / max(chars, 1)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    line_share = sum(len(w) for i in later_copies(lines) for w in WORD.findall(lines[i])) / max(chars, 1)
    n_symbols = sum(c in "#*$%&|<>" for c in text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < rules.min_words or 100 * len(repeated) > rules.repeat_words_percent * len(words)
    over = any(shares[n] > most for n, most in rules.ngram_shares) or line_share > rules.line_share or n_symbols > rules.symbols_per_word * len(words)
    return n_symbols, max(shares.values()), line_share, not failed and not over


def test_shares_and_verdict_equal_plain_counts():
    rng, rules = random.Random(6), RepetitionRules(min_words=10)
    texts = ["", "\n\n", "é é é é", "one line\none line"]
    for _ in range(300):
        lines = [" ".join(rng.choices([f"wé{k}" for k in range(rng.choice([4, 40, 400]))], k=rng.randrange(8))) + rng.choice(["", "", " #", " <b>"]) for _ in range(12)]
        texts.append("\n".join(rng.choices(lines, k=rng.randrange(1, 12))))
    got = measure(pa.array(texts), rules)
    verdicts = set()
    for i, text in enumerate(texts):
        n_symbols, repeat_share, line_share, kept = expected(text, rules)
        assert (got["n_symbols"][i], got["kept"][i]) == (n_symbols, kept)
        assert (got["repeat_share"][i], got["line_share"][i]) == pytest.approx((repeat_share, line_share))
        verdicts.add(kept)
    assert verdicts == {True, False}
