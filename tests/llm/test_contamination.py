"""Benchmark passages in documents against comparing all windows, over made-up texts."""

import random
import re

from pyspark.sql import functions as F

from tillpace.llm.contamination import contamination, without_contaminated, words_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=10):
    """(words, words hit, longest match with each item)."""
    own, hit, found = words(text), set(), {}
    for item_id, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            for k in range(len(own) - size + 1):
                if own[k:k + size] == theirs[i:i + size]:
                    hit |= set(range(k, k + size))
                    n = size
                    while n + i < len(theirs) and n + k < len(own) and own[k + n] == theirs[i + n] and size == window:
                        n += 1
                    found[item_id] = max(n, found.get(item_id, 0))
    return len(own), len(hit), found


def test_passages_equal_those_of_comparing_all_windows(spark):
    rng = random.Random(8)
    draw = lambda n: [rng.choice(["the", "a", "Ünï", "of", "x1"]) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([1, 3, 9, 10, 25])) + [f"w{i}"])) for i in range(30)]
    items += [(50, items[4][1]), (51, ""), (52, None), (53, " .,! "), items[3], (54, "w2 w2 w2 w2 w2 w2 w2 w2 w2 w2 w2 w2")]
    docs = [None, "", "?! \n", "w2 " * 40, "the " * 3000]
    for _ in range(60):
        text = draw(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            own = words(rng.choice(items)[1])
            text[rng.randrange(len(text) + 1):0] = own[rng.randrange(len(own) + 1):]
        docs.append(rng.choice([" ", ", ", "\n- "]).join(text).upper())
    df = spark.createDataFrame([*enumerate(docs)], "doc_id long, text string").withColumn("hits", F.lit("a")).repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    for size in (8 << 20, 600):
        rows = contamination(df, tests, part_bytes=size).select("row.doc_id", "n_words", words_hit(F.col("hits")).alias("n_hit"), "matches").collect()
        assert len(rows) == len(docs)
        for r in rows:
            got = {}
            for m in r.matches:
                item = words(dict(items)[int(m.item_id)])
                assert words(docs[r.doc_id])[m.word:m.word + m.words] == item[m.item_word:m.item_word + m.words]
                got[int(m.item_id)] = m.words
            assert (r.n_words, r.n_hit, got) == plain(docs[r.doc_id], items)
    clean = {r.doc_id for r in without_contaminated(df, tests).collect()}
    assert clean == {i for i, text in enumerate(docs) if not plain(text, items)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    tests = docs.withColumnRenamed("doc_id", "item_id")
    assert [len(r.matches) for r in contamination(docs, tests.limit(0)).collect()] == [0]
    assert contamination(docs.limit(0), tests).count() == 0
