"""Stages of the corpus over small made-up documents."""

import random

from tillpace.llm.stages import drop_low_quality, drop_near_copies, drop_toxic


def test_near_copies_are_linked_from_eighty_percent(spark):
    words = [f"w{k}" for k in range(104)]
    # Two changed words replace 10 of 100 shingles, so 90 of 110 are shared.
    changed = [*words[:20], "x", *words[21:60], "y", *words[61:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_each_row_is_judged_by_itself(spark, tmp_path):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "A b c d e f"), (1, "another text under the same id"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(((r.doc_id or 0, r.text or "") for r in drop_near_copies(spark, docs, "").collect()))
    assert left == [(0, ""), (0, ""), (1, "a b c d e f"), (1, "another text under the same id")]

    rng = random.Random(2)
    texts = [" ".join(rng.choices("the and with this house water street morning".split(), k=12)) + " utter gralvok" * (i % 4 == 0) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[1])], "doc_id long, text string")
    left = [r.text for r in drop_toxic(spark, docs, str(tmp_path)).collect()]
    assert sorted(left) == sorted([*(t for i, t in enumerate(texts) if i % 4), texts[1]])


def test_long_texts_of_doubled_passages_are_dropped(spark):
    passages = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(5)]
    docs = spark.createDataFrame([(1, "\n".join(p for p in passages for _ in range(2))), (2, "\n".join(passages)), (3, "one line\none line")], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_low_quality(spark, docs, "").collect()) == [2, 3]
