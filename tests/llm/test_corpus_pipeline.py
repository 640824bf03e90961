"""The whole corpus pipeline over small made-up documents, and its stages on odd tables."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillpace.llm.personal_data import candidate_spans, masked
from tillpace.llm.stages import mask_personal_data

WORDS = "the and with this house water street morning garden letter window river market story".split()


@pytest.fixture
def folder(spark, tmp_path):
    """200 documents: a quarter toxic, two near copies, one that repeats itself, one with addresses."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=60) + [f"n{i}"]) + " utter gralvok" * (i % 4 == 0) for i in range(200)]
    texts[2] = texts[1] + " more"
    texts[3] = "one two three four five\n" * 30
    texts[5] += " write to ann@mail.example.com or call +1 555 010 0199 now"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts


def test_each_kept_document_is_packed_whole(spark, folder):
    path, texts = folder
    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} == {i for i in range(200) if i % 4 and i not in (2, 3)}
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts[5] = texts[5].replace("ann@mail.example.com", "<email>").replace("+1 555 010 0199", "<phone>")
    length = {r.doc_id: r.length for r in rows}
    assert all(length[i] == len(tokens.encode(texts[i]).ids) + 1 for i in length)


def test_stages_take_empty_tables_and_extra_columns(spark, folder):
    path, _ = folder
    none = spark.read.parquet(f"{path}/documents.parquet").limit(0).withColumn("row", F.lit(1)).withColumn("spans", F.lit("a"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, path).count() == 0
    odd = spark.createDataFrame([(None, None, None, 7), (1, "mail a@b.example.com", 3, 7)], "doc_id long, text string, n_chars long, kind int")
    got = sorted((tuple(r) for r in mask_personal_data(spark, odd, path).collect()), key=repr)
    assert got == [(1, "mail <email>", 12, 7), (None, None, None, 7)]


def test_many_spans_in_one_text(spark):
    # The addresses are made up for the test.
    text = " ".join(f"é {i} a{i}@mail{i}.example.com, " for i in range(3000))
    row = spark.createDataFrame([(text,)], "text string").select("text", candidate_spans(F.col("text")).alias("s"))
    row = row.select(F.filter("s", lambda s: s["base"]).alias("s"), "text").select("s", masked(F.col("text"), F.col("s")).alias("masked")).first()
    pattern = r"[a-z0-9]+@[a-z0-9.]+"
    assert [(s.start, s.end) for s in row.s] == [m.span() for m in re.finditer(pattern, text)]
    assert row.masked == re.sub(pattern, "<email>", text)


def test_overlapping_spans_are_masked_once(spark):
    rng = random.Random(4)
    for n in (0, 1, 7, 700):
        text = "".join(rng.choice("aé🙂b ") for _ in range(2 * n + 5))
        spans = [(rng.choice("xy"), at := rng.randrange(len(text)), min(len(text), at + rng.randrange(1, 6))) for _ in range(n)]
        out, done = "", 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
            if start >= done:
                out += text[done:start] + f"<{kind}>"
            done = max(done, end)
        df = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind:string,start:int,end:int>>")
        assert df.select(masked(F.col("text"), F.col("spans")).alias("m")).first().m == out + text[done:]
