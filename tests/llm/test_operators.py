"""Text operators against plain versions of the same rules, over small made-up rows."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpace.llm.hashed_search import nearest_vectors
from tillpace.llm.interpolation import interpolated_scores
from tillpace.llm.languages import language_predictions
from tillpace.llm.packing import pack_documents, plan_sequences
from tillpace.llm.personal_data import candidate_spans, masked, personal_data, span_list
from tillpace.llm.pieces import piece_digests
from tillpace.llm.repetition import repetition_quality
from tillpace.llm.sharding import ring_shards
from tillpace.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Personal data and credentials in these texts are invented.
ODD = [None, "", " \n\t", "a", "Ünï  cödé　x", "same line\nsame line\n\nsame line", "▁ marks ▁▁ and  spaces ", "<|endoftext|> \x00 \x7f 🙂", "word " * 9000, "x" * 70000,
       "mail a..b_c@d-e.example.com_f@g.h now", "ips 1.2.3.4.5 and 300.1.1.1 and 010.0.0.1", "card 4111 1111-1111 1111, not 4111111111111112", "call +1 (555) 010-0199 or +12"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "a", 1.5) for i, t in enumerate(ODD)] + [(3, "a", None, None), (None, "no id", "b", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, shard double").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repetition_figures(odd):
    rows = by_id(repetition_quality(odd))
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.shard == (1.5 if i != 3 else r.shard) and not (r.kept and r.base_failed)


def test_pieces_equal_the_library(odd):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = by_id(piece_digests(odd))
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_packing_keeps_every_token_once(odd):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), size=64).collect()
    for i, text in enumerate(ODD):
        ids = [*tokens.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start:r.start + r.length])) for r in parts)
        assert sum(r.length for r in parts) == len(ids) and all(r.length == 64 for r in parts[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_exact_fillings_come_first():
    plan = plan_sequences({60: 3, 40: 3, 50: 2, 20: 3, 30: 1, 10: 2, 100: 2}, 100)
    assert sum(n for _, n in plan) == -(-(180 + 120 + 100 + 60 + 30 + 20 + 200) // 100)


def test_shards_are_even_and_most_rows_stay(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(1).alias("slot"))
    few, more = (by_id(ring_shards(docs, shards=n)) for n in (10, 11))
    for rows, n in ((few, 10), (more, 11)):
        slots = {}
        for r in rows.values():
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == n
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(few[i].shard == more[i].shard for i in few) > 0.6 * len(few)


def test_personal_data_spans(odd):
    def found(text):
        out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            d = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0:
                out.append(("card", m))
        out += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
        return ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in out)

    rows = personal_data(odd, ["doc_id", "text"])
    base = F.filter("spans", lambda s: s["base"])
    got = rows.select("row.doc_id", span_list(base).alias("spans"), masked(F.col("row.text"), base).alias("masked"))
    got = by_id(got)
    for i, text in enumerate(ODD):
        assert got[i].spans == found(text or "")
    assert got[13].masked == "call <phone> or +12" and got[0].masked is None and got[3].masked == "a"


def test_long_secrets_are_masked_to_their_end(spark):
    # The token is made up for the test.
    text = "token=" + "aB3.x_9-" * 100
    rows = spark.createDataFrame([(text + ", then more",)], "text string").withColumn("spans", F.filter(candidate_spans(F.col("text")), lambda s: s["kind"] == "secret"))
    assert [r.masked for r in rows.select(masked(F.col("text"), F.col("spans")).alias("masked")).collect()] == ["<secret>, then more"]


def test_probabilities(odd):
    docs = odd.withColumn("learn", F.col("doc_id") % 3 != 0)
    rows = [(r.doc_id, [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), "</s>"], r.learn) for r in docs.collect()]
    counts = Counter(w for _, words, learn in rows if learn for w in words)
    total, got = sum(counts.values()), by_id(interpolated_scores(docs))
    for i, words, _ in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base) and -math.inf < got[i].score < 0


def test_languages_and_toxicity_learn_from_examples(spark, odd):
    rng = random.Random(2)
    words = {"en": "the and with this house water street morning".split(), "de": "der und nicht haus wasser straße morgen ist".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)) + (" utter gralvok" if i % 4 == 0 else ""), lang, int(i % 4 == 0)) for i in range(200) for lang in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen = language_predictions(docs, docs.where("doc_id < 100")).where("doc_id >= 100")
    assert seen.where("lang = lang_pred").count() == 100
    assert {by_id(language_predictions(odd, docs))[i].lang_pred for i in (0, 1, 2)} == {"und"}
    scores = toxicity_scores(docs, docs.where("doc_id < 100").select("doc_id", "toxic")).join(docs, "doc_id")
    assert scores.where("toxic != predicted").count() == 0
    assert toxicity_scores(odd, docs.select("doc_id", "toxic").limit(0)).where("score between 0 and 1").count() == odd.count()


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(8, 16))[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 16)) * 0.7
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9020, [math.nan] * 16), (9040, [None] * 16), (9060, [1.0])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    true = {(i, j) for i in range(0, 3000, 20) for j in np.argsort(-scores[i], kind="stable")[:20].tolist()}
    assert len(got) == len(true) and len(found & true) > 0.9 * len(true)
    # Of equal vectors, those with the smaller ids come first.
    copies = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 100 and 100 < r.vec_id < 140]
    assert copies == list(range(101, 101 + len(copies)))


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0 + i / 100, 0.5]) for i in range(40)]
    df = spark.createDataFrame(rows + rows[:25] + rows[:1], "vec_id long, embedding array<double>")
    got = [(r["rank"], r.vec_id) for r in nearest_vectors(df, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(k, 40 - k) for k in range(1, 21)]


def test_empty_tables(odd):
    none = odd.where("false")
    learn = none.withColumn("learn", F.lit(True))
    for df in (repetition_quality(none), piece_digests(none), pack_documents(none), ring_shards(none), personal_data(none, ["doc_id"]), interpolated_scores(learn),
               toxicity_scores(none, none.select("doc_id", F.lit(1).alias("toxic"))), language_predictions(none, none.withColumn("lang", F.lit("en")))):
        assert df.count() == 0
    assert nearest_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array("shard").alias("embedding")), F.lit(True)).count() == 0
