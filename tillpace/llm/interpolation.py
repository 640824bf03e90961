"""Scores of texts by a word bigram model with deleted interpolation.

Maximum-likelihood estimates of two, one and no words are mixed with weights that depend
on how often the context was seen. The weights come from expectation-maximisation, in which
every training token is held out of the counts that predict it.

Batches of texts travel as packed arrays: a batch asks once for each of its distinct words
and word pairs, whose counts over the whole corpus are summed by ranges of their hashes. In
a large corpus the ranges are divided in steps: many batches' questions about a wide range
become one before it is divided further, so that rows grow with the corpus, not its square.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.llm.blocks import TextBlock, join_hashes, pieces, stored

BATCH_BYTES = 6 << 20
PART_KEYS = 1 << 19  # keys summed in one task, about
STEP_BITS = 10  # a question is divided into 1,024 ranges at most
END, START = np.uint64(0x1F0E5B3D2C4A6978), np.uint64(0x7A6B5C4D3E2F1001)
GRID = 4  # steps an octave in which probabilities are tallied for learning weights
_ZSTD = pa.Codec("zstd", 1)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes, all lowest bytes first."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def opened(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_ZSTD.decompress(data[8:], size, asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _batches(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """One row for each batch of texts: its documents, distinct words and token sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in pieces(batch["text"], batch_bytes):
                block = TextBlock.of(batch["text"].slice(at, to - at)).lowered()
                starts, ends, doc = block.words()
                sizes = np.bincount(doc, minlength=len(block)) + 1
                last = np.cumsum(sizes) - 1
                tokens = np.full(sizes.sum(), END, np.uint64)
                tokens[np.setdiff1d(np.arange(len(tokens)), last, assume_unique=True)] = block.hashes(starts, ends)
                words, index = np.unique(tokens, return_inverse=True)
                row = {"batch": int.from_bytes(os.urandom(7), "little"), "ids": batch["doc_id"].slice(at, to - at).to_pylist(), "learn": batch["learn"].slice(at, to - at).to_pylist(),
                       "sizes": sizes.tolist(), "words": packed(np.diff(words, prepend=np.uint64(0))), "tokens": packed(index), "n": len(tokens)}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary()), ("n", pa.int64())])
    return docs.mapInArrow(run, "batch long, ids array<long>, learn array<boolean>, sizes array<long>, words binary, tokens binary, n long")


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, word number of each token, its context's or -1, whether it is learned from)."""
    words, index, sizes = np.cumsum(opened(row["words"]), dtype=np.uint64), opened(row["tokens"]).astype(np.int64), np.array(row["sizes"])
    context = np.append(-1, index[:-1])
    context[(np.cumsum(sizes) - sizes)] = -1
    return words, index, context, np.repeat(np.array(row["learn"], bool), sizes)


def _pairs(words: np.ndarray, index: np.ndarray, context: np.ndarray) -> np.ndarray:
    return join_hashes(np.where(context < 0, START, words[context]), words[index])


QUESTION = "kind int, part int, batch long, keys binary, counts binary"
ANSWER = "kind int, part int, batch long, counts binary"


def _divided(kind: int, batch: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[dict]:
    """A question for each range of ``keys``; a range has the same first ``bits`` bits."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(keys)]]) if len(keys) else [0]
    return [{"kind": kind, "part": int(part[at]), "batch": batch, "keys": packed(np.diff(keys[at:to], prepend=np.uint64(0))), "counts": packed(counts[at:to])}
            for at, to in zip(edges[:-1], edges[1:])]


def _questions(batches: DataFrame, bits: int) -> DataFrame:
    """The distinct words and pairs of each batch by hash range, with their training counts."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            words, index, context, learn = _read(row)
            pairs, pair = np.unique(_pairs(words, index, context), return_inverse=True)
            out = []
            for kind, keys, own in ((1, words, index), (2, pairs, pair)):
                out += _divided(kind, row["batch"], keys, np.bincount(own[learn], minlength=len(keys)), bits)
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("batch", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    return batches.mapInArrow(run, QUESTION)


def _merged(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All distinct keys, their summed counts, and the places of each question's keys."""
    keys = [np.cumsum(opened(k), dtype=np.uint64) for k in questions["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([opened(c) for c in questions["counts"].to_pylist()])
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), np.split(at, np.cumsum([len(k) for k in keys])[:-1])


def _answers(questions: pa.Table, total: np.ndarray, places: list[np.ndarray]) -> pa.Table:
    return questions.select(["kind", "part", "batch"]).append_column("counts", pa.array([packed(total[at]) for at in places], pa.binary()))


def _answer(questions: pa.Table) -> pa.Table:
    """The summed counts of one hash range, in the order of each question's keys."""
    _, total, places = _merged(questions)
    first = [i == 0 for i in range(len(places))]
    sums = {"known": int((total > 0).sum()), "total": int(total.sum())}
    out = _answers(questions, total, places)
    for name, value in sums.items():
        out = out.append_column(name, pa.array([value if f else 0 for f in first], pa.int64()))
    return out


def _summed(questions: DataFrame, asking: int, steps: list[int]) -> tuple[DataFrame, int, int]:
    """Answers to ``questions``, the number of known words and that of all training tokens.

    ``asking`` is the number of batches that ask, ``steps`` the bits that ranges share now
    and after each further division.
    """
    if len(steps) == 1:
        answers = stored(questions.groupBy("kind", "part").applyInArrow(_answer, f"{ANSWER}, known long, total long"), "answers")
        known = answers.where("kind = 1").agg(F.sum("known").alias("distinct"), F.sum("total").alias("total")).first()
        return answers.drop("known", "total"), known.distinct or 0, known.total or 0

    def merge(table: pa.Table) -> pa.Table:
        keys, counts, _ = _merged(table)
        return pa.Table.from_pylist(_divided(table["kind"][0].as_py(), table["group"][0].as_py(), keys, counts, steps[1]), schema)

    def hand_on(table: pa.Table, finer: pa.Table) -> pa.Table:
        total = np.concatenate([opened(c) for c in finer.sort_by("finer")["counts"].to_pylist()]).astype(np.int64)
        return _answers(table, total, _merged(table)[2])

    schema = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("batch", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    # As many questions become one as it is then divided into.
    more = steps[1] - steps[0]
    groups = -(-asking >> more) or 1
    questions = stored(questions.withColumn("group", F.pmod(F.xxhash64("batch"), F.lit(groups))), "questions")
    key = ["kind", "part", "group"]
    answers, distinct, total = _summed(questions.groupBy(*key).applyInArrow(merge, QUESTION), groups, steps[1:])
    answers = answers.select("kind", F.shiftright("part", more).alias("part"), F.col("batch").alias("group"), F.col("part").alias("finer"), "counts")
    return stored(questions.groupBy(*key).cogroup(answers.groupBy(*key)).applyInArrow(hand_on, ANSWER), "answers"), distinct, total


def _counted(batch: pa.Table, answers: pa.Table) -> pa.Table:
    """A batch with the corpus counts of each token's word, context and pair."""
    row = batch.to_pylist()[0]
    words, index, context, _ = _read(row)
    found = sorted(answers.to_pylist(), key=lambda r: (r["kind"], r["part"]))
    word, pair = (np.concatenate([opened(r["counts"]) for r in found if r["kind"] == kind]) for kind in (1, 2))
    _, at = np.unique(_pairs(words, index, context), return_inverse=True)
    columns = {"word_counts": packed(word), "pair_counts": packed(pair[at])}
    return pa.table({**{c: batch[c] for c in ("ids", "learn", "sizes", "tokens")}, **{c: pa.array([v], pa.binary()) for c, v in columns.items()}})


def _counts(row: dict, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token the counts of its word, context and pair, and whether it is learned from."""
    row = row | {"words": packed(np.zeros(0, np.uint64))}
    _, index, context, learn = _read(row)
    word = opened(row["word_counts"]).astype(np.int64)
    return word[index], np.where(context < 0, texts, word[context]), opened(row["pair_counts"]).astype(np.int64), learn


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by frequency: never seen, then one bucket an octave."""
    return np.frexp(np.maximum(context, 0).astype(float))[1]


def _tally(counted: DataFrame, total: int, texts: int) -> DataFrame:
    """How many held-out tokens have which context bucket and which two estimates."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            word, context, pair, learn = (x for x in _counts(row, texts))
            word, context, pair = word[learn] - 1, context[learn] - 1, pair[learn] - 1
            cells = [_bucket(context)]
            for hits, of in ((pair, context), (word, np.full(len(word), total - 1))):
                share = np.maximum(hits, 0) / np.maximum(of, 1)
                cells.append(np.where(share > 0, np.round(-np.log2(np.maximum(share, 1e-300)) * GRID), -1).astype(np.int64))
            cell, n = np.unique(np.stack(cells, axis=1), axis=0, return_counts=True) if len(word) else (np.zeros((0, 3), np.int64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*cell.T, n)], ["bucket", "pair", "word", "n"])

    return counted.mapInArrow(run, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))


def learn_weights(cells: np.ndarray, floor: float, buckets: int = 65, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket.

    ``cells`` has rows (bucket, pair step, word step, tokens); a step of -1 stands for 0.
    Unseen contexts have no pair estimate.
    """
    weights = np.tile([0.3, 0.6, 0.1], (buckets, 1))
    weights[0] = [0, 0.9, 0.1]
    if len(cells):
        bucket, n = cells[:, 0], cells[:, 3]
        p = np.column_stack([np.where(cells[:, k] >= 0, 2.0 ** (-cells[:, k] / GRID), 0) for k in (1, 2)] + [np.full(len(cells), floor)])
        for _ in range(rounds):
            part = weights[bucket] * p
            part *= (n / part.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(bucket, part[:, k], buckets) for k in range(3)], axis=1) + weights * 1e-3
            weights = sums / sums.sum(axis=1, keepdims=True)
            weights = np.maximum(weights, [0, 0, 1e-9])
    return weights


def interpolated_scores(docs: DataFrame, batch_bytes: int = BATCH_BYTES, part_keys: int = PART_KEYS, step_bits: int = STEP_BITS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``docs`` has doc_id, text and learn, which marks the texts to learn from (null: not).
    Tokens are the words, A-Z in lower case, and one end; a null or empty text has the end
    alone. ``score`` is the log10 probability of the text, ``base_score`` that of a smoothed
    word frequency model. Repeated rows are each scored and each counted; other columns
    are ignored; an empty table gives an empty result.

    Tasks hold texts of about ``batch_bytes`` or counts of about ``part_keys`` keys;
    ``step_bits`` bounds the ranges into which keys are divided at a time. The scores don't
    depend on them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    batches = stored(_batches(docs, batch_bytes), "batches")
    found = batches.agg(F.count("*").alias("batches"), F.sum("n").alias("n"), F.sum(F.size(F.filter("learn", lambda x: x))).alias("texts")).first()
    texts = found.texts or 0
    bits = max(4, int(np.ceil(np.log2(max(1, found.n or 0) / part_keys))))
    divisions = -(-bits // step_bits)
    steps = [bits * (k + 1) // divisions for k in range(divisions)]
    answers, distinct, total = _summed(_questions(batches, steps[0]), found.batches, steps)
    counted = stored(batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _counted, "ids array<long>, learn array<boolean>, sizes array<long>, tokens binary, word_counts binary, pair_counts binary"), "counted")
    floor = 1 / (distinct + 1)
    cells = np.array([tuple(r) for r in _tally(counted, total, texts).collect()], np.int64).reshape(-1, 4)  # a grid of fixed size
    weights = learn_weights(cells, floor)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            word, context, pair, _ = _counts(row, texts)
            sizes = np.array(row["sizes"])
            at = np.cumsum(sizes) - sizes
            w = weights[_bucket(context)]
            p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] * floor
            # An unseen context leaves the pair's weight to the word.
            p = np.where(context > 0, p, (w[:, 0] + w[:, 1]) * word / max(total, 1) + w[:, 2] * floor)
            base = np.log10((word + 0.1) / (total + 0.1 * (distinct + 1)))
            columns = [pa.array(row["ids"], pa.int64()), sizes, np.add.reduceat((word > 0).astype(np.int64), at), np.full(len(sizes), total), np.add.reduceat(base, at), np.add.reduceat(np.log10(p), at)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
