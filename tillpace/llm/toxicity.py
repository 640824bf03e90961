"""Toxicity by weak supervision.

Lexicon and pattern voters look at every text. A generative model of their votes, in
which each voter depends on the hidden class and on one other voter, gives posterior
labels; a linear classifier on how often each voter fired learns from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from tillpace.llm.blocks import TextBlock, annotate, mix, pieces, stored
from tillpace.llm.weak_labels import fit_classifier, fit_label_model

# Common English, German, French and Spanish insults, by what they attack.
INSULTS = {
    "intellect": "idiot idiots moron morons stupid dumb fool imbecile cretin clown dummkopf trottel crétin imbécile tonto estúpido",
    "worth": "worthless pathetic loser losers scum trash garbage vermin disgusting abschaum versager minable ordure basura escoria",
    "profanity": "bastard bastards asshole bitch shit fuck fucking whore arschloch scheisse scheiße connard salaud putain cabrón mierda puta",
}
BEGINNINGS = (4, 5, 7)  # bytes of a word's beginning that a learned pattern may consist of
VOTERS = [*INSULTS, "learned words", *[f"beginnings of {n} bytes" for n in BEGINNINGS], "shouting"]
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(block: TextBlock) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text number of each word, and the hashes of the word and its beginnings.

    A word shorter than a beginning has none of it, marked by 0.
    """
    low = block.lowered()
    starts, ends, doc = low.words(_BETWEEN)
    found = [low.hashes(starts, ends)]
    for n in BEGINNINGS:
        long = ends - starts >= n
        h = np.zeros(len(starts), np.uint64)
        h[long] = mix(low.hashes(starts[long], starts[long] + n) + np.uint64(n))
        found.append(h)
    return doc, found


def _frequencies(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(kind, term, texts with it, toxic texts with it) over some texts."""
    doc, kinds = _terms(TextBlock.of(texts))
    out = []
    for kind, terms in enumerate(kinds):
        order = np.lexsort((doc, terms))
        t, d = terms[order], doc[order]
        new = np.ones(len(t), bool)
        new[1:] = (t[1:] != t[:-1]) | (d[1:] != d[:-1])
        t, d = t[new & (t != 0)], d[new & (t != 0)]
        term, at = np.unique(t, return_index=True)
        if len(term):
            out.append((np.full(len(term), kind), term.view(np.int64), np.diff(np.append(at, len(t))), np.add.reduceat(toxic[d].astype(np.int64), at)))
    return tuple(np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out) if out else [()] * 4))


def _learned_terms(sample: DataFrame) -> list[np.ndarray]:
    """For each kind, the terms that mark toxic texts beyond what chance explains."""

    def run(batches):
        for batch in batches:
            for at, to in pieces(batch["text"]):
                columns = _frequencies(batch["text"].slice(at, to - at), batch["toxic"].slice(at, to - at).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["kind", "term", "n", "hits"])

    totals = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).first()
    rate = ((totals.hits or 0) + 1) / (totals.n + 2)
    counts = sample.select("text", "toxic").mapInArrow(run, "kind long, term long, n long, hits long").groupBy("kind", "term").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    share = F.col("hits") / F.col("n")
    surprise = F.col("hits") * F.log(share / rate) + F.when(share < 1, (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - rate))).otherwise(0)
    # A surprise of log(terms) is expected of the luckiest of so many terms.
    rows = counts.where((share > 0.8) & (surprise > 16)).select("kind", "term").collect()  # fewer than the sample has words
    return [np.sort(np.array([r.term for r in rows if r.kind == kind], np.int64).view(np.uint64)) for kind in range(1 + len(BEGINNINGS))]


def _votes(texts: pa.Array, lexicons: list[np.ndarray], learned: list[np.ndarray]) -> pa.ListArray:
    """How often each voter fires in each text."""
    block = TextBlock.of(texts)
    doc, kinds = _terms(block)
    count = [np.bincount(doc, np.isin(kinds[0], words), len(block)) for words in lexicons]
    count += [np.bincount(doc, np.isin(terms, wanted), len(block)) for terms, wanted in zip(kinds, learned)]
    upper = block.count((block.data >= 65) & (block.data <= 90))
    lower = block.count((block.data >= 97) & (block.data <= 122))
    count.append((upper > lower) & (upper > 20))
    table = np.stack(count, axis=1).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)), pa.array(table.ravel()))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; see :func:`scored_rows`."""
    return scored_rows(docs, labels, ["doc_id"], sample_rows).select("row.doc_id", "score", "predicted")


def scored_rows(docs: DataFrame, labels: DataFrame, keep: list[str], sample_rows: int = 20_000) -> DataFrame:
    """The columns ``keep``, doc_id among them, in a struct ``row``, and score and predicted.

    ``labels`` (doc_id, toxic) are the only labels used; rows with nulls are left out. The
    terms come from a sample of about ``sample_rows`` labelled texts; the label model
    counts the votes on all texts; the classifier learns its posterior labels, also where a
    label is known, from about ``sample_rows`` of them.
    A null or empty text gets the score of a text in which no voter fires. Repeated rows
    get equal scores, and a row without doc_id is scored like any other.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spread = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000))
    part = min(1.0, sample_rows / max(1, labels.count()))
    sample = texts.join(F.broadcast(labels.where(spread < part * 1_000_000)), "doc_id")  # sample_rows rows
    learned = _learned_terms(sample)
    lexicons = [TextBlock.of(pa.array(words.split())) for words in INSULTS.values()]
    lexicons = [np.sort(b.hashes(b.offsets[:-1], b.offsets[1:])) for b in lexicons]

    fields = [StructField("votes", ArrayType(IntegerType()))]
    voted = stored(annotate(docs, lambda: lambda texts: {"votes": _votes(texts, lexicons, learned)}, fields, keep), "votes")
    known = voted.select("row.doc_id", "votes").join(labels, "doc_id", "left")
    pattern = sum(F.when(F.col("votes")[i] > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(len(VOTERS)))
    table = known.groupBy(pattern.alias("pattern"), "toxic").count().collect()  # 3 * 2 ** voters rows at most
    patterns = sorted({r["pattern"] for r in table})
    counts = np.zeros((3, len(patterns)))
    for r in table:
        counts[0 if r["toxic"] is None else 1 + r["toxic"], patterns.index(r["pattern"])] += r["count"]
    bits = np.array([[p >> i & 1 for i in range(len(VOTERS))] for p in patterns]).reshape(-1, len(VOTERS))
    if not len(bits):
        return voted.select("row", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    posterior = dict(zip(patterns, fit_label_model(bits, *counts, np.where(bits[:, :-1].any(axis=1), 0.9, 0.02))))

    part = min(1.0, sample_rows / max(1.0, counts.sum()))
    rows = known.where(spread < part * 1_000_000).groupBy("votes", pattern.alias("pattern"), "toxic").count().collect()  # sample_rows rows
    x = np.log1p(np.array([r["votes"] for r in rows], float).reshape(-1, len(VOTERS)))
    x = np.column_stack([x, x > 0])
    target = np.array([posterior[r["pattern"]] for r in rows], float)
    *weights, bias = fit_classifier(x, target, np.array([r["count"] for r in rows], float)).tolist()
    logit = F.lit(bias)
    for i in range(len(VOTERS)):
        fired = F.when(F.col("votes")[i] > 0, weights[i + len(VOTERS)]).otherwise(0.0)
        logit = logit + weights[i] * F.log1p(F.col("votes")[i]) + fired
    scored = voted.select("row", (1 / (1 + F.exp(-logit))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
