import random

from tillpace.llm.minhash import NearCopies, near_duplicate_groups


def exact_groups(rows, percent=85):
    """Least reachable id of each document, from all pairs."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for base in range(6):
        text = [rng.choice(words) for _ in range(120)]
        for copy in range(25):
            now = list(text)
            for _ in range(rng.randrange(4)):
                now[rng.randrange(120)] = rng.choice(words)
            rows.append((len(rows) * 3 + 7, " ".join(now)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "Short Text"), (2004, "short text"), (2005, "x " * 30000)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, component_id string")
    # Small chunks, so that clusters are split and their parts must still find each other.
    for rule in (NearCopies(), NearCopies(chunk=8, hubs=1)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, rule).collect()}
        assert got == exact_groups(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (4, "A b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(df).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (4, 1, False)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_many_repeated_rows_are_compared_once(spark, monkeypatch):
    from tillpace.llm import minhash

    chunks, forest = spark.sparkContext.accumulator(0), minhash._forest
    monkeypatch.setattr(minhash, "_forest", lambda ids, texts, rule: chunks.add(len(ids)) or forest(ids, texts, rule))
    rows = [(1, "a b c d e f g h i j k l m n o p q r s t u v w x y z")] * 3000 + [(2, "a b c d e f g h i j k l m n o p q r s t u v w x y z and")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("component_id != 1").count() == 0 and chunks.value == 2
