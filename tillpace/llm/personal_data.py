"""Personal data in texts, by votes of format, gazetteer and context labelers.

Built-in column expressions find and judge the spans. Expectation-maximisation on the
counts of vote combinations estimates how reliable each labeler is; a linear classifier
trained on the result decides on every span whose format alone doesn't prove it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.blocks import stored
from tillpace.llm.weak_labels import fit_classifier, fit_label_model

FIRST_NAMES = (
    "James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan Joseph Jessica Thomas Sarah "
    "Charles Karen Daniel Nancy Matthew Lisa Anthony Betty Mark Sandra Paul Ashley Steven Emily Andrew Donna Peter Michelle Hans Klaus "
    "Jürgen Wolfgang Sabine Petra Monika Ursula Jean Pierre Michel Philippe Marie Nathalie Isabelle Sylvie José Antonio Manuel Francisco "
    "Carmen Josefa Dolores Pilar"
).split()
_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"

# Java patterns. A start inside a run that could have started earlier is skipped, which
# changes no match and keeps long runs linear.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MORE_PATTERNS = {
    "name": rf"(?<![\p{{L}}-])(?:{'|'.join(FIRST_NAMES)}) \p{{Lu}}\p{{Ll}}{{2,20}}(?![\p{{L}}-])",
    "number": r"(?<![0-9A-Za-z+.(-])(?<!\+[0-9]{1,3} )\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{3,4}(?![0-9.-])",
    "secret": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"',;]{8,}+",
}
KINDS = [*BASE_PATTERNS, *MORE_PATTERNS]
_NEEDS = {"email": "@", "phone": "+"}  # a text without it has no such span

LABELERS = ["format", "gazetteer", "telling words before", "misleading words before", "separate token", "varied characters"]
TELLING = r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|write|name|mr|mrs|dr|ms|by|from|dear|card|visa|address|ssn|login|user|password|token|key|secret|=)\W{0,4}$"
MISLEADING = r"(?i)(?:version|release|build|isbn|issn|order|invoice|page|section|figure|street|avenue|saint|chapter|doi)\W{0,4}$"


_MATCHES = "array<struct<kind:string,start:int,end:int,before:string,value:string>>"
MASKED = 256  # spans masked together


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of non-negative whole numbers, such as sums or maxima.

    Each pass doubles the stretch that a total covers, so that the work stays near linear in
    the number of values.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))

    def double(totals: Column, n: Column) -> Column:
        back = F.pow(F.lit(2.0), n).cast("int")
        return F.transform(totals, lambda x, i: combine(x, F.coalesce(F.get(totals, i - back), F.lit(0))))

    return F.aggregate(passes, values, double)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order, each with its place in code points and some text before it."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct((F.length(gap) + F.length(hit)).alias("long"), F.right(gap, F.lit(24)).alias("before"), hit.alias("value"))), lambda x: x["value"].isNotNull())

    def span(x: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(x["value"])).alias("start"), end.alias("end"), x["before"].alias("before"), x["value"].alias("value"))

    ends = lambda found: _let(F.transform(found, lambda x: x["long"]), lambda sizes: _running(sizes, lambda a, b: a + b))
    found = _let(pairs, lambda found: F.zip_with(found, ends(found), span)).cast(_MATCHES)
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), found).otherwise(F.array().cast(_MATCHES)) if kind in _NEEDS else found


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the checksum of payment cards."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _proven(span: Column) -> Column:
    """Whether the format alone makes a base span: ranges, digit counts and checksum."""
    kind, value = span["kind"], span["value"]
    parts = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", F.lit(True)).when(kind == "ip", parts).when(kind == "card", _luhn(value))
            .when(kind == "phone", F.length(_digits(value)).between(8, 15)).otherwise(F.lit(False)))


def _votes(span: Column, proven: Column) -> Column:
    """One bit for each labeler that takes the span for personal data (or, for the
    misleading words, against it)."""
    kind, value, before = span["kind"], span["value"], span["before"]
    votes = [
        proven | (kind == "name") | ((kind == "number") & F.length(_digits(value)).between(9, 11)) | value.rlike("^AKIA|[0-9]"),
        (kind == "name") | value.rlike(r"(?i)\.(?:com|org|net|edu|gov|de|fr|es)$|^AKIA|^(?:password|token|secret)"),
        before.rlike(TELLING) | (kind == "secret"),
        before.rlike(MISLEADING),
        before.rlike(r"(?:^|[\s(\[<\"':,;])$") | (F.length(before) == 0),
        F.size(F.array_distinct(F.split(value, ""))) >= 6,
    ]
    return sum(F.when(v, 1 << i).otherwise(0) for i, v in enumerate(votes)).cast("int")


SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,votes:int>>"


def candidate_spans(text: Column) -> Column:
    """Base spans and further candidates, by kind as in ``KINDS`` and then by place."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    every = F.flatten(F.array(*[_matches(text, k, p) for k, p in (BASE_PATTERNS | MORE_PATTERNS).items()]))
    judged = F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _proven(s).alias("base"), _votes(s, _proven(s)).alias("votes")))
    return F.filter(judged, lambda s: s["base"] | ~s["kind"].isin(*BASE_PATTERNS)).cast(SPANS)


@dataclass(frozen=True)
class SpanClassifier:
    """Linear weights on the labelers' votes and on the kind of a span."""

    votes: list[float]
    kinds: list[float]
    bias: float

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for i, w in enumerate(self.votes):
            total = total + F.when(span["votes"].bitwiseAND(1 << i) > 0, w).otherwise(0.0)
        for kind, w in zip(KINDS, self.kinds):
            total = total + F.when(span["kind"] == kind, w).otherwise(0.0)
        return total > 0


def train_classifier(spans: DataFrame) -> SpanClassifier:
    """Learns from all rows of ``spans`` (column ``spans``), through counts of their votes."""
    counts = spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()  # kinds * 2 ** labelers rows at most
    if not counts:
        return SpanClassifier([0.0] * len(LABELERS), [0.0] * len(KINDS), 0.0)
    bits = np.array([[r["votes"] >> i & 1 for i in range(len(LABELERS))] for r in counts])
    kinds = np.array([[r["kind"] == k for k in KINDS] for r in counts], float)
    n = np.array([r["count"] for r in counts], float)
    for_it = bits[:, [0, 1, 2, 4, 5]].sum(axis=1) - 2 * bits[:, 3]
    posterior = fit_label_model(bits, n, 0 * n, 0 * n, np.where(for_it >= 3, 0.9, 0.1))
    w = fit_classifier(np.column_stack([bits, kinds]), posterior, n).tolist()
    return SpanClassifier(w[:len(LABELERS)], w[len(LABELERS):-1], w[-1])


def personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` in a struct ``row``, and ``spans`` of personal data in ``text``.

    A span has a kind, a start and an end in code points (exclusive), and tells whether its
    format proves it (``base``): e-mail and IP addresses, payment cards and international
    phone numbers. Names, other numbers and secrets are spans if the classifier accepts
    them. Null and empty texts have none. Repeated rows are judged alike.
    """
    found = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), candidate_spans(F.col("text")).alias("spans")), "spans")
    model = train_classifier(found)
    return found.withColumn("spans", F.filter("spans", lambda s: s["base"] | model.accepts(s)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Of overlapping spans, the first by start is masked and the others' remainders go too.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def parts(found: Column, ends: Column) -> Column:
        # What is kept before a span begins where all earlier spans have ended.
        pieces = F.transform(found, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / MASKED).cast("int")), lambda g: F.slice(pieces, g * MASKED + 1, F.lit(MASKED)))
        rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(groups, group), ""), rest)

    def group(pieces: Column) -> Column:
        # A place in a text is found by reading up to it, so each group reads its own part.
        begin = pieces[0]["at"]
        part = F.substring(text, begin + 1, F.greatest(F.element_at(pieces, -1)["start"] - begin, F.lit(0)))

        def piece(part: Column, p: Column) -> Column:
            kept = F.substring(part, p["at"] - begin + 1, p["start"] - p["at"])
            return F.when(p["start"] >= p["at"], F.concat(kept, F.lit("<"), p["kind"], F.lit(">"))).otherwise("")

        return _let(part, lambda part: F.array_join(F.transform(pieces, lambda p: piece(part, p)), ""))

    ends = lambda found: _let(F.transform(found, lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
    return F.when(F.size(spans) > 0, _let(ordered, lambda found: _let(ends(found), lambda ends: parts(found, ends)))).otherwise(text)
