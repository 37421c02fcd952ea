"""Personal data in texts, found by weak supervision with DataFrame functions alone.

Patterns propose spans. Labelers vote on each span for, against or not at all:
a format check, a gazetteer of known values, cue words before the span, and the
characters around it. Expectation-maximisation estimates from all votes of the
corpus how reliable each labeler is for each kind, without any labelled data.
The resulting probabilities train the final span classifier, which also sees the
span's length and makeup. Spans that pass their format check always stay.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "secret", "key")
BASE_KINDS = KINDS[:4]

# What may be a span of each kind. A match starts where the last one ended or where its first run of
# characters starts, and repetition is possessive, so matching takes linear time on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?:\G|(?<![A-Za-z0-9_]))[A-Za-z_]++[\"']?+[ \t]*+[=:][ \t]*+"
              r"(?:\"[A-Za-z0-9+/_-]{8,}+\"?+|'[A-Za-z0-9+/_-]{8,}+'?+|[A-Za-z0-9+/_-]{8,}+)",
    "key": r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Z])[A-Z0-9]{16,}+(?![A-Za-z])",
}
# What a text must hold for a span of the kind; most texts are passed over by this.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "secret": r"[A-Za-z_][\"']?[ \t]*+[=:]",
          "key": "[A-Z0-9]{16}"}

# Known values: country calling codes' first digits, card issuers' first digits, names of credentials,
# prefixes of access keys, and last labels of mail domains.
GAZETTEERS = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|info|biz|de|fr|es|uk|eu|it|nl|ch|at|ca|au|jp|br|in)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^[3-6]",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"(?i)^(?:password|passwd|pwd|pass|secret|token|api_?key|access_?key|auth)[\"']?[ \t]*[=:]",
    "key": r"^(?:AKIA|ASIA|AIZA|SK|PK)",
}
# Words shortly before a span that speak for its kind, in any case.
CUES = {
    "email": "mail|contact|write|reach", "ip": "host|server|address|ip|from|login", "card": "card|visa|pay|credit|account",
    "phone": "phone|tel|call|mobile|fax|contact", "secret": "login|user|config|credential", "key": "key|aws|access|secret|token",
}
AGAINST = "version|isbn|order|total|page|chapter"
CONTEXT = 24

LABELERS = 4
ROUNDS = 25
# Between which bounds a labeler's reliability is estimated. The format check comes first: a number with
# a wrong check digit is no card, however often such numbers occur where cards are expected.
RELIABLE = ((0.97, 0.99), *[(0.5, 0.9)] * (LABELERS - 1))
FEATURES, BUCKETS = 3, 16


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind, in order: ``start`` and ``end`` in code points, ``value`` and the text around."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.split(text, PATTERNS[kind], -1)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    state = "struct<at: int, spans: array<struct<start: int, end: int, value: string, before: string, after: string>>>"
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        # The gap after the last match has no value; it only completes that match.
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), F.lit("").alias("after"))
        spans = F.when(pair["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    found = F.aggregate(pairs, start, add, lambda done: done["spans"])
    following = F.transform(found, lambda span, i: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
        span["before"].alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")))
    return F.when(text.rlike(NEEDED[kind]), following).otherwise(F.array().cast(
        "array<struct<start: int, end: int, value: string, before: string, after: string>>"))


def _plausible(kind: str, value: Column) -> Column:
    """Whether a match is a span at all; numbers of other lengths are not."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {"card": digits.between(12, 19), "phone": digits.between(9, 15)}.get(kind, F.lit(True))


def _valid(kind: str, value: Column) -> Column:
    """The format check: parts of an address up to 255, a card's check digit, letters and digits in a secret."""
    return {
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")),
        "secret": value.rlike(r"[=:].*[0-9]") & value.rlike(r"[=:].*[A-Za-z]"),
        "key": value.rlike("[0-9]"),
    }.get(kind, F.lit(True))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, F.lit(1)).when(no, F.lit(-1)).otherwise(F.lit(0))


def _candidates(text: Column) -> Column:
    """Every plausible span with its kind (by number), votes and feature codes."""
    def described(number: int, kind: str) -> Column:
        def describe(span: Column) -> Column:
            value, valid = span["value"], _valid(kind, span["value"])
            before = F.lower(span["before"])
            known = value.rlike(GAZETTEERS[kind])
            inside = span["before"].rlike(r"[\p{L}\p{N}]$") | span["after"].rlike(r"^[\p{L}\p{N}]")
            votes = F.array(_vote(valid, ~valid), _vote(known, ~known),
                            _vote(before.rlike(CUES[kind]), before.rlike(AGAINST)), _vote(F.lit(False), inside))
            digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
            buckets = (F.least(F.length(value) / 4, F.lit(BUCKETS - 1)), digits * (BUCKETS - 1) / F.length(value),
                       F.when(before.rlike(r"[=:]\s*$"), 0).when(before.rlike(r"[.,;]\s*$"), 1).otherwise(2))
            codes = F.array(*((F.lit((number * FEATURES + i) * BUCKETS) + bucket.cast("int"))
                              for i, bucket in enumerate(buckets)))
            return F.struct(span["start"].alias("start"), F.lit(number).alias("kind"), span["end"].alias("end"),
                            (valid & F.lit(kind in BASE_KINDS)).alias("base"), votes.alias("votes"), codes.alias("codes"))
        return F.transform(F.filter(_matches(text, kind), lambda span: _plausible(kind, span["value"])), describe)

    return F.array_sort(F.concat(*(described(number, kind) for number, kind in enumerate(KINDS))))


@dataclass
class SpanModel:
    """The final classifier: per kind a prior, and labeler and feature weights, all log-odds."""

    priors: list[float]
    votes: list[float]
    features: list[float]

    def accepts(self, span: Column) -> Column:
        """Whether a candidate is personal data. One that passes the format check of a base kind always is."""
        kind = span["kind"]
        votes = F.array(*map(F.lit, self.votes))
        features = F.array(*map(F.lit, self.features))
        voted = F.aggregate(F.transform(span["votes"], lambda vote, i: vote * F.get(votes, kind * LABELERS + i)),
                            F.lit(0.0), lambda total, x: total + x)
        seen = F.aggregate(span["codes"], F.lit(0.0), lambda total, code: total + F.get(features, code))
        return span["base"] | (F.get(F.array(*map(F.lit, self.priors)), kind) + voted + seen > 0)


def _estimate(patterns: Column) -> Column:
    """Prior and labeler log-odds of one kind from its vote patterns, by expectation-maximisation.

    ``patterns`` is an array of ``(votes, n)``. Each labeler is right with its own
    probability, within ``RELIABLE``, whenever it votes. The upper bounds are the starting point.
    """
    def odds(p: Column, low: float, high: float) -> Column:
        bounded = F.greatest(F.least(p, F.lit(high)), F.lit(low))
        return F.log(bounded / (1 - bounded))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def posterior(state: Column, votes: Column) -> Column:
        return 1 / (1 + F.exp(-state["prior"] - total(F.zip_with(votes, state["weights"], lambda v, w: v * w))))

    def improve(state: Column, _: Column) -> Column:
        judged = F.transform(patterns, lambda p: F.struct(
            p["votes"].alias("votes"), p["n"].alias("n"), posterior(state, p["votes"]).alias("q")))

        def right(i: int) -> Column:
            agreed = total(F.transform(judged, lambda p: F.when(F.get(p["votes"], F.lit(i)) == 1, p["n"] * p["q"])
                                       .when(F.get(p["votes"], F.lit(i)) == -1, p["n"] * (1 - p["q"])).otherwise(F.lit(0.0))))
            cast = total(F.transform(judged, lambda p: F.abs(F.get(p["votes"], F.lit(i))) * p["n"]))
            return odds((agreed + 4) / (cast + 5), *RELIABLE[i])

        share = (total(F.transform(judged, lambda p: p["n"] * p["q"])) + 1) / (total(F.transform(judged, lambda p: p["n"])) + 2)
        return F.struct(F.log(share / (1 - share)).alias("prior"), F.array(*map(right, range(LABELERS))).alias("weights"))

    start = F.struct(F.lit(0.0).alias("prior"), F.array(*(F.lit(math.log(high / (1 - high))) for _, high in RELIABLE)).alias("weights"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve)


def train(docs: DataFrame) -> SpanModel:
    """Estimate the labelers on all of ``docs`` and train the span classifier on what they say.

    The corpus is first reduced to counts of distinct vote and feature
    combinations, of which there is a fixed number, so hot kinds and long texts
    cost nothing further. An empty table gives the starting weights.
    """
    spans = docs.select(F.explode(_candidates(F.coalesce(docs["text"].cast("string"), F.lit("")))).alias("s"))
    counts = cut_lineage(spans.groupBy("s.kind", "s.votes", "s.codes").agg(F.count("*").cast("double").alias("n")))
    patterns = counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).groupBy("kind").agg(
        F.collect_list(F.struct("votes", "n")).alias("patterns"))
    labelers = patterns.select("kind", _estimate(F.col("patterns")).alias("e")).select("kind", "e.prior", "e.weights")
    judged = counts.join(F.broadcast(labelers), "kind").withColumn("q", 1 / (1 + F.exp(-F.col("prior") - F.aggregate(
        F.zip_with("votes", "weights", lambda v, w: v * w), F.lit(0.0), lambda a, b: a + b))))
    features = judged.select("kind", "n", "q", F.explode("codes").alias("code")).groupBy("kind", "code").agg(
        F.sum(F.col("n") * F.col("q")).alias("yes"), F.sum(F.col("n") * (1 - F.col("q"))).alias("no"))
    model = SpanModel([0.0] * len(KINDS), [math.log(4.0)] * LABELERS * len(KINDS), [0.0] * len(KINDS) * FEATURES * BUCKETS)
    for row in labelers.collect():
        model.priors[row["kind"]] = row["prior"]
        model.votes[row["kind"] * LABELERS:(row["kind"] + 1) * LABELERS] = row["weights"]
    sums = {}
    rows = features.collect()
    for row in rows:
        yes, no = sums.get(row["kind"], (0.0, 0.0))
        sums[row["kind"]] = (yes + row["yes"] / FEATURES, no + row["no"] / FEATURES)
    for row in rows:
        yes, no = sums[row["kind"]]
        # A third of the usual weight each: the features and the votes largely repeat one another.
        model.features[row["code"]] = (math.log((row["yes"] + 1) / (yes + 2)) - math.log((row["no"] + 1) / (no + 2))) / FEATURES
    return model


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Array of ``(start, kind, end, base, ...)`` of all accepted spans, by start, then kind (its number in ``KINDS``)."""
    return F.filter(_candidates(F.coalesce(text.cast("string"), F.lit(""))), model.accepts)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id``, counts of the base kinds, a digest of the base spans, and all ``spans`` of every document.

    Positions count code points; ends are exclusive. Null and empty texts have no
    spans, rows with a null id and repeated rows are treated like any other, an
    empty table gives an empty one, and other columns are ignored.
    """
    model = model or train(docs)
    found = docs.select("doc_id", personal_spans(docs["text"], model).alias("found"))
    base = F.filter("found", lambda s: s["base"])

    def count(number: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == number)).cast("long")
    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def redact(text: Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans by the first one's."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    state = "struct<at: int, parts: array<string>>"

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(between, F.get(names, span["kind"]))).alias("parts"))
        inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))
        return F.when(span["start"] >= done["at"], fresh.cast(state)).otherwise(inside.cast(state))

    start = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(state)
    whole = F.aggregate(personal_spans(text, model), start, replace,
                        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(text.isNotNull(), whole)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, with personal data in ``text`` replaced by its kind."""
    return docs.withColumn("text", redact(docs["text"], train(docs)))
