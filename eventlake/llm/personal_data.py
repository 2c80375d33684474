"""Personal data in texts by weak supervision, with DataFrame functions only.

Patterns find candidate spans.  Three labelers vote on each: the strict pattern
with its checks, a gazetteer of known endings, issuers and codes, and the words
in front of the span.  Expectation-maximisation estimates how reliable each
labeler is without any labelled data, and its posteriors train the classifier
that decides on spans beyond the strict ones.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import free_name, staged

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behinds keep long runs linear; they match what plain ones would.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match holds, to pass over most texts quickly.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Looser forms: spelt-out addresses, IPv6, national telephone numbers.  Other lengths of card numbers come from the strict form.
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}+"
             r"(?: ?[\[(] ?dot ?[\])] ?[a-z0-9-]{1,63}+)++",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}+:){7}[0-9a-f]{1,4}+(?![0-9a-f:])",
    "phone": r"(?<![0-9A-Za-z+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z-])",
}
LOOSE_NEEDS = {"email": "(?i)[\\[(] ?dot", "ip": ":[0-9a-fA-F]{1,4}:", "phone": "[0-9][.-][0-9]{4}"}
# Gazetteers: top-level domains, card issuers' first digits, calling codes, and first octets of public networks.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|ca|au|us)$",
    "ip": r"^(?!(0|127|22[4-9]|2[34][0-9]|25[0-5])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
}
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to|reach)\b",
    "ip": r"(?i)\b(ip|address|host|server|client|login from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|mobile|cell|call|fax|whatsapp)\b",
}
AGAINST = r"(?i)\b(version|release|isbn|issn|invoice|order|serial|part|model|ticket|section)\b"
CONTEXT_CHARS = 40
_YES, _NO, _SILENT = 1, 0, 2


def _located(text: Column, pattern: str, present: Column) -> Column:
    """All leftmost non-overlapping matches with their code point offsets and the text in front of them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")

    def add(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"),
                        F.substring(item["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])
    return F.when(present, spans).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """The strict checks: octets up to 255, 16 to 19 card digits that pass Luhn's check, 8 to 15 telephone digits."""
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _candidates(kind: str, spans: Column, strict: bool) -> Column:
    """Spans with their votes and the features of the final classifier."""

    def judged(span: Column) -> Column:
        value, before = span["value"], span["before"]
        known = F.regexp_replace(value, r"^[^0-9+(]+", "") if kind != "email" else F.regexp_replace(value, r"[ \])]+$", "")
        digits = F.length(_digits(value))
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            (F.when(_passes(kind, value), _YES).otherwise(_NO) if strict else F.lit(_SILENT)).alias("pattern"),
            F.when(known.rlike(GAZETTEER[kind]), _YES).otherwise(_NO).alias("gazetteer"),
            F.when(before.rlike(CONTEXT[kind]), _YES).when(before.rlike(AGAINST), _NO).otherwise(_SILENT).alias("context"),
            F.least(digits, F.lit(20)).alias("digits"),
            F.when(F.call_function("luhn_check", _digits(value)), 1).otherwise(0).alias("checksum"))

    return F.transform(spans, judged)


VOTES, FEATURES = ("pattern", "gazetteer", "context"), ("digits", "checksum")


def estimate_reliability(counts: dict[tuple[int, ...], float], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The chance that a span is personal data for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth.  The start trusts each
    vote a little, which settles which of the two classes is which.
    """
    truth = {v: 0.05 + 0.9 * (1 + sum((x == _YES) - (x == _NO) for x in v) / len(v)) / 2 for v in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        share = (sum(n * truth[v] for v, n in counts.items()) + 1) / (total + 2)
        odds = {v: math.log(share / (1 - share)) for v in counts}
        for labeler in range(len(VOTES)):
            seen = [defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)]
            for v, n in counts.items():
                seen[1][v[labeler]] += n * truth[v]
                seen[0][v[labeler]] += n * (1 - truth[v])
            sums = [sum(s.values()) for s in seen]
            for v in counts:
                odds[v] += math.log(seen[1][v[labeler]] / sums[1]) - math.log(seen[0][v[labeler]] / sums[0])
        truth = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return truth


def train_classifier(counts: dict[tuple, float], truth: dict[tuple[int, ...], float]) -> dict[str, dict[str, float]]:
    """Naive Bayes weights per feature value, from the posteriors; ``counts`` are keyed by kind, votes and features."""
    names = ("kind", *VOTES, *FEATURES)
    seen = {name: defaultdict(lambda: [0.5, 0.5]) for name in names}
    classes = [1.0, 1.0]
    for key, n in counts.items():
        p = truth[key[1:1 + len(VOTES)]]
        classes[0] += n * (1 - p)
        classes[1] += n * p
        for name, value in zip(names, key):
            # Features count within their kind; silent labelers say nothing.
            if not (name in VOTES and value == _SILENT):
                cell = seen[name][str(value) if name == "kind" else f"{key[0]}:{value}"]
                cell[0] += n * (1 - p)
                cell[1] += n * p
    prior = math.log(classes[1] / classes[0])
    weights = {name: {value: math.log(c[1] / c[0]) - prior for value, c in cells.items()} for name, cells in seen.items()}
    return weights | {"": {"": prior}}


def _odds(span: Column, weights: dict[str, dict[str, float]]) -> Column:
    total = F.lit(weights[""][""])
    for name, values in weights.items():
        if name and values:
            table = F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair])
            value = span["kind"] if name == "kind" else F.concat(span["kind"], F.lit(":"), span[name].cast("string"))
            total = total + F.coalesce(table[value], F.lit(0.0))
    return total


def _plausible(span: Column) -> Column:
    """Digit runs are mostly no card numbers; only those of 13 to 19 digits are candidates."""
    return (span["kind"] != "card") | span["digits"].between(13, 19)


def _short(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "end")]))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _by_kind(spans: Column) -> Column:
    return F.concat(*[F.array_sort(of_kind(spans, kind)) for kind in KINDS])


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` to the documents' other columns, for each whole text.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end
    exclusive), by kind in the order of ``KINDS`` and then by start.  Base spans
    match a strict pattern and its checks; ``spans`` adds candidates that the
    classifier accepts and that overlap no base span.  Null and empty texts have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base, more = free_name(documents, "_strict"), free_name(documents, "_loose")
    strict = [_candidates(k, _located(body, STRICT[k], body.contains(NEEDS[k]) if k in NEEDS else body.rlike(
        "[0-9][ -]?[0-9]")), True) for k in KINDS]
    loose = [_candidates(k, _located(body, LOOSE[k], body.rlike(LOOSE_NEEDS[k])), False) for k in LOOSE]
    kept = [c for c in documents.columns if c not in (text, "base_spans", "spans")]
    found = staged(documents.select(*kept, F.concat(*strict).alias(base), F.concat(*loose).alias(more)), "spans")

    rows = found.select(F.explode(F.concat(F.filter(base, _plausible), more)).alias("s")).groupBy(
        "s.kind", *[f"s.{n}" for n in (*VOTES, *FEATURES)]).count().collect()
    counts = {tuple(r)[:-1]: float(r[-1]) for r in rows}
    by_votes: dict[tuple[int, ...], float] = defaultdict(float)
    for key, n in counts.items():
        by_votes[key[1:1 + len(VOTES)]] += n
    weights = train_classifier(counts, estimate_reliability(dict(by_votes)))

    accepted = F.filter(base, lambda s: s["pattern"] == _YES)
    others = F.filter(F.concat(F.filter(base, lambda s: (s["pattern"] != _YES) & _plausible(s)), more),
                      lambda s: _odds(s, weights) > 0)
    added = F.filter(others, lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    with_base = found.withColumn("base_spans", _short(accepted))
    return with_base.withColumn("spans", _by_kind(F.concat("base_spans", _short(added)))).drop(base, more)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
