"""Find personal data with weakly supervised labelers.

Strict patterns give spans that are always reported. Looser patterns propose
more: addresses written with "(at)", numbers without a country code, card
numbers with a digit wrong. Nobody has labelled those, so three labelers vote on
every proposal: its shape, a gazetteer of known endings and prefixes, and the
words before it. Expectation-maximisation estimates how reliable each labeler is
for each kind of data from how they agree, and the resulting probabilities train
a naive Bayes classifier over features of the span, which has the last word.

All work on texts is done by built-in expressions. Only counts of vote and
feature combinations, a few hundred rows for any corpus, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import table_path, work_folder

KINDS = ("email", "ip", "card", "phone")

# A pattern of one kind begins where a run of its first characters begins, or
# where the last match ended; starting inside a run could match nothing else.
# Possessive quantifiers keep the time linear in the text.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?[\[(]at[\])] ?{_HOST}{{1,63}}+(?: ?(?:[\[(]dot[\])]|\.) ?{_HOST}{{2,63}}+){{1,4}}+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+(?![0-9A-Fa-f:])",
    "card": STRICT["card"],
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ .-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
# A text without these can't match.
_NEEDS = {
    "email": (r"@", r"[\[(]at[\])]"),
    "ip": (r"[0-9]\.[0-9]", r"[0-9A-Fa-f]:[0-9A-Fa-f]"),
    "card": (r"[0-9][ -]?[0-9]",) * 2,
    "phone": (r"\+[0-9]", r"[0-9][ .-][0-9]{3}"),
}

# What the gazetteer knows: mail domains, public network ranges, card issuers, area codes.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|fe80|::1)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(\(|0|[2-9])",
}
# Words that speak for a kind of data shortly before it, and words that speak against.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|address|reach)\b",
    "ip": r"(?i)\b(ip|ipv6|address|host|server|login|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment|cc)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp|contact)\b",
}
AGAINST = r"(?i)\b(version|isbn|issn|doi|invoice|order|page|pages|serial|model|part|article|id|no)\b"
CONTEXT_CHARS = 40
# Matches placed one after another before their places are added to the text's.
RUN = 64
ROUNDS = 50

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
_VOTES = ("shape", "known", "context")
_FEATURES = ("size", "separators")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas use it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Matches with their places in code points: each begins where the text
    before it and the earlier matches end.

    Adding a match to an array copies the array. Runs of matches are therefore
    placed on their own, and whole runs are added up, which keeps long tables of
    numbers cheap. ``before`` ends where the match begins; it reaches back to the
    match before the last one at most, as cutting it out of the text would count
    characters from the text's start.
    """

    def part(between: Column, value: Column, i: Column) -> Column:
        gap = F.get(between, i)
        before = F.concat(F.coalesce(F.concat(F.get(between, i - 1), F.get(found, i - 1)), F.lit("")), gap)
        return F.struct(F.length(gap).alias("gap"), value.alias("value"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), part["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place(parts: Column, first: Column) -> Column:
        run = F.slice(parts, first, F.least(F.lit(RUN), F.size(found) - first + 1))
        return F.aggregate(run, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add)

    def join(done: Column, run: Column) -> Column:
        moved = F.transform(
            run["spans"],
            lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"], s["before"]),
        )
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["runs"], F.array(moved)).alias("runs"))

    parts = _bound(F.split(text, pattern, -1), lambda between: F.transform(found, lambda value, i: part(between, value, i)))
    runs = _bound(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(found), F.lit(RUN)), lambda first: place(p, first)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("runs"))
    located = F.aggregate(runs, start, join, lambda done: F.flatten(done["runs"]))
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "y").when(no, "n").otherwise("-")


def _proposal(kind: str, span: Column, strict: bool) -> Column:
    """A span with the labelers' votes and the classifier's features."""
    value, before = span["value"], span["before"]
    if kind in ("card", "phone"):
        count = F.length(_digits(value))
        shape = _vote(count.isin(10, 11, 15, 16), ~count.between(9, 16))
    else:
        shape = _vote(F.length(value) <= 64, F.length(value) > 128)
    known = value.rlike(GAZETTEER[kind])
    return F.struct(
        F.lit(kind).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.lit(strict).alias("strict"),
        (F.lit("y") if strict else shape).alias("shape"),
        _vote(known, ~known).alias("known"),
        _vote(before.rlike(CONTEXT[kind]), before.rlike(AGAINST)).alias("context"),
        F.least(F.length(value) / 4, F.lit(8)).cast("int").alias("size"),
        F.when(value.rlike("[(\\[]"), "bracket").when(value.contains(" "), "space").when(value.contains("-"), "hyphen")
        .otherwise("none").alias("separators"),
    )


def propose(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``proposals``: strict spans, and loose ones that overlap none of them."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    kept = [f"c{i}" for i in range(len(carry))]
    rows = docs.select(*[F.col(c).alias(k) for c, k in zip(carry, kept)], F.col("text").cast("string").alias("_text"))
    found = {}
    for kind in KINDS:
        for name, patterns, needed in (("strict", STRICT, _NEEDS[kind][0]), ("loose", LOOSE, _NEEDS[kind][1])):
            if (name, kind) != ("loose", "card"):
                found[f"{name}_{kind}"] = F.when(
                    text.rlike(needed), F.regexp_extract_all(text, F.lit(patterns[kind]), F.lit(0))
                ).otherwise(F.array().cast("array<string>"))
    rows = rows.select("*", *[c.alias(n) for n, c in found.items()])
    rows = rows.select(
        *kept, "_text", *[_located(text, F.col(n), (STRICT if n[0] == "s" else LOOSE)[n.split("_")[1]]).alias(n) for n in found]
    )
    strict = {k: F.filter(f"strict_{k}", lambda s: _is_valid(k, s["value"])) for k in KINDS}
    # Card numbers of the right length with a wrong digit.
    loose = {k: F.col(f"loose_{k}") for k in KINDS if k != "card"} | {
        "card": F.filter("strict_card", lambda s: F.length(_digits(s["value"])).between(13, 19) & ~F.call_function("luhn_check", _digits(s["value"])))
    }
    rows = rows.select(*kept, "_text", *[strict[k].alias(f"s_{k}") for k in KINDS], *[loose[k].alias(f"l_{k}") for k in KINDS])
    certain = F.concat(*[F.transform(f"s_{k}", lambda s: F.struct(s["start"], s["end"])) for k in KINDS])
    proposals = []
    for kind in KINDS:
        free = F.filter(
            f"l_{kind}", lambda s: ~F.exists("certain", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
        )
        proposals += [
            F.transform(f"s_{kind}", lambda s: _proposal(kind, s, True)),
            F.transform(free, lambda s: _proposal(kind, s, False)),
        ]
    return rows.withColumn("certain", certain).select(*kept, F.concat(*proposals).alias("proposals")).toDF(*carry, "proposals")


def estimate(counts: dict[tuple[str, ...], int], rounds: int = ROUNDS) -> dict[tuple[str, ...], float]:
    """Probability of being personal data for each combination of votes.

    Expectation-maximisation over two hidden classes; labelers err independently
    and may abstain. At first each is taken to be right four times in five.
    """
    total = sum(counts.values())
    prior = 0.5
    rate = [{"y": (0.8, 0.2), "n": (0.2, 0.8), "-": (1.0, 1.0)} for _ in _VOTES]
    chance: dict[tuple[str, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for labeler, vote in zip(rate, votes):
                yes, no = yes * labeler[vote][0], no * labeler[vote][1]
            chance[votes] = yes / (yes + no)
        prior = (sum(n * chance[v] for v, n in counts.items()) + 1) / (total + 2)
        for i, labeler in enumerate(rate):
            # Four votes' worth of the first belief keep rare labelers from flipping.
            right = {"y": [3.2, 0.8], "n": [0.8, 3.2]}
            for votes, n in counts.items():
                if votes[i] != "-":
                    right[votes[i]][0] += n * chance[votes]
                    right[votes[i]][1] += n * (1 - chance[votes])
            for side in (0, 1):
                both = right["y"][side] + right["n"][side]
                for vote in "yn":
                    labeler[vote] = tuple(right[vote][side] / both if s == side else labeler[vote][s] for s in (0, 1))
    return chance


def train(proposals: DataFrame) -> dict[tuple[str, ...], float]:
    """Log odds of the span classifier for every kind and (feature, value)."""
    names = ("kind", *_VOTES, *_FEATURES)
    spans = proposals.select(F.explode("proposals").alias("p")).select(*[F.col(f"p.{n}").cast("string").alias(n) for n in names])
    rows = spans.groupBy(*names).count().collect()
    votes: dict = defaultdict(lambda: defaultdict(int))
    for r in rows:
        votes[r.kind][tuple(r[v] for v in _VOTES)] += r["count"]
    chance = {kind: estimate(counts) for kind, counts in votes.items()}
    sums: dict = defaultdict(lambda: [0.5, 0.5])
    for r in rows:
        yes = chance[r.kind][tuple(r[v] for v in _VOTES)]
        for key in [("", "")] + [(f, r[f]) for f in (*_VOTES, *_FEATURES)]:
            sums[r.kind, *key][0] += r["count"] * yes
            sums[r.kind, *key][1] += r["count"] * (1 - yes)
    odds = {key: math.log(yes / no) for key, (yes, no) in sums.items()}
    # Beside the kind's own odds, each feature counts by how it shifts them.
    return {(k, f, v): x - (odds[k, "", ""] if f else 0.0) for (k, f, v), x in odds.items()}


def _accepted(weights: dict[tuple[str, ...], float]) -> Column:
    """The proposals that are strict or that the classifier takes for personal data."""
    if not weights:
        return F.col("proposals")
    table = F.create_map(*[F.lit(x) for key, w in sorted(weights.items()) for x in ("|".join(key), w)])

    def odds(p: Column) -> Column:
        parts = [("", F.lit("")), *((f, p[f].cast("string")) for f in (*_VOTES, *_FEATURES))]
        return sum((F.coalesce(F.try_element_at(table, F.concat_ws("|", p["kind"], F.lit(f), v)), F.lit(0.0)) for f, v in parts), F.lit(0.0))

    return F.filter("proposals", lambda p: p["strict"] | (odds(p) > 0))


def _written(spans: Column) -> Column:
    """kind:start:end of each span, by kind in the order of KINDS, then start."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``spans`` to the ``carry`` columns: array of (kind, start, end, strict, ...).

    Kinds are email, ip, card and phone; places are counted in code points, the
    end exclusive. A NULL or empty text has none.
    """
    folder = work_folder(docs.sparkSession, "personal-data")
    propose(docs, carry).write.parquet(folder)
    proposals = docs.sparkSession.read.parquet(folder)
    return proposals.withColumn("spans", _accepted(train(proposals))).drop("proposals")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")), ["doc_id"])
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(strict, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_written(strict), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
