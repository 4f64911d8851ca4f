"""Personal data in text, found by weak supervision.

Patterns propose spans.  Three labelers vote on each: its exact form, lists of
known parts (the gazetteer) and the words before it.  Expectation
maximisation estimates how reliable the labelers are from how often they
agree, without any labelled text; its verdicts train a classifier on the
span's own features, which decides on the loosely matched spans.  Strictly
matched spans of the four base kinds always stay.

Texts are read once, by built-in functions.  Only counts per combination of
votes and features, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.words import bind, running_total
from hubpulse.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
Test = Callable[[Column, Column], Column]  # of a match and of its digits


def _matches(pattern: str) -> Test:
    return lambda value, digits: value.rlike(pattern)


def _digits(pattern: str) -> Test:
    return lambda value, digits: digits.rlike(pattern)


@dataclass(frozen=True)
class Source:
    """One pattern.  None restarts inside a run that failed, so long runs cost linear time."""

    kind: str
    pattern: str
    needs: str  # a cheaper pattern that every text with a match has
    valid: Test
    form: Test  # the vote on how it is written
    known: Test  # the gazetteer's vote
    context: str  # words that stand before a real one
    strict: bool = True  # of the base kinds: always stays


_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOMAIN_END = r"(?i)\W(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)[\])]?$"
_SECRET = "A-Za-z0-9+/_-"
ANY: Test = lambda value, digits: F.lit(True)
SOURCES = (
    Source("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
           ANY, _matches(r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$"), _matches(_DOMAIN_END), "mail|contact|write|at"),
    Source("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
           _matches(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), _matches(r"^(?!.*\b0[0-9])"), _matches(r"^(?!0|127|255)"),
           "ip|host|address|server|from"),
    # Shorter runs of digits are never cards, so they need not become matches.
    Source("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", "[0-9](?:[ -]?[0-9]){15}",
           lambda value, digits: F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits),
           _matches(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"), _digits("^(4|5[1-5]|2[2-7]|6)"),
           "card|visa|credit|pay|number"),
    Source("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
           lambda value, digits: F.char_length(digits).between(8, 15), _matches(r"^(?!.*[.-][ .-])"),
           _digits("^(1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"), "phone|call|tel|mobile|fax"),
    Source("email", rf"(?i)(?<![{_LOCAL}])[{_LOCAL}]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]++)++",
           r"(?i)[\[(]at[\])]", ANY, _matches(r"(?i)[\[(]dot[\])] ?[a-z]{2,}$"), _matches(_DOMAIN_END),
           "mail|contact|write", False),
    Source("phone", r"(?<![0-9+] ?|\+[0-9]{1,3}[ .-]{1,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
           "[0-9]{3}[ .-][0-9]{4}", ANY, _matches(r"^\(|([ .-])[0-9]{3}\1"), _digits("^[2-9]"), "phone|call|tel|mobile|fax", False),
    Source("name", r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
           r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? \p{Lu}", ANY, _matches(r" .* "),
           _matches(r"^(Mr|Mrs|Ms|Dr|Prof)\.? "), "dear|by|with|from|named", False),
    # Access tokens and keys.  Long words and paths have the same characters; the votes tell them apart.
    Source("secret", rf"(?<![{_SECRET}])[{_SECRET}]{{20,}}+", rf"(?<![{_SECRET}])[{_SECRET}]{{20}}", ANY,
           _matches("^(?=.*[0-9])(?=.*[A-Za-z])(?!.*[A-Za-z]{12})"),
           _matches("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:sk|pk|ghp|xox[abp]|AKIA)[A-Za-z0-9_-]+)$"),
           "token|key|secret|password|passwd|credentials?|auth", False),
)
# Characters before a span in which its context may stand.
BEFORE = 40
SPAN = "struct<source:int,start:int,end:int,form:boolean,known:boolean,context:boolean,mixed:boolean,long:boolean>"
VOTES = ("form", "known", "context")
FEATURES = ("source", "mixed", "long", "context")


def _spans(text: Column, number: int, source: Source) -> Column:
    """All valid matches of a source, with their places in code points (the end is exclusive)."""
    def located(gaps: Column, values: Column) -> Column:
        lengths = F.transform(values, lambda value, i: F.char_length(F.get(gaps, i)) + F.char_length(value))
        return bind(running_total(lengths), lambda ends: F.transform(values, lambda value, i: F.struct(
            (F.get(ends, i) - F.char_length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
            F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"))))

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    def described(s: Column) -> Column:
        return F.struct(
            F.lit(number).alias("source"), s["start"].alias("start"), s["end"].alias("end"),
            source.form(s["value"], digits(s)).alias("form"), source.known(s["value"], digits(s)).alias("known"),
            s["before"].rlike(rf"(?i)(?<!\p{{L}})(?:{source.context})(?!\p{{L}})").alias("context"),
            (s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")).alias("mixed"), (F.char_length(s["value"]) > 16).alias("long"))

    found = bind(F.split(text, source.pattern, -1), lambda gaps: bind(
        F.regexp_extract_all(text, F.lit(source.pattern), F.lit(0)), lambda values: located(gaps, values)))
    valid = F.filter(found, lambda s: source.valid(s["value"], digits(s)))
    quick = text.contains("@") if source.needs == "@" else text.rlike(source.needs)
    return F.when(quick, F.transform(valid, lambda s: described(s))).otherwise(F.array()).cast(f"array<{SPAN}>")


def reliabilities(votes: dict[tuple[int, bool, bool], int], rounds: int = 30) -> dict[tuple[int, bool, bool], float]:
    """How likely each combination of votes marks personal data, by expectation maximisation.

    ``votes`` counts spans per combination.  Labelers are taken as independent
    given the truth; each has a rate of yes-votes on real and on false spans.
    """
    belief = {v: (1 + sum(v)) / (2 + len(v)) for v in votes}  # at first: the share of yes-votes
    for _ in range(rounds):
        real = sum(n * belief[v] for v, n in votes.items())
        false = sum(n * (1 - belief[v]) for v, n in votes.items())
        yes = [(
            (1 + sum(n * belief[v] for v, n in votes.items() if v[i])) / (2 + real),
            (1 + sum(n * (1 - belief[v]) for v, n in votes.items() if v[i])) / (2 + false),
        ) for i in range(len(VOTES))]
        for v in votes:
            odds = math.log((1 + real) / (1 + false))
            odds += sum(math.log(a / b) if said else math.log((1 - a) / (1 - b)) for said, (a, b) in zip(v, yes))
            belief[v] = 1 / (1 + math.exp(-odds))
    return belief


def accepted(cells: list[tuple[tuple, tuple, int]]) -> set[tuple]:
    """The feature combinations that a naive Bayes classifier takes for personal data.

    ``cells`` holds (votes, features, count); the labelers' joint verdicts on
    the votes are the classifier's training labels.
    """
    votes: dict[tuple, int] = defaultdict(int)
    for said, _, n in cells:
        votes[said] += n
    belief = reliabilities(votes)
    seen = defaultdict(lambda: [1.0, 1.0])  # real and false spans, per source and per feature value within it
    for said, (source, *features), n in cells:
        for key in [source, *((source, f) for f in enumerate(features))]:
            seen[key][0] += n * belief[said]
            seen[key][1] += n * (1 - belief[said])

    def odds(source: int, *features: bool) -> float:
        real, false = seen[source]
        return math.log(real / false) + sum(
            math.log(seen[source, f][0] / real) - math.log(seen[source, f][1] / false) for f in enumerate(features))

    return {features for _, features, _ in cells if odds(*features) > 0}


def find(docs: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``.

    ``spans`` lists all spans as ``kind:start:end`` by kind, then place.  The
    counts and the hash (of the same notation) cover the strict spans alone.
    NULL and empty texts have none; copies get equal rows, though they count
    towards the estimates as often as they occur; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(docs["text"], F.lit(""))
    every = F.concat(*(_spans(text, i, s) for i, s in enumerate(SOURCES)))
    found = docs.select("doc_id", every.alias("found")).checkpoint()

    strict = [i for i, s in enumerate(SOURCES) if s.strict]
    spans = found.select(F.inline("found"))
    names = list(dict.fromkeys(VOTES + FEATURES))
    cells = [(tuple(r[v] for v in VOTES), tuple(r[f] for f in FEATURES), r["count"])
             for r in spans.groupBy(*names).count().collect()]
    keep = [F.struct(*(F.lit(v).alias(f) for v, f in zip(c, FEATURES))) for c in sorted(accepted(cells))]

    def passes(s: Column) -> Column:
        learned = F.struct(*(s[f].alias(f) for f in FEATURES)).isin(*keep) if keep else F.lit(False)
        return s["source"].isin(strict) | learned

    order = list(dict.fromkeys(s.kind for s in SOURCES))

    def listed(of: Column) -> Column:
        placed = F.transform(of, lambda s: F.struct(
            F.get(F.array(*(F.lit(order.index(x.kind)) for x in SOURCES)), s["source"]).alias("kind"),
            s["start"].alias("start"), s["end"].alias("end")))
        return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(
            ":", F.get(F.array(*map(F.lit, order)), s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["source"].isin(strict))
    places = F.transform("found", lambda s: s["source"])
    counts = [(F.size(places) - F.size(F.array_remove(places, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.filter("found", passes)).alias("spans"))
