"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds a count, or a count as a percentage of another.  All counts
of a document come from one expression over its words and lines, so filtering
reads the text once and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.words import BLANKS, bind, windows, without, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on was are "
    "der die das und in zu den von mit ist im nicht ein eine für auf "
    "le la les de des et un une en du que qui dans est pour "
    "el los las y que por con para una del se no al lo su"
).split()


@dataclass(frozen=True)
class Rule:
    """``part`` must lie in [low, high]; with ``whole``, its percentage of ``whole`` must."""

    name: str
    part: str
    low: int | None = None
    high: int | None = None
    whole: str | None = None


# The first two rules reject on their own in every configuration.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_windows", "n_repeat_words", high=50, whole="n_words"),
)
RULES = (
    Rule("word_length", "word_chars", low=200, high=1500, whole="n_words"),
    Rule("symbols", "n_symbols", high=10, whole="n_words"),
    Rule("words_without_letters", "n_plain_words", high=20, whole="n_words"),
    Rule("stop_words", "n_stop_words", low=2, whole="n_words"),
    Rule("repeated_lines", "n_dup_lines", high=60, whole="n_lines"),
)


def _words_in_repeats(tokens: Column, length: int = 3) -> Column:
    """How many words lie in a window of ``length`` words that the text holds twice or more."""
    bits = 30  # room for any position in a text

    def hashed(i: Column) -> Column:
        return F.xxhash64(*(F.get(tokens, i + k) for k in range(length)))

    def alike(x: Column, y: Column) -> Column:
        return F.shiftright(x.bitwiseXOR(y), bits) == 0

    def maybe_repeated(packed: Column) -> Column:
        # Part of a hash and a position in one number sort fast; few windows pass this first look.
        near = F.filter(packed, lambda x, k: alike(F.get(packed, k - 1), x) | alike(F.get(packed, k + 1), x))
        at = F.transform(near, lambda x: x.bitwiseAND(F.lit((1 << bits) - 1)).cast("int"))
        return F.sort_array(F.transform(at, lambda i: F.struct(hashed(i).alias("h"), i.alias("i"))))

    def starts(exact: Column) -> Column:
        same = F.filter(exact, lambda x, k: (F.get(exact, k - 1)["h"] == x["h"])
                        | (F.get(exact, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def count_words(at: Column) -> Column:
        # Each start adds the words that the window before it has not covered.
        return F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(length), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def covered(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(h, bits).bitwiseOR(i.cast("long")))
        exact = bind(F.sort_array(packed), lambda p: maybe_repeated(p))
        return count_words(bind(exact, lambda e: starts(e)))

    # Most texts repeat no window, which a plain hash set shows.
    return bind(windows(tokens, length, hashed), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))


def measures(text: Column) -> Column:
    """A struct of the counts that rules refer to.  A NULL text counts as empty."""
    body = F.coalesce(text, F.lit(""))
    symbols = F.char_length(body) - F.char_length(without(body, SYMBOLS))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def counts(w: Column, ln: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "n_symbols": symbols,
            "n_lines": F.size(ln),
            "n_dup_lines": F.size(ln) - F.size(F.array_distinct(ln)),
            "n_repeat_words": _words_in_repeats(w),
            "n_plain_words": F.size(F.filter(w, lambda x: ~x.rlike(r"\p{L}"))),
            "n_stop_words": F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))),
        }
        return F.struct(*(c.cast("long").alias(k) for k, c in found.items()))

    return bind(words(text), lambda w: bind(lines, lambda ln: counts(w, ln)))


def broken(rule: Rule, m: Column) -> Column:
    """Whether measures ``m`` break a rule; a percentage of nothing breaks none."""
    scale, whole = (100, m[rule.whole]) if rule.whole else (1, F.lit(1))
    out = F.lit(False)
    if rule.low is not None:
        out = out | (scale * m[rule.part] < rule.low * whole)
    if rule.high is not None:
        out = out | (scale * m[rule.part] > rule.high * whole)
    return out


def any_broken(rules: tuple[Rule, ...], m: Column) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | broken(rule, m)
    return out


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document row: ``doc_id``, its counts, ``base_failed``, ``kept`` and the broken rules.

    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty
    texts have no words and are not kept; copies get equal rows; an empty
    table gives an empty result.
    """
    every = BASE_RULES + rules
    m = F.col("m")
    names = F.array_compact(F.array(*(F.when(broken(r, m), F.lit(r.name)) for r in every)))
    return (
        docs.select("doc_id", measures(docs["text"]).alias("m"))
        .select("doc_id", "m.*", any_broken(BASE_RULES, m).alias("base_failed"),
                (~any_broken(every, m)).alias("kept"), names.alias("broken_rules"))
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns."""
    return docs.where(bind(measures(docs["text"]), lambda m: ~any_broken(BASE_RULES + rules, m)))
