"""Line deduplication, personal data and url verdicts against plain Python.  All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hubpulse.llm import host_reputation, line_windows, personal_data
from hubpulse.llm.words import running_total


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_repeated_windows_are_cut_as_in_a_plain_loop(spark):
    draw = random.Random(3)
    texts = ["\n".join(draw.choice(["a", "b", " c ", "d", "", "e f"]) for _ in range(draw.randint(0, 25))) for _ in range(80)]
    left, seen = {}, set()
    for number, text in enumerate(texts):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        cut = set()
        for run in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[i].strip() for i in run)
            if window in seen:
                cut |= set(run)
            seen.add(window)
        left[number] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    assert {r.doc_id: r.text for r in line_windows.drop_repeated_lines(_docs(spark, texts)).collect()} == left


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 70_000])
def test_running_total(spark, size):
    row = spark.range(1).select(running_total(F.array_repeat(F.lit(3), size)).alias("sums")).first()
    assert row.sums == list(range(3, 3 * size + 1, 3))


def _base_spans(text):
    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(t - 9 * (t > 9) for t in twice) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return {f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in tests.items()
            for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))}


def test_base_spans_equal_plain_patterns(spark):
    draw = random.Random(8)
    parts = ["a.b@c.example.org", "x@y", "10.0.0.3", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (202) 555-0101",
             "é", "😀", "+49", ".", "@", "-", " ", "word", "7"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(300)]
    for r in personal_data.find(_docs(spark, texts)).collect():
        expected = _base_spans(texts[r.doc_id])
        assert expected <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(expected)


def test_secrets_are_found_and_long_words_are_not(spark):
    draw = random.Random(4)
    secrets = [f'text token = "{draw.getrandbits(160):040x}" text' for _ in range(40)]
    words = ["see " + "".join(draw.choices("abcdefgh", k=30)) + " there" for _ in range(40)]
    mails = [f"write to a{i}@example.org" for i in range(40)]
    found = {r.doc_id: r.spans for r in personal_data.find(_docs(spark, secrets + words + mails)).collect()}
    assert all(found[i] == "secret:14:54" for i in range(40))
    assert all(found[i] == "" for i in range(40, 80))


def test_very_many_spans_in_a_text(spark):
    row = personal_data.find(_docs(spark, ["a@b.example " * 30_000])).first()
    assert row.n_email == 30_000 and row.spans.endswith(f"email:{12 * 29_999}:{12 * 29_999 + 11}")


def test_hosts_with_poor_pages_are_blocked(spark):
    """Labels of pages drawn with a known rate per host."""
    draw = random.Random(6)
    rates = {f"h{i}.site{i % 7}.example.{end}": rate for i in range(40) for end, rate in (("com", 0.95), ("net", 0.1))}
    rows = [(n, f"http://{host}/{'x' * (60_000 if n == 5 else 5)}", draw.random() < rate)
            for host, rate in rates.items() for n in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    verdicts = host_reputation.judge(pages, {}, F.col("good")).select("host", "verdict").distinct().collect()
    assert {r.host: r.verdict for r in verdicts} == {h: "allow" if rate > 0.5 else "block" for h, rate in rates.items()}


def test_priors_leave_out_the_hosts_own_pages(spark):
    """A host alone under its domain and suffix leans on the overall share, not on itself."""
    rows = [("lone.example.com", False)] + [(f"h{i}.example.net", i % 4 > 0) for i in range(40) for _ in range(20)]
    shares = {r.host: r.share for r in host_reputation.reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    counts = spark.createDataFrame(rows, "host string, good boolean").groupBy("host").agg(
        F.count("good").alias("n"), F.sum(F.col("good").cast("int")).alias("k"))
    mean, strength = host_reputation._strength(counts)
    assert shares["lone.example.com"] == pytest.approx(strength * mean / (1 + strength))
