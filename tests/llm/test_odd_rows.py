"""Every operator on odd tables: NULLs, empty texts, repeated rows, clashing columns, no rows.

All texts are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from hubpulse.llm import (
    factorisation, hmm, host_reputation, line_windows, personal_data, pieces, quality_rules, simhash, tag_paths, templates,
)
from hubpulse.llm.queries import pieces_file

LONG = " ".join(f"word{i % 700}" for i in range(60_000))
TEXTS = [(1, "one two three\nfour five\nsix seven\neight"), (1, "one two three\nfour five\nsix seven\neight"), (1, "another text"),
         (None, None), (None, "no id here"), (2, ""), (3, " \n\t "), (4, LONG), (5, None)]
# Names that the operators also use themselves.
EXTRA = ["row", "doc", "score", "cut", "h1", "fingerprint", "item"]


@pytest.fixture(params=["odd", "none"])
def docs(spark, request):
    rows = TEXTS if request.param == "odd" else []
    named = spark.createDataFrame(rows, "doc_id long, text string")
    return named.withColumns({name: F.lit("x") for name in EXTRA})


def _benchmark(spark):
    return spark.createDataFrame([(1, "four five six seven eight nine"), (None, None), (2, "")], "item_id long, text string")


PER_ROW = {
    "rules": lambda spark, d: quality_rules.judge(d),
    "classifier": lambda spark, d: factorisation.score(
        d, factorisation.train(d, spark.createDataFrame([(1, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int"))),
    "personal data": lambda spark, d: personal_data.find(d),
    "language model": lambda spark, d: hmm.score(d.withColumn("training", F.col("doc_id") != 4)),
    "pieces": lambda spark, d: pieces.encode_and_decode(d, pieces_file()),
    "near duplicates": lambda spark, d: simhash.near_duplicates(d).select(F.col("doc.id").alias("doc_id"), "component_id"),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row_and_equal_ones_for_copies(spark, docs, name):
    found = PER_ROW[name](spark, docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    if found:
        ones = [repr(r) for r in found if r.doc_id == 1]
        assert len(set(ones)) <= 2


STAGES = {
    "rules": lambda spark, d: quality_rules.keep_good(d),
    "lines": lambda spark, d: line_windows.drop_repeated_lines(d),
    "near duplicates": lambda spark, d: simhash.keep_one_of_each(d),
    "benchmark": lambda spark, d: templates.drop_leaks(d, _benchmark(spark)),
}


@pytest.mark.parametrize("name", STAGES)
def test_filters_keep_all_columns(spark, docs, name):
    kept = STAGES[name](spark, docs)
    assert kept.columns == docs.columns
    assert all(r.score == "x" for r in kept.collect()) and kept.count() <= docs.count()


def test_odd_pages(spark):
    rows = [(1, None, None), (None, "http://a.example.org/x", ""), (2, "no scheme", "text only"), (2, "HTTP://B.example.com?q=/", "<p"),
            (3, "https://b.example.com/a/b?c#d", "<p>a < b &amp; c<!-- x --><script>if (a<b) '</p>'</script></p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    for given in (pages, pages.limit(0)):
        assert tag_paths.extract(given).count() == given.count()
        verdicts = host_reputation.judge(given, {"org/": "allow"}, F.lit(None).cast("boolean"))
        assert verdicts.count() == given.count()
    assert [r.text for r in tag_paths.extract(pages).collect()] == ["", "", "text only", "<p", "a < b & c"]
    got = {(r.host, r.path, r.rule) for r in host_reputation.judge(pages, {"org/": "allow"}, F.lit(True)).collect()}
    assert got == {("", "", None), ("a.example.org", "/x", "org/"), ("b.example.com", "", None), ("b.example.com", "/a/b", None)}
