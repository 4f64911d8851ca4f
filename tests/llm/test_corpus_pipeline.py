"""All stages in a row over a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    draw = random.Random(9)
    words = ["the", "and", "of", "to", "is", "in", "that", "with", *("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(3, 9))) for _ in range(900))]

    def prose(lines):
        return [" ".join(draw.choices(words[:8], k=4) + draw.choices(words, k=9)).capitalize() + "." for _ in range(lines)]

    passage, question = prose(4), " ".join(draw.sample(words[8:], 20))
    good = {i: prose(12) for i in range(10)}
    texts = {i: "\n".join(lines) for i, lines in good.items()}
    texts[10] = "\n".join(prose(10) + passage)
    texts[11] = "\n".join(passage + prose(10))  # loses the passage
    texts[12] = texts[3]  # a copy
    texts[13] = "\n".join(prose(6) + [question] + prose(6))  # holds a benchmark item
    texts[14] = "too short"
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i: found.get(i) for i in range(11)} == {i: texts[i] for i in range(11)}
    assert found[11] == texts[11].split("\n", 4)[4]
    assert not {13, 14} & set(found)
    assert not found.get(12)
