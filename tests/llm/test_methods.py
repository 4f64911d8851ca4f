"""Each method against a brute-force version, an exact round trip or held-out accuracy.  All texts are made up."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubpulse.llm import factorisation, hmm, host_reputation, line_windows, personal_data, pieces, quality_rules, simhash, templates
from hubpulse.llm.components import connected_components
from hubpulse.llm.queries import pieces_file


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_repeated_words_are_those_in_repeated_windows(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abcd") for _ in range(draw.randint(0, 40))) for _ in range(60)]
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.judge(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = Counter(zip(words, words[1:], words[2:]))
        held = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert got[i] == len(held)


def test_first_copy_of_every_line_stays_and_later_passages_go(spark):
    passage = "alpha line\nbeta line\ngamma line\ndelta line"
    texts = [f"start\n{passage}\nend", f"{passage}\nown ending", "beta line\n\ngamma line\nlone", "same\n" * 9]
    left = {r.doc_id: r.text for r in line_windows.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert left[0] == texts[0] and left[1] == "own ending" and left[2] == texts[2]
    assert left[3].split() == ["same"]
    lines = {line for t in texts for line in t.split("\n")}
    assert lines == {line for t in left.values() for line in t.split("\n")} | {""}


def test_links_equal_brute_force(spark):
    """Crowded and sparse fingerprints, against all pairs."""
    draw = random.Random(2)
    marks = {draw.getrandbits(64) for _ in range(300)}
    for _ in range(3):
        marks |= {m ^ (1 << draw.randrange(64)) for m in draw.sample(sorted(marks), 150)}
    crowd = draw.getrandbits(64)
    marks |= {crowd ^ (1 << a) ^ (1 << b) for a, b in product(range(14), repeat=2)}
    values = sorted(int(np.uint64(m).astype(np.int64)) for m in marks)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    root = {r.node: r.root for r in connected_components(pairs).collect()}
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    assert {v: root.get(v, v) for v in values} == {v: top(v) for v in values}


def test_forward_recursion_equals_the_sum_over_paths():
    model = hmm.first_guess(4)
    text = np.array([0, 3, 1, 2], np.int16)
    total = 0.0
    for path in product(range(hmm.STATES), repeat=len(text)):
        p = model.start[path[0]]
        for t, state in enumerate(path):
            p *= model.emit[text[t], state] * (model.move[path[t - 1], state] if t else 1)
        total += p
    assert np.allclose(hmm.log_likelihoods(model, [text, text[:1]])[0], np.log(total))


@pytest.mark.parametrize("segment", [1, 2, 3, 128])
def test_expected_counts_equal_all_paths_across_segments(segment):
    """Sums over every path of states, for texts that cross the borders of segments."""
    model, texts = hmm.first_guess(4), [np.array(t, np.int16) for t in ([0, 3, 1, 2, 0], [2, 2], [1])]
    starts, moves, emits = np.zeros(hmm.STATES), np.zeros((hmm.STATES, hmm.STATES)), np.zeros((5, hmm.STATES))
    for text in texts:
        paths = np.array(list(product(range(hmm.STATES), repeat=len(text))))
        p = model.start[paths[:, 0]] * model.emit[text[0], paths[:, 0]]
        for t in range(1, len(text)):
            p = p * model.move[paths[:, t - 1], paths[:, t]] * model.emit[text[t], paths[:, t]]
        p /= p.sum()
        np.add.at(starts, paths[:, 0], p)
        for t in range(len(text)):
            np.add.at(emits, (text[t], paths[:, t]), p)
            if t:
                np.add.at(moves, (paths[:, t - 1], paths[:, t]), p)
    (block,) = hmm.side_by_side(texts[::-1], 4)
    got = hmm.expected_counts(model, block, segment)
    assert np.allclose(got[0], starts, atol=1e-4) and np.allclose(got[1], moves, atol=1e-4)
    assert np.allclose(got[2][:-1], emits[:-1], atol=1e-4)


def test_only_frequent_words_reach_the_driver(spark, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 10)
    rows = [(hmm.END, 3)] + [(b"w%d" % i, 1000 - i) for i in range(6)] + [(b"rare%d" % i, 1) for i in range(500)]
    words = hmm.vocabulary(spark.createDataFrame([(bytearray(w), n) for w, n in rows], "word binary, n long"))
    assert list(words.place) == [hmm.END, *(b"w%d" % i for i in range(6))]
    assert (words.distinct, words.total) == (len(rows), sum(n for _, n in rows))


def test_language_model_beats_word_frequencies_on_unseen_texts(spark):
    draw = random.Random(1)
    tongues = ["red green blue black white".split(), "one two three four five".split()]
    texts = [" ".join(draw.choices(tongues[i % 2], k=30)) for i in range(200)]
    docs = _docs(spark, texts).withColumn("training", F.col("doc_id") < 150)
    unseen = [r for r in hmm.score(docs).collect() if not r.training]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_pieces_equal_the_reference_library_and_decode_back(spark):
    import sentencepiece
    texts = ["Hello  world,\n this is a téxt. ", "日本語 😀\ttabs", "aaaaaaaaaaaa bbbb", "   ", "\n\n", "antidisestablishmentarianism 12345 1.5e-9"]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_file())
    for r in pieces.encode_and_decode(_docs(spark, texts), pieces_file()).collect():
        assert r.ids == model.encode(texts[r.doc_id]) and r.decoded == texts[r.doc_id] and r.n_pieces == len(r.ids)


def test_reparameterised_questions_leak_only_if_consistent(spark):
    item = "If Tom buys 12 apples and later Tom eats 5 of them, how many of the 12 apples are left for Anna"
    texts = [f"Intro here. {item}. And more.", item.replace("Tom", "Ravi").replace("12", "90").replace("5", "7"),
             item.replace("Tom buys 12", "Ravi buys 90"), "Nothing of the kind stands in this text about apples.", item.upper()]
    found = templates.leaks(_docs(spark, texts), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.exact for r in found} == {0: True, 1: False, 4: True}


def test_copies_in_other_capitals_leak(spark):
    item = "If Tom buys 12 km of rope and later Tom sells 5 km of it, how much rope is left for Anna"
    forms = [item, item.lower(), item.upper(), item.title()]
    for given in forms:
        found = templates.leaks(_docs(spark, forms), spark.createDataFrame([(7, given)], "item_id long, text string")).collect()
        assert {r.doc_id for r in found} == {0, 1, 2, 3}


def test_added_words_and_equal_new_numbers_leak(spark):
    item = ("Tom Smith has a farm with 12 cows and 5 goats near the old river bank and every single morning before the sun "
            "comes up over the hills the farmer Tom Smith milks all of them by hand")
    new = item.replace("Tom Smith", "Ravi Kumar")
    texts = [item.replace("every single", "every other single"), item.replace("12", "7").replace("5", "7"),
             new.replace("every single", "every other single"), item.replace("farm with 12", "farm with 13"),
             f"{new[::-1]} {new} {new}", item.replace("Tom Smith has", "Ravi Kumar has").replace("12", "7").replace("all of", "both of")]
    found = templates.leaks(_docs(spark, texts), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.exact for r in found} == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_personal_data_places(spark):
    text = "é mail a.b@c.example.org now, call +1 (202) 555-0101; card 4111 1111 1111 1111, ip 10.0.0.300 and 10.0.0.30"
    r = personal_data.find(_docs(spark, [text, "9" * 50_000, "a@" * 9_000 + "b.c" * 9_000])).where("doc_id = 0").first()
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1)
    shown = {k: text[int(a):int(b)] for k, a, b in (s.split(":") for s in r.spans.split(","))}
    assert shown == {"email": "a.b@c.example.org", "ip": "10.0.0.30", "card": "4111 1111 1111 1111", "phone": "+1 (202) 555-0101"}


def test_labelers_that_agree_are_trusted():
    belief = personal_data.reliabilities({(True, True, True): 80, (True, True, False): 20, (False, False, False): 90, (False, False, True): 10})
    assert belief[True, True, False] > 0.9 and belief[False, False, True] < 0.1


def test_pair_terms_equal_the_sum_over_pairs():
    draw = np.random.default_rng(0)
    machine = factorisation.Machine(0.3, draw.normal(size=20), draw.normal(size=(20, 3)))
    ids, x = np.array([2, 5, 11, 19]), draw.normal(size=4)
    pairs = sum(machine.vectors[ids[i]] @ machine.vectors[ids[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert np.isclose(machine.parts([(ids, x)])[0][0], 0.3 + machine.weights[ids] @ x + pairs)


def test_classifier_on_held_out_documents(spark, data_root):
    from hubpulse.llm.queries import document_quality
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    rates = judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert all(r.right > 0.95 for r in rates)


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("big.good.example.net", True)] * 200 + [("new.good.example.net", False)] + [("spam.bad.example.com", False)] * 50
    hosts = {r.host: r for r in host_reputation.reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert hosts["big.good.example.net"].bound > 0.5 > hosts["spam.bad.example.com"].share
    assert hosts["new.good.example.net"].share > 0
    assert all(h.bound < h.share for h in hosts.values())


def test_sites_under_a_long_suffix_are_strangers(spark):
    rules = host_reputation.suffix_rules()
    hosts = ["a.b.com.mx", "x.or.jp", "a.www.ck", "a.b.c.ck", "www.example.com", "co.uk", "localhost", "", "a.b.xn--55qx5d.cn"]
    assert [host_reputation.split_host(h, rules)[1] for h in hosts] == [
        "b.com.mx", "x.or.jp", "www.ck", "b.c.ck", "example.com", "co.uk", "localhost", "", "b.xn--55qx5d.cn"]
    rows = [("good.com.mx", True)] * 200 + [("new.com.mx", False), ("new.good.com.mx", False)] + [("bad.example.com", False)] * 50
    found = {r.host: r.share for r in host_reputation.reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert found["new.com.mx"] < found["new.good.com.mx"]
