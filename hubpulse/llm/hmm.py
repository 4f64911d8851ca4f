"""Hidden Markov language model over words, trained and scored on Spark.

Counting: every word of the training documents is counted, in full.  The most
frequent words are symbols of their own; each other word belongs to a class
by its ending, so the model's size does not depend on the corpus, while a
word's share of its class comes from the full counts:

    P(word | state) = P(symbol | state) * (count + 1) / (class total + class words + 1)

Training: Baum-Welch.  Each task runs the scaled forward and backward
recursions over its whole documents and adds up expected counts; Spark sums
those per symbol.  Scoring: the scaled forward recursion over the whole
text gives its exact likelihood.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hubpulse.session import checkpoint_root

STATES = 8
ROUNDS = 5
OWN_SYMBOLS = 3000
CLASSES = 1000
# Frequent words whose counts every task holds; the bound on their length bounds that table's size.
FREQUENT, LONGEST = 50_000, 64
# Bins per doubling of a word's count, from which the frequent words are told.
BINS = 16
# Training works on texts side by side: so many at most, with so many tokens in all, a segment of steps at a time.
TEXTS, TOKENS, SEGMENT = 4096, 2**22, 128
END = b""  # cannot be a word


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``docs``, the end token included."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter[bytes] = Counter()
            for text in frame["text"]:
                found.update(tokens(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    """The class of a word without a symbol of its own."""
    return crc32(word[-3:]) % CLASSES


class Vocabulary:
    """What tasks need to turn words into symbols and to score the frequent ones."""

    def __init__(self, total: int, distinct: int, frequent: list[bytes], counts: np.ndarray, class_size: np.ndarray):
        """``frequent`` by falling count, the first with symbols of their own; a class's size is its
        tokens, plus its words, plus one."""
        self.total, self.distinct = total, distinct
        self.own = min(OWN_SYMBOLS, len(frequent))
        self.place = {w: i for i, w in enumerate(frequent)}
        classes = np.array([ending(w) for w in frequent], np.int16)
        self.symbol = np.arange(len(frequent), dtype=np.int16)
        self.symbol[self.own :] = self.own + classes[self.own :]
        self.gain = np.log10(counts + 1)
        self.class_log = np.log10(class_size)
        self.inner = self.gain - self.class_log[classes]
        self.inner[: self.own] = 0

    def encode(self, words: list[bytes]) -> tuple[int, float, float, bytes, list[bytes]]:
        """Known words, log10 sums of counts and of shares in classes, symbols, and the words left to look up."""
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        missing = np.flatnonzero(place < 0)
        rare = [words[i] for i in missing]
        if not rare:
            return len(words), self.gain[place].sum(), self.inner[place].sum(), self.symbol[place].tobytes(), rare
        classes = np.fromiter(map(ending, rare), np.int16, len(rare))
        known = np.delete(place, missing)
        symbols = np.empty(len(words), np.int16)
        symbols[place >= 0] = self.symbol[known]
        symbols[missing] = self.own + classes
        inner = self.inner[known].sum() - self.class_log[classes].sum()
        return len(known), self.gain[known].sum(), inner, symbols.tobytes(), rare


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, frequent words and class sizes from the full word counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    group = F.crc32(F.substring("word", -3, 3)) % CLASSES
    sizes = np.ones(CLASSES)
    for row in counts.groupBy(group.cast("int").alias("c")).agg((F.sum("n") + F.count("*")).alias("n")).collect():
        sizes[row.c] += row.n
    # How often counts occur tells from which count on words are frequent, so only those are collected.
    short = counts.where(F.length("word") <= LONGEST)
    group = F.floor(F.log2("n") * BINS).cast("int")
    least, taken = None, 0
    for row in sorted(short.groupBy(group.alias("group")).agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += row.words
        if taken > FREQUENT:
            break
        least = row.group
    chosen = (F.col("word") == F.lit(END)) | (group >= least if least is not None else F.lit(False))
    top = sorted(short.where(chosen).collect(), key=lambda r: (bytes(r.word) != END, -r.n, bytes(r.word)))
    words, numbers = [bytes(r.word) for r in top], np.array([r.n for r in top], np.float64)
    for word, n in zip(words[:OWN_SYMBOLS], numbers):
        sizes[ending(word)] -= n + 1
    return Vocabulary(total.n, total.words, words, numbers, sizes)


@dataclass
class Model:
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (symbols + 1, states); the last row is padding, which every state emits


def first_guess(symbols: int, seed: int = 7) -> Model:
    """Uneven random distributions, so that training can tell the states apart."""
    draw = np.random.default_rng(seed)
    emit = draw.uniform(0.5, 1.5, (symbols + 1, STATES)) / symbols
    emit[-1] = 1
    move = draw.uniform(0.5, 1.5, (STATES, STATES)) + 4 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), move / move.sum(1, keepdims=True), emit)


def _forward(model: Model, symbols: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled emissions and states (step, state, text) of a segment that follows the states ``before``."""
    steps, many = symbols.shape
    emit, move = model.emit.T.astype(np.float32), model.move.T.astype(np.float32)
    seen, states = np.empty((steps, STATES, many), np.float32), np.empty((steps, STATES, many), np.float32)
    now = before
    for t in range(steps):
        np.take(emit, symbols[t], 1, seen[t])
        now = (np.repeat(model.start.astype(np.float32)[:, None], many, 1) if now is None else move @ now) * seen[t]
        scale = 1 / now.sum(0)
        seen[t] *= scale
        now = np.multiply(now, scale, states[t])
    return seen, states


def expected_counts(model: Model, symbols: np.ndarray, segment: int = SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole texts, given as symbols (step, text) with padding at their ends.

    The first pass keeps the states at the borders of segments alone; each
    segment is then run again on the way back.  So memory hardly grows with
    the length of a text.
    """
    starts, borders = range(0, len(symbols), segment), [None]
    for at in starts[:-1]:
        borders.append(_forward(model, symbols[at : at + segment], borders[-1])[1][-1].copy())
    move, size = model.move.astype(np.float32), len(model.emit)
    moves, emits, back = np.zeros((STATES, STATES)), np.zeros((size, STATES)), np.ones((STATES, symbols.shape[1]), np.float32)
    for at, border in zip(reversed(starts), reversed(borders)):
        part = symbols[at : at + segment]
        seen, states = _forward(model, part, border)
        for t in range(len(part) - 1, -1, -1):
            ahead, before = seen[t] * back, states[t - 1] if t else border
            states[t] *= back  # from here on: how likely each state is, given the whole text
            if before is not None:
                moves += before @ (ahead * (part[t] < size - 1)).T
                back = move @ ahead
        flat = part.ravel()
        emits += np.stack([np.bincount(flat, states[:, k].ravel(), size) for k in range(STATES)], 1)
    return states[0].sum(1), moves * model.move, emits


def side_by_side(texts: list[np.ndarray], padding: int) -> Iterator[np.ndarray]:
    """Texts of similar length as columns of symbols (step, text), padded at their ends."""
    texts = sorted((t for t in texts if len(t)), key=len, reverse=True)
    while texts:
        many = min(TEXTS, max(1, TOKENS // len(texts[0])))
        block = np.full((len(texts[0]), len(texts[:many])), padding, np.int16)
        for column, text in enumerate(texts[:many]):
            block[: len(text), column] = text
        yield block
        texts = texts[many:]


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log of each whole text's probability, by the scaled forward recursion."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")  # texts that go on stay in front
    flat, starts = np.concatenate(texts), (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    emit, move = np.ascontiguousarray(model.emit.T), np.ascontiguousarray(model.move.T)
    now, total = np.repeat(model.start[:, None], len(texts), 1), np.zeros(len(texts))
    for t, n in enumerate(going.tolist()):
        now = (move @ now[:, :n] if t else now) * emit[:, flat[starts[:n] + t]]
        scale = now.sum(0)
        total[:n] += np.log(scale)
        now /= scale
    out = np.empty(len(texts))
    out[order] = total
    return out


def train(encoded: DataFrame, symbols: int, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the ``symbols`` column (16-bit numbers) of all rows."""
    names = [f"s{k}" for k in range(STATES)]
    model = first_guess(symbols)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now = shared.value
            # Rows: one per symbol, padding, one per state moved from, and the starts.
            sums = np.zeros((symbols + 1 + STATES + 1, STATES))
            for frame in frames:
                for block in side_by_side([np.frombuffer(data, np.int16) for data in frame["symbols"]], symbols):
                    start, moves, emits = expected_counts(now, block)
                    sums += np.vstack([emits, moves, start])
            used = np.nonzero(sums.any(1))[0]
            yield pd.DataFrame(sums[used], columns=names).assign(row=used)

        schema = ", ".join(f"{n} double" for n in names) + ", row long"
        parts = encoded.select("symbols").mapInPandas(partial, schema)
        table = np.full((symbols + 1 + STATES + 1, STATES), 1e-3)
        for r in parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).collect():
            table[r.row] += [r[n] for n in names]
        emit, move, start = table[: symbols + 1], table[symbols + 1 : -1], table[-1]
        emit = np.vstack([emit[:-1] / emit[:-1].sum(0), np.ones(STATES)])
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit)
        shared.unpersist()
    return model


def score(docs: DataFrame, training: str = "training") -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where ``training`` holds.

    Needs ``doc_id``, ``text`` and the boolean column.  Returns ``doc_id``,
    ``training``, ``n_tokens`` (end included), ``n_known``, ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the model).  A
    NULL text counts as empty: its only token is the end.  A NULL flag counts
    as false.  Without training rows all words are unknown and still get a
    probability.  Copies count as often as they occur and get equal scores.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select("doc_id", "text", F.coalesce(docs[training], F.lit(False)).alias("training"))
    counts = word_counts(rows.where("training")).checkpoint()
    words = vocabulary(counts)
    shared = spark.sparkContext.broadcast(words)
    floor = float(np.log10(words.total + words.distinct + 1))
    symbols = words.own + CLASSES

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            out = []
            for text in frame["text"]:
                line = tokens(text)
                out.append((len(line), *known.encode(line)))
            columns = ["n_tokens", "n_known", "gain", "inner", "symbols", "rare"]
            yield frame[["doc_id", "training"]].join(pd.DataFrame(out, columns=columns, index=frame.index))

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = rows.mapInPandas(
        encode, f"doc_id {kind}, training boolean, n_tokens long, n_known long, gain double, inner double, "
        "symbols binary, rare array<binary>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    model = spark.sparkContext.broadcast(train(encoded.where("training"), symbols))

    def likelihood(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                found = log_likelihoods(model.value, [np.frombuffer(s, np.int16) for s in frame["symbols"]])
                yield frame.drop(columns="symbols").assign(chain=found / np.log(10))

    plain = ["row", "doc_id", "training", "n_tokens", "n_known", "gain", "inner"]
    scored = encoded.select(*plain, "symbols").mapInPandas(
        likelihood, f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, gain double, "
        "inner double, chain double")
    rare = (
        encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain"))
    )
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("more_gain", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("gain") + gain - F.col("n_tokens") * floor).alias("base_score"), (F.col("chain") + F.col("inner") + gain).alias("score"))
