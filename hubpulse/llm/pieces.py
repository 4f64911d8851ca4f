"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

The text's distinct marked words (a leading mark stands for the space) are
sorted, which lays them out as a trie in depth-first order.  One forward pass
runs along it: for every prefix it keeps the last piece of that prefix's
encoding, and a word goes on from the prefix it shares with the one before.

A plain best-sum Viterbi would not give what merge-based models encode.  The
forward step therefore asks which piece may follow: ``b`` follows ``a`` where
the merges of ``ab`` leave both whole.  Exactly one piece per prefix
qualifies, so the path back is the model's own encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
# Words whose pieces a task remembers before it starts afresh, and texts worked on at once.
REMEMBERED, BLOCK = 500_000, 500


@dataclass
class Pieces:
    """A vocabulary: ids and merge ranks of its pieces, ids of the 256 byte pieces, and the bytes of every id."""

    ids: dict[str, int]
    ranks: dict[str, float]  # lower merges first
    byte_ids: list[int]
    raw: list[bytes]

    def __post_init__(self) -> None:
        self.halves: dict[str, tuple[str, str]] = {}  # the last merge of every piece that merging reaches
        for piece in self.ranks:
            parts, halves = self.merge(piece)
            if len(piece) > 1 and len(parts) == 1:
                self.halves[piece] = halves
        self.made = {p: self.ranks[p] for p in self.halves}
        # Every ending of a piece, and whether it is a piece that merging reaches.
        self.endings = {p[i:]: False for p in self.halves for i in range(len(p))}
        self.endings.update(dict.fromkeys(self.halves, True))

    def merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Join the neighbours of the lowest rank, the leftmost of equals, until none is a piece."""
        parts, halves = list(text), ("", "")
        while True:
            found = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not found:
                return parts, halves
            at = min(found)[1]
            halves = parts[at], parts[at + 1]
            parts[at : at + 2] = ["".join(halves)]

    def may_follow(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` ends with just these two.

        Undoes the merges of both, latest first.  What then stands at the
        border must not have merged before the undone merge happened; of two
        merges of one rank the left one comes first.
        """
        limit, ranks, made = float("inf"), self.ranks.get, self.made.get
        while True:
            if ranks(a + b, limit) < limit:
                return False
            made_a, made_b = made(a, -1), made(b, -1)
            if made_b >= made_a:
                if made_b < 0:
                    return True
                limit, b = made_b + 0.5, self.halves[b][0]
            else:
                limit, a = made_a, self.halves[a][1]

    def to_ids(self, piece: str) -> list[int]:
        """The id of a piece; an unknown character becomes its UTF-8 bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]


def read_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a model that merges pairs, falls back to bytes and leaves text as it is."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = [model.id_to_piece(i) for i in range(len(model))]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    ids = {p: i for i, p in enumerate(every) if i not in special}
    raw = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(every)]
    for value, i in enumerate(byte_ids):
        raw[i] = bytes([value])
    return Pieces(ids, {p: -model.get_score(i) for p, i in ids.items()}, byte_ids, raw)


def encode_sorted(pieces: Pieces, words: list[str]) -> Iterator[list[int]]:
    """The ids of each word; ``words`` are sorted, so that neighbours share their prefixes."""
    before, last = "", [""]  # last[j]: last piece of the encoding of the first j characters
    for word in words:
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del last[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            while True:
                piece = word[start:end]
                if (start == end - 1 or pieces.endings[piece]) and (
                    not start or pieces.may_follow(last[start], piece)
                ):
                    break
                start -= 1
            last.append(piece)
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        yield [i for piece in reversed(found) for i in pieces.to_ids(piece)]
        before = word


class Encoder:
    """Encodes blocks of texts and remembers the pieces of words already met."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        # No piece has a mark after another character, so words can be cut there; likewise at
        # line ends, unless a piece holds one.
        ends = "" if any("\n" in p for p in pieces.ids) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{ends}]+|{MARK}+" + (f"|{ends}" if ends else ""))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat, self.starts = array("i"), array("q", [0])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts in a row, and where each text starts (and the last ends)."""
        if len(self.place) > REMEMBERED:
            self.forget()
        cut = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = sorted(set().union(*cut).difference(self.place))
        for word, ids in zip(new, encode_sorted(self.pieces, new)):
            self.place[word] = len(self.place)
            self.flat.extend(ids)
            self.starts.append(len(self.flat))
        sizes = [len(c) for c in cut]
        at = np.fromiter((i for c in cut for i in map(self.place.__getitem__, c)), np.int64, sum(sizes))
        starts, flat = np.array(self.starts), np.array(self.flat, np.int32)
        lengths = starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]


def decode(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of a row of ids, without the space that encoding puts first."""
    data = b"".join(map(pieces.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return data[1:] if data.startswith(" ") else data


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document row: ``doc_id``, ``ids`` (array of int), ``n_pieces`` and ``decoded``.

    ``model_file`` is read where the job is defined; tasks get its vocabulary,
    whose size the model fixes.  NULL and empty texts have no ids and decode
    to an empty text; every other text decodes to itself.  Copies get equal
    rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in parts:
            for i in range(0, part.num_rows, BLOCK):
                block = part.slice(i, BLOCK)
                ids, ends = encoder.encode(block.column("text").to_pylist())
                back = [decode(shared.value, ids[a:b]) for a, b in zip(ends, ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), lists, pa.array(np.diff(ends), pa.int64()), pa.array(back, pa.string())],
                    names=["doc_id", "ids", "n_pieces", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, ids array<int>, n_pieces long, decoded string")
