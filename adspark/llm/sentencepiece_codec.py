"""Encode text into sentence pieces and decode it again.

The texts are cut into marked words (a word with the ``▁`` marks of the spaces
before it), across which no piece can reach. The distinct words of a slice are
sorted, so that words with a common prefix are neighbours, and walked like a
depth-first trie: the forward states of the shared prefix are kept and only
the rest of each word is searched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
WORDS = re.compile(f"\\n|{MARK}*[^{MARK}\\n]+|{MARK}+")
CACHED = 1_500_000
"""Most words and seams that a worker remembers; others are searched again."""
CACHED_CHARACTERS = 8 * CACHED
"""Most characters of such words: without spaces, a whole line is one word."""


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, by id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def default_model() -> str:
    """The byte-fallback model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Codec:
    """Encoder and decoder for one vocabulary.

    ``kind`` is ``unigram`` (the segmentation with the highest sum of scores)
    or ``bpe`` (the one that merging by score leads to). Both need one forward
    state per prefix: for unigram the best score, for bpe the last piece,
    which is the only one whose seam with the piece before it is stable.
    """

    def __init__(self, pieces: list[tuple[str, float]], kind: str = "bpe"):
        if kind not in ("bpe", "unigram"):
            raise ValueError(f"unknown kind of vocabulary: {kind}")
        self.kind = kind
        self.names = [p for p, _ in pieces]
        self.bytes = {int(p[3:5], 16): i for i, (p, _) in enumerate(pieces) if re.fullmatch(r"<0x[0-9A-F]{2}>", p)}
        self.raw = [p.encode() for p in self.names]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        special = {*self.bytes.values(), *(i for i, p in enumerate(self.names) if p in ("<unk>", "<s>", "</s>"))}
        self.unknown = self.names.index("<unk>") if "<unk>" in self.names else 0
        self.ids = {p: i for i, p in enumerate(self.names) if i not in special}
        self.scores = {p: s for i, (p, s) in enumerate(pieces) if i not in special}
        self.tails = {p[i:] for p in self.ids for i in range(len(p))}
        self.worst = min(self.scores.values(), default=0.0) - 10.0
        self.seams: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.held = 0

    def encode_words(self, words: set[str]) -> None:
        """Add the segmentation of each new word to ``known``."""
        new = sorted(w for w in words if w not in self.known)
        self.held += sum(map(len, new))
        if len(self.known) + len(new) > CACHED or self.held > CACHED_CHARACTERS:
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.held = sum(map(len, self.known)) + sum(map(len, new))
        states: list[tuple] = [(0.0, "")]
        before = ""
        for word in new:
            shared = len(os.path.commonprefix((before, word)))
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._forward(word, end, states))
            self.known[word] = self._trace(len(word), states)
            before = word

    def _forward(self, word: str, end: int, states: list[tuple]) -> tuple:
        """The state of the prefix up to ``end``: its score and last piece."""
        single = word[end - 1]
        if single not in self.tails:  # in no piece, so written as bytes
            return (states[end - 1][0] + self.worst, single)
        best, scores, tails, seams = None, self.scores, self.tails, self.seams
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece not in tails:
                break
            if piece not in scores and start < end - 1:
                continue
            score, last = states[start]
            if self.kind == "unigram":
                score += scores.get(piece, self.worst)
                if best is None or score > best[0]:
                    best = (score, piece)
            elif not last or seams.get((last, piece)) or (last, piece) not in seams and self._stable(last, piece):
                return (0.0, piece)
        return best

    def _stable(self, left: str, right: str) -> bool:
        """Whether merging the characters of two adjacent pieces gives these two pieces."""
        if len(self.seams) > CACHED:
            self.seams.clear()
        self.seams[left, right] = stable = self.merge(left + right) == [left, right]
        return stable

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose joint piece scores highest, leftmost first, until none is a piece."""
        parts, scores, none = list(text), self.scores, -float("inf")
        while True:
            best = none
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1], none)
                if score > best:
                    best, at = score, i
            if best == none:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _trace(self, end: int, states: list[tuple]) -> tuple[int, ...]:
        out: list[int] = []
        while end:
            piece = states[end][1]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())]
            end -= len(piece)
        return tuple(reversed(out))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        cut = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.encode_words(set(chain.from_iterable(cut)))
        known = self.known
        return [np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text that gave these ids (byte pieces are joined before decoding)."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


_CODECS: dict[tuple, Codec] = {}


def _codec(pieces: list[tuple[str, float]], kind: str) -> Codec:
    """This worker's codec of a vocabulary; later tasks reuse the words it has met."""
    key = (kind, hash(tuple(pieces)))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(pieces, kind)
    return _CODECS[key]


def encode_documents(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text", kind: str = "bpe",
                     pieces_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each whole text as an array column.

    The vocabulary travels with the job; its size doesn't depend on the data.
    Null and empty texts get an empty array. All rows and columns stay; the
    new column must not be among them.
    """
    if pieces_col.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"the documents already have a column {pieces_col}")
    names = [*docs.columns, pieces_col]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    place = docs.columns.index(text_col)
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), "ids array<int>"])
    inner = [*rows.columns, "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(pieces, kind)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = codec.encode([t or "" for t in part.column(place).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                made = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=inner)

    return rows.mapInArrow(run, schema).toDF(*names)


def decode_documents(encoded: DataFrame, pieces: list[tuple[str, float]], pieces_col: str = "piece_ids",
                     text_col: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for; null ids give null."""
    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        codec = _codec(pieces, "bpe")
        return pa.array([codec.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in ids], pa.string())

    return encoded.withColumn(text_col, decoded(F.col(f"`{pieces_col}`")))
