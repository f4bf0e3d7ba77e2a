"""SentencePiece encoding as a shortest path, and decoding.

A SentencePiece model is compiled into two weighted transducers.  The first
normalises: it rewrites the longest sequences that the model's table lists.
The second writes spaces as visible marks, then reads pieces, each a path of
characters with one id, or a character that no piece has, as the ids of its
bytes.  The encoding is the output of the shortest path through the second,
in the tropical semiring, when composed with the first one's output.

In a unigram model, a step weighs its piece's negative score.  In a model built
by merging pairs, states remember the last piece.  There a row of pieces is
the encoding exactly if merging the characters of every two neighbours gives
these two again; such a step weighs 0, any other is infinite.

No piece crosses from a character pair that is in no piece, so a text is cut
at such pairs, and the paths of its cuts are joined.  Weights are added in
double precision.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import in_small_batches, read_table
from adresreg.llm.words import WordMemory, hand_back

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class Normaliser:
    """Rewrites the longest sequences that ``rules`` lists, from left to right.
    With ``trim``, spaces at both ends go and a run of spaces becomes one."""

    def __init__(self, rules: dict[str, str], trim: bool):
        self.rules, self.trim = rules, trim
        self.longest = max(map(len, rules), default=0)
        # Where a rule may apply: at a character with its own rule, or at two that begin a longer one.
        single = "".join(map(re.escape, sorted(k for k in rules if len(k) == 1)))
        first, second = ("".join(map(re.escape, sorted({k[n] for k in rules if len(k) > 1}))) for n in (0, 1))
        places = [f"[{single}]"] * bool(single) + [f"[{first}](?=[{second}])"] * bool(first)
        self.place = re.compile("|".join(places)) if places else None

    def __call__(self, text: str) -> str:
        out, done = [], 0
        while self.place and (found := self.place.search(text, done)):
            at = found.start()
            size = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at:at + n] in self.rules), 0)
            out += [text[done:at], self.rules[text[at:at + size]] if size else text[at]]
            done = at + (size or 1)
        text = "".join(out) + text[done:]
        return re.sub("  +", " ", text).strip(" ").rstrip(f" {SPACE}") if self.trim else text


def normalisation_rules(table: bytes) -> dict[str, str]:
    """The rules of a model's compiled table: a double-array trie over UTF-8
    bytes, after its size, whose values are places of zero-ended texts."""
    if not table:
        return {}
    size = int.from_bytes(table[:4], "little")
    units, texts = np.frombuffer(table[4:4 + size], "<u4"), table[4 + size:]
    labels, every = units & np.uint32(0x800000FF), np.arange(1, 256)

    def children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    rules, open_nodes = {}, [(b"", children(int(units[0])))]
    while open_nodes:
        key, base = open_nodes.pop()
        places = base ^ every
        inside = places < len(units)
        for label in every[inside][labels[places[inside]] == every[inside]].tolist():
            unit = int(units[base ^ label])
            below = base ^ label ^ children(unit)
            if unit & 0x100:  # a rule ends here
                start = int(units[below]) & 0x7FFFFFFF
                rules[(key + bytes([label])).decode()] = texts[start:texts.index(b"\0", start)].decode()
            open_nodes.append((key + bytes([label]), below))
    return rules


class Transducer:
    """Encodes and decodes with the pieces, given as (piece, score), of a model
    that merges pairs, and the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: tuple[int, ...], normalise: Normaliser):
        self.pieces = pieces
        self.normalise = normalise
        self.byte_ids = byte_ids
        self.starts = {p[:k] for p in pieces for k in range(1, len(p) + 1)}
        self.pairs = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        self.follows = WordMemory(self._may_follow, 250_000)
        self.words = WordMemory(self._word, 200_000)
        self.parts = WordMemory(self._ids, 200_000)
        self.surface = {number: p.replace(SPACE, " ").encode() for p, (number, _) in pieces.items()}
        self.surface |= {number: bytes([k]) for k, number in enumerate(byte_ids)}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours while they make a piece, the highest score first,
        of equal ones the leftmost."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                found = self.pieces.get(parts[k] + parts[k + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, step: tuple[str, str]) -> bool:
        """Whether the step from one piece, or none, to another has a finite weight."""
        return self.merge("".join(step)) == [piece for piece in step if piece]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces, or characters without a piece, along the path."""
        size = len(text)
        arrived: list[str | None] = [None] * (size + 1)  # the last piece on the finite path to a position
        arrived[0] = ""
        for at in range(size):
            last = arrived[at]
            if last is None:
                continue
            if text[at] not in self.pieces:
                arrived[at + 1] = text[at]
                continue
            if last not in self.pieces:
                last = ""  # nothing merges with a character that has no piece
            for end in range(at + 1, size + 1):
                piece = text[at:end]
                if piece not in self.starts:
                    break
                if arrived[end] is None and piece in self.pieces and self.follows[last, piece]:
                    arrived[end] = piece
        path, at = [], size
        while at:
            path.append(arrived[at])
            at -= len(arrived[at])
        return path[::-1]

    def _ids(self, part: str) -> bytes:
        out = array("i")
        for piece in self.shortest_path(part):
            if piece in self.pieces:
                out.append(self.pieces[piece][0])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
        return out.tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it."""
        text = SPACE + word
        cuts = [k for k in range(1, len(text)) if text[k - 1:k + 1] not in self.pairs]
        return b"".join(self.parts[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)]))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers; a text that is empty once
        normalised has none."""
        text = self.normalise(text)
        if not text:
            return b""
        if text[0] == " " or "  " in text or SPACE in text:  # several spaces may share a piece
            words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        ids = b"".join(map(self.words.__getitem__, words))
        for memory in (self.words, self.parts, self.follows):
            memory.trim()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The normalised text of ``ids``, without the space that encoding puts first.
        Marks that were in the text come back as spaces."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


class ScoredTransducer(Transducer):
    """The same for a unigram model, whose pieces weigh their negative scores."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: tuple[int, ...], normalise: Normaliser):
        super().__init__(pieces, byte_ids, normalise)
        self.weights = {piece: -score for piece, (_, score) in pieces.items()}
        self.unknown = max(self.weights.values()) + 10  # a character without a piece

    def shortest_path(self, text: str) -> list[str]:
        size = len(text)
        weight, start = [0.0] + [float("inf")] * size, [0] * (size + 1)
        for at in range(size):
            for end in range(at + 1, size + 1):
                piece = text[at:end]
                step = self.weights.get(piece, self.unknown if end == at + 1 else None)
                if step is not None and weight[at] + step < weight[end]:
                    weight[end], start[end] = weight[at] + step, at
                if piece not in self.starts:
                    break
        path, end = [], size
        while end:
            path.append(text[start[end]:end])
            end = start[end]
        return path[::-1]


@functools.lru_cache(maxsize=2)
def compile_model(model: bytes) -> Transducer:
    """The transducer of a serialised SentencePiece model, of merged pairs or
    unigrams, that falls back to bytes and puts a space before the text."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto.FromString(model)
    trainer, rules, kinds = parsed.trainer_spec, parsed.normalizer_spec, proto.ModelProto.SentencePiece
    kind = {proto.TrainerSpec.BPE: Transducer, proto.TrainerSpec.UNIGRAM: ScoredTransducer}.get(trainer.model_type)
    pieces = {p.piece: (k, p.score) for k, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL}
    if (kind is None or not trainer.byte_fallback or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or trainer.treat_whitespace_as_suffix or any(SPACE in p.lstrip(SPACE) for p in pieces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in parsed.pieces)):
        raise ValueError("the model needs merged pairs or unigrams within words, byte fallback, a space before the text "
                         "and no pieces with special rules")
    return kind(pieces, tuple(k for k, p in enumerate(parsed.pieces) if p.type == kinds.BYTE),
                Normaliser(normalisation_rules(rules.precompiled_charsmap), rules.remove_extra_whitespaces))


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, text) for every document: the ids of its whole
    text, and the normalised text decoded from them.  A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compile_model(model)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                encoded = [transducer.encode(t.as_py() or "") for t in part.column(1)]
                counts = np.array([len(e) // 4 for e in encoded], np.int64)
                flat = np.frombuffer(b"".join(encoded), np.int32)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                texts = [transducer.decode(np.frombuffer(e, np.int32).tolist()) for e in encoded]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                     pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids", "text"])
        hand_back(transducer.words, transducer.parts, transducer.follows)

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, text string"))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, encoded and decoded again."""
    return encode_and_decode(read_table(spark, folder, "documents"), read_model())
