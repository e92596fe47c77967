"""Sampled SentencePiece segmentations that are reproducible and decode to the exact text.

All segmentations of a text into vocabulary pieces form a lattice.  A forward
pass adds up the weight of all paths to each character; walking back from the
end, each piece is drawn in proportion to the paths through it.  Draws depend
only on the row's key, the word's place and a seed, never on partitioning, so
a run can be repeated.  No piece crosses from one word into the next, so each
distinct word has a lattice of its own and the words of many texts are walked
back side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from tessera.llm.workers import send, with_fields

#: A word with the spaces before it, spaces at an end, or one line break.
UNIT = re.compile(r" *[^ \n]+| +|\n")
HASH = 0x9E3779B97F4A7C15
RESCALE = 32
#: Texts worked on together; more share more words but need about 130 bytes a character.
CHUNK_CHARS = 1_000_000


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file: ``path``, or ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.  Small enough to send to executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _mix(value: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value (the splitmix64 finaliser)."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


class Segmenter:
    """Samples segmentations.  A piece's weight is its rank in the vocabulary
    to the power of ``-sharpness``: 0 draws all segmentations alike, large
    values nearly always take the most frequent pieces."""

    def __init__(self, model: bytes, sharpness: float):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.bytes = [b""] * size
        pieces, byte_ids = {}, {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[1:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                pieces[piece.replace("▁", " ")] = i
                self.bytes[i] = piece.replace("▁", " ").encode()
        if any("\n" in p or re.search("[^ ] ", p) for p in pieces):
            raise ValueError("a piece of this model crosses from one word into the next")
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.longest = max(map(len, pieces))
        grown = [self._hashes(p) for p in pieces]
        hashes = np.array([h[-1] for h in grown], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.fromiter(pieces.values(), np.int64, len(pieces))[order]
        rank = np.array([min(max(-vocabulary.get_score(i), 0.0) + 1, size) for i in self.ids.tolist()])
        self.weight = rank**-sharpness
        # By the top bits of a hash: may it be a piece, and may a piece begin so?
        self.maybe, self.begun = np.zeros((2, 1 << 20), bool)
        self.maybe[self.hashes >> np.uint64(44)] = True
        self.begun[np.array([h for hs in grown for h in hs[:-1]], np.uint64) >> np.uint64(44)] = True

    @staticmethod
    def _hashes(piece: str) -> list[int]:
        """The hash after each character."""
        found = [0]
        for c in piece:
            found.append(((found[-1] + ord(c)) * HASH) & (2**64 - 1))
        return found[1:]

    def _arcs(self, chars: np.ndarray, unit_end: np.ndarray) -> list[np.ndarray]:
        """Every piece found in a unit, ordered by its last character: last
        character, first character, piece (or -1 - c for the bytes of c), weight."""
        at, value, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for size in range(1, self.longest + 1):
            value = (value + chars[at + size - 1]) * np.uint64(HASH)
            likely = np.flatnonzero(self.maybe[value >> np.uint64(44)])
            entry = np.minimum(np.searchsorted(self.hashes, value[likely]), len(self.hashes) - 1)
            hit = self.hashes[entry] == value[likely]
            begin, entry = at[likely[hit]], entry[hit]
            found.append((begin + size - 1, begin, self.ids[entry], self.weight[entry]))
            if size == 1:
                bare = np.setdiff1d(at, begin, assume_unique=True)
                found.append((bare, bare, -1 - chars[bare].astype(np.int64), np.full(len(bare), 1.0 / len(self.bytes))))
            going = np.flatnonzero(self.begun[value >> np.uint64(44)])
            going = going[at[going] + size < unit_end[at[going]]]
            at, value = at[going], value[going]
        arcs = [np.concatenate(column) for column in zip(*found)]
        order = np.argsort(arcs[0], kind="stable")
        return [column[order] for column in arcs]

    def _lattice(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over the lattices of all ``units``.

        The state after a character is that character's index.  Returns each
        unit's last state and, per arc, the cumulated share of its state's paths
        (plus the state's index), the state it comes from (-1 at a beginning)
        and its piece.
        """
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        size = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(size)
        begin_of, end_of = np.repeat(ends - size, size), np.repeat(ends, size)
        last, first, piece, weight = self._arcs(chars, end_of)
        origin = first == begin_of[last]
        depth = last - begin_of[last]
        by_depth = np.argsort(depth.astype(np.uint16) if size.max() < 1 << 16 else depth, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.bincount(depth))))
        paths, flow = np.ones(len(chars) + 1), np.empty(len(last))
        for d, (a, b) in enumerate(zip(steps, steps[1:])):
            arcs = by_depth[a:b]
            state = last[arcs]
            through = weight[arcs] * np.where(origin[arcs], 1.0, paths[first[arcs] - 1])
            flow[arcs] = through
            heads = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
            reached = state[heads]
            paths[reached] = np.add.reduceat(through, heads)
            flow[arcs] /= paths[state]
            if d % RESCALE == RESCALE - 1:  # only the ratios within a unit matter
                scale = 1 / paths[reached]
                for back in range(min(d + 1, self.longest)):
                    paths[reached - back] *= scale
        cumulated = np.cumsum(flow)
        closing = np.append(np.flatnonzero(np.diff(last)), len(last) - 1)
        cumulated = np.minimum(cumulated, last + 1.0)
        cumulated[closing] = np.arange(1, len(chars) + 1)
        return ends - 1, cumulated, np.where(origin, -1, first - 1), piece

    def sample(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids end."""
        # As in the vocabulary's own encoder, a text starts with a space that decoding takes away.
        units = [UNIT.findall(" " + t) if t else [] for t in texts]
        per_text = np.fromiter(map(len, units), np.int64, len(units))
        if not per_text.sum():
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        distinct: dict[str, int] = {}
        unit = np.array([distinct.setdefault(u, len(distinct)) for text in units for u in text], np.int64)
        unit_state, cumulated, previous, piece = self._lattice(list(distinct))
        ends = unit_state[unit]
        place = np.arange(len(ends)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        seeds = _mix(np.repeat(keys.astype(np.uint64), per_text) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        active, state, steps = np.arange(len(ends)), ends, []
        while len(active):
            draw = (_mix(seeds + np.uint64(len(steps) + 1)) >> np.uint64(11)) * 2.0**-53
            arc = np.minimum(np.searchsorted(cumulated, state + draw, side="right"), len(piece) - 1)
            steps.append((active, piece[arc]))
            going = np.flatnonzero(previous[arc] >= 0)
            active, state, seeds = active[going], previous[arc[going]], seeds[going]
        counts = np.zeros(len(ends), np.int64)
        for words, _ in steps:
            counts[words] += 1
        last = np.cumsum(counts) - 1
        out = np.zeros(counts.sum(), np.int64)
        for step, (words, found) in enumerate(steps):
            out[last[words] - step] = found
        text_ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum(per_text)]
        return self._spelled(out, text_ends)

    def _spelled(self, out: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        rare = np.flatnonzero(out < 0)
        if not len(rare):
            return out, ends
        codes, which = np.unique(out[rare], return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(-1 - c).encode("utf-8", "surrogatepass")] for c in codes.tolist()]
        width = np.ones(len(out), np.int64)
        width[rare] = np.array([len(s) for s in spelled])[which]
        begin = np.cumsum(width) - width
        longer = np.repeat(out, width)
        for at, k in zip(begin[rare].tolist(), which.tolist()):
            longer[at : at + len(spelled[k])] = spelled[k]
        return longer, np.concatenate(([0], np.cumsum(width)))[ends]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=4)
def segmenter(model: bytes, sharpness: float) -> Segmenter:
    """One segmenter per process and setting."""
    return Segmenter(model, sharpness)


def _slices(batch: pa.RecordBatch, size: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``size`` adds up to about ``limit`` each."""
    filled = np.cumsum(size.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sample_pieces(documents: DataFrame, model: str | None = None, sharpness: float = 1.0, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``documents`` with ``pieces``, one sampled segmentation of the whole text
    as vocabulary ids.  A null or empty text has no pieces.  Rows with equal
    keys and texts get equal segmentations; another ``seed`` gives another
    sample.  A column named ``pieces`` already present is replaced."""
    sent = send(documents, model_bytes(model))
    kept = documents.drop("pieces")
    schema = with_fields(kept, pieces=ArrayType(IntegerType()))
    names = kept.columns

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = segmenter(sent.value, sharpness)
        for batch in batches:
            for rows in _slices(batch, pa.compute.utf8_length(batch["text"]), CHUNK_CHARS):
                ids, ends = walk.sample(rows["text"].to_pylist(), rows["_key"].to_numpy())
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in names), lists], [*names, "pieces"])

    return kept.withColumn("_key", F.xxhash64(F.lit(seed), key)).mapInArrow(segment, schema)


def decode_pieces(segmented: DataFrame, model: str | None = None, column: str = "decoded") -> DataFrame:
    """``segmented`` with ``column``, the text that its ``pieces`` spell."""
    sent = send(segmented, model_bytes(model))
    kept = segmented.drop(column)
    schema = with_fields(kept, **{column: "string"})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = segmenter(sent.value, 1.0).decode
        for batch in batches:
            for rows in _slices(batch, pa.compute.list_value_length(batch["pieces"]), CHUNK_CHARS):
                texts = pa.array([spell(p.values.to_numpy().tolist()) if p.is_valid else None for p in rows["pieces"]], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, column])

    return kept.mapInArrow(decode, schema)
