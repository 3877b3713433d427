"""Packing documents into training sequences of several lengths.

Each document is tokenised, closed with an end id and routed to a tier by its
length. Whole windows of a long document become sequences of their own; what is
left over opens a window of its tier, whose gap is filled from shorter tiers,
cutting the last piece to fit. Full windows need no padding, and sequences of
one length are numbered into steps of equal token counts.

Every task packs the documents of its own partition, so nothing is shuffled and
at most one unfilled sequence a task is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import blocks
from flowstats.llm.tokens import word_encoder
from flowstats.session import ship_package

# Window lengths, longest first; each is a power of two.
TIERS = (2048, 1024, 512, 256)
END_ID = 1
STEP_TOKENS = 32 * 2048
# Ids gathered before packing; larger buffers leave more choice to fill gaps.
BUFFERED_IDS = 1 << 21


class Packer:
    """Packs pieces ``(document, start, length)`` into windows.

    ``place(piece, sequence, offset, window, step)`` is called for every piece of
    every finished sequence.
    """

    def __init__(self, place, first_sequence: int = 0, tiers: tuple[int, ...] = TIERS,
                 step_tokens: int = STEP_TOKENS):
        self._place, self._tiers, self._step_tokens = place, tiers, step_tokens
        self._next, self._first = first_sequence, first_sequence
        self._stock: list[list] = [[] for _ in range(tiers[0].bit_length() + 1)]
        self._stocked = 0
        self._counts: dict[int, int] = {}
        self._steps: dict[int, int] = {}
        self._made_steps = 0

    def _put(self, piece: tuple) -> None:
        """Stock a piece by its length: level k holds lengths in (2^(k-1), 2^k]."""
        self._stock[(piece[2] - 1).bit_length()].append(piece)
        self._stocked += piece[2]

    def _take(self, room: int) -> tuple:
        """The longest stocked kind of piece that surely fits, else one cut to fit."""
        level = next((k for k in range(room.bit_length() - 1, -1, -1) if self._stock[k]), None)
        if level is None:
            level = next(k for k in range(room.bit_length(), len(self._stock)) if self._stock[k])
        document, start, length = piece = self._stock[level].pop()
        self._stocked -= length
        if length > room:
            self._put((document, start + room, length - room))
            piece = (document, start, room)
        return piece

    def _finish(self, pieces: list[tuple], window: int) -> None:
        count = self._counts.get(window, 0)
        if count % max(1, self._step_tokens // window) == 0:
            self._steps[window] = self._first + self._made_steps
            self._made_steps += 1
        self._counts[window] = count + 1
        offset = 0
        for piece in pieces:
            self._place(piece, self._next, offset, window, self._steps[window])
            offset += piece[2]
        self._next += 1

    def _fill(self, window: int, size: int) -> None:
        pieces, room = [], size
        while room:
            pieces.append(self._take(room) if pieces else self._take_longest(room))
            room -= pieces[-1][2]
        self._finish(pieces, window)

    def _take_longest(self, room: int) -> tuple:
        level = next(k for k in range(len(self._stock) - 1, -1, -1) if self._stock[k])
        return self._take(min(room, 1 << level)) if level < room.bit_length() else self._take(room)

    def add(self, document, length: int) -> None:
        """Take in a document: its whole longest windows at once, its rest into stock."""
        longest, start = self._tiers[0], 0
        while length - start >= longest:
            self._finish([(document, start, longest)], longest)
            start += longest
        if length > start:
            self._put((document, start, length - start))

    def pack(self, last: bool = False) -> None:
        """Fill windows while the stock can fill the longest one; at the end, use up the rest."""
        longest = self._tiers[0]
        while self._stocked >= longest:
            level = next(k for k in range(len(self._stock) - 1, -1, -1) if self._stock[k])
            window = next(t for t in reversed(self._tiers) if t >= 1 << level or t == longest)
            self._fill(window, window)
        for tier in self._tiers if last else ():
            if self._stocked >= tier:
                self._fill(tier, tier)
        if last and self._stocked:
            self._fill(longest, self._stocked)

    def stocked(self) -> list[tuple]:
        return [p for level in self._stock for p in level]


_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long"


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    rows: list[tuple] = []
    held: dict[int, tuple] = {}                          # document number -> (its id value, its token ids)
    end = np.array([END_ID], np.uint32)

    def place(piece, sequence, offset, window, step):
        number, start, length = piece
        name, ids = held[number]
        rows.append((name, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset, window, step))

    packer = Packer(place, TaskContext.get().partitionId() << 33)
    number = waiting = 0
    schema = None

    def drain() -> pa.RecordBatch:
        values = list(zip(*rows, strict=True)) or [()] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema, strict=True)], schema=schema)
        rows.clear()
        keep = {p[0] for p in packer.stocked()}
        for old in [k for k in held if k not in keep]:
            del held[old]
        return batch

    for batch in batches:
        names = batch.column("id")
        schema = schema or pa.schema([
            ("id", names.type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
            ("window", pa.int32()), ("step_id", pa.int64())])
        for block in blocks(batch.column("text"), fold_case=True):
            ids, counts = encoder.encode(block)
            at = 0
            for i, count in enumerate(counts.tolist()):
                held[number] = (names[block.first + i].as_py(), np.concatenate([ids[at:at + count], end]))
                packer.add(number, count + 1)
                at += count
                waiting += count + 1
                number += 1
            if waiting >= BUFFERED_IDS:
                packer.pack()
                waiting = 0
                yield drain()
    if schema is not None:
        packer.pack(last=True)
        yield drain()


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence and offset it is packed at.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers, ``start``
    how many of its document's ids come before, ``window`` the sequence's tier and
    ``step_id`` a group of equal-length sequences of ``STEP_TOKENS`` ids. A null or
    empty text is a document of the end id alone; repeated rows are packed each.
    ``tokenizer`` is the path of a word-level tokenizer file on every executor.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(lambda batches: _pack_batches(batches, tokenizer), f"id {kind}, {_COLUMNS}")
