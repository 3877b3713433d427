"""SentencePiece encoding and decoding that keeps every piece's place in the text.

A text is normalised by the longest prefixes found in the model's character map. Each
normalised character remembers the byte of the text that it comes from, so the pieces
merged from it, byte pieces included, cover known bytes. No piece runs from a word into
the white space after it, so words are merged one by one, and each distinct word once;
the model's library does the merging.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import ragged
from flowstats.session import ship_package

MARK = "▁"                            # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_CHUNK = 1 << 20                           # characters merged, or rows' text returned, at a time
_CACHED = 1 << 26                          # characters of distinct words kept, and 50 for each word


def _single(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("flowstats.each_byte", _single)


def wire_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message, one level deep."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


def wire_message(field: int, values: dict[int, int | bytes]) -> bytes:
    """A short message as field of another one; what it sets goes before what stands there."""
    body = b"".join(bytes([k << 3, v]) if isinstance(v, int) else bytes([k << 3 | 2, len(v)]) + v for k, v in values.items())
    return bytes([field << 3 | 2, len(body)]) + body


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled character map: a double-array trie over UTF-8
    bytes, whose values are places in a list of zero-ended strings."""
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size:]
    letters = np.arange(1, 256, dtype=np.uint32)
    found, keys, bases = {}, [b""], _children(units[:1])
    while keys:                                             # one byte longer each time
        places = bases[:, None] ^ letters
        inside = places < len(units)
        parent, letter = np.nonzero(inside & (units[np.where(inside, places, 0)] & 0x800000FF == letters))
        places = places[parent, letter]
        keys = [keys[p] + bytes([x + 1]) for p, x in zip(parent.tolist(), letter.tolist(), strict=True)]
        bases = places ^ _children(units[places])
        for i in np.flatnonzero(units[places] >> 8 & 1).tolist():
            start = int(units[bases[i]]) & 0x7FFFFFFF
            found[keys[i].decode()] = texts[start:texts.index(0, start)].decode()
    return found


def _children(units: np.ndarray) -> np.ndarray:
    """How far from a trie node its children start."""
    return (units >> 10) << ((units & 512) >> 6)


class Normaliser:
    """Applies a character map and the white space rules of a model."""

    def __init__(self, characters: dict[str, str], prefix: bool = True, squeeze: bool = False):
        self.characters, self.prefix, self.squeeze = characters, prefix, squeeze
        self._longest = max(map(len, characters), default=0)
        self._first = re.compile("[" + re.escape("".join(sorted({k[0] for k in characters}))) + "]") if characters else None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end, the byte of
        ``text`` that it comes from."""
        data = np.frombuffer(text.encode(), np.uint8)
        origin = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        if self._first:
            text, origin = self._mapped(text, origin)
        if self.squeeze:
            space = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 0x20
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            used = np.flatnonzero(~space & (np.frombuffer(text.encode("utf-32-le"), np.uint32) != ord(MARK)))
            end = int(used[-1]) + 1 if len(used) else 0
            kept[end:] = False
            index = np.flatnonzero(kept)
            text, origin = "".join([text[i] for i in index.tolist()]), np.append(origin[index], origin[end])
        text = text.replace(" ", MARK)
        if self.prefix and text:
            text, origin = MARK + text, np.concatenate([origin[:1], origin])
        return text, origin

    def _mapped(self, text: str, origin: np.ndarray) -> tuple[str, np.ndarray]:
        """Replace the longest key at each place, from the left."""
        parts, sources, done, at = [], [], 0, 0
        while match := self._first.search(text, at):
            start = match.start()
            size = next((n for n in range(self._longest, 0, -1) if text[start:start + n] in self.characters
                         and start + n <= len(text)), 0)
            at = start + max(size, 1)
            if size:
                new = self.characters[text[start:at]]
                parts += [text[done:start], new]
                sources += [origin[done:start], np.full(len(new), origin[start])]
                done = at
        return "".join([*parts, text[done:]]), np.concatenate([*sources, origin[done:]])


class PieceModel:
    """A model file of the BPE kind. ``encode`` and ``decode`` give what its library gives."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        fields = list(wire_fields(model))
        pieces = [dict(wire_fields(v)) for f, v in fields if f == 1]
        trainer, rules = ({k: v for f, m in fields if f == part for k, v in wire_fields(m)} for part in (2, 3))
        self.kinds = [p.get(3, NORMAL) for p in pieces]
        if trainer.get(3) != 2 or trainer.get(24) or not rules.get(5, 1) or {*self.kinds} != {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path}: only BPE models with byte pieces, without user-defined ones, with marked spaces before words, are read")
        names = [p[1].decode() for p in pieces]
        self.unknown = self.kinds.index(UNKNOWN)
        self.normalise = Normaliser(read_character_map(rules.get(2, b"")), bool(rules.get(3, 1)), bool(rules.get(4, 1)))
        # Words come normalised, so the merger's own rules are replaced: no map, no prefix, spaces as they are.
        import sentencepiece
        self._merger = sentencepiece.SentencePieceProcessor(model_proto=model + wire_message(3, {2: b"", 3: 0, 4: 0}))
        self._controls = {i for i, k in enumerate(self.kinds) if k == CONTROL}
        surface = trainer.get(44, " ⁇ ".encode())
        self._bytes = [surface if k == UNKNOWN else n.replace(MARK, " ").encode() for n, k in
                       zip(names, self.kinds, strict=True)]
        self._widths, self._continues = np.array(list(map(len, names)), np.int32), np.zeros(len(names), bool)
        for i in np.flatnonzero(np.array(self.kinds) == BYTE).tolist():
            value = int(names[i][1:-1], 16)
            self._bytes[i], self._widths[i], self._continues[i] = bytes([value]), 1, value & 0xC0 == 0x80
        crossing = any(re.search(f"[^{MARK}]{MARK}", n) for n in names)
        self._words = re.compile("(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+")
        self._border = re.compile(r"(?!)" if crossing else f"(?<=[^{MARK}]){MARK}")
        self._clear()

    def _clear(self) -> None:
        self._entry: dict[str, int] = {}
        self._held = self._used = 0
        self._begin = np.zeros(1 << 12, np.int64)           # of each entry in _flat and _width
        self._flat, self._width = np.zeros(1 << 14, np.int32), np.zeros(1 << 14, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Merge the letters of new, normalised words to pieces, and keep each word's ids."""
        encoded = self._merger.encode(words, num_threads=1)
        ends = self._used + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(words)))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(ends[-1]) - self._used)
        widths = self._widths[ids]
        widths[:-1][self._continues[ids[1:]]] = 0           # the last byte covers the character
        self._begin = _extended(self._begin, len(self._entry) + 1, ends)
        self._flat, self._width = _extended(self._flat, self._used, ids), _extended(self._width, self._used, widths)
        self._entry.update(zip(words, range(len(self._entry), len(self._entry) + len(words)), strict=True))
        self._used = int(ends[-1])
        self._held += sum(map(len, words)) + 50 * len(words)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``text``, and one more number of bounds: piece i covers the UTF-8
        bytes from ``bounds[i]`` to ``bounds[i + 1]`` of ``text``."""
        text, origin = self.normalise(text)
        ids, widths, at = [np.zeros(0, np.int32)], [np.zeros(1, np.int32)], 0
        while at < len(text):
            border = self._border.search(text, at + _CHUNK)
            end = border.start() if border else len(text)
            words = self._words.findall(text, at, end)
            if new := set(words).difference(self._entry):
                if self._held > _CACHED:
                    self._clear()
                    new = set(words)
                self._learn(list(new))
            entry = np.fromiter(map(self._entry.__getitem__, words), np.int64, len(words))
            index = ragged(self._begin[entry], self._begin[entry + 1] - self._begin[entry])
            ids.append(self._flat[index])
            widths.append(self._width[index])
            at = end
        return np.concatenate(ids), origin[np.cumsum(np.concatenate(widths))]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Bytes that form no character each give a replacement character."""
        cuts = [i for i, x in enumerate(ids) if x in self._controls] if self._controls.intersection(ids) else []
        runs = [ids[a + 1:b] for a, b in zip([-1, *cuts], [*cuts, len(ids)], strict=True)]
        first = next((run[0] for run in runs if run), self.unknown)
        text = "".join([b"".join(map(self._bytes.__getitem__, run)).decode("utf-8", "flowstats.each_byte") for run in runs])
        spaced = self.kinds[first] == NORMAL and (self.normalise.prefix or self.normalise.squeeze)
        return text.removeprefix(" ") if spaced else text


def _extended(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``values`` with ``more`` after the first ``used``, in a longer array where they don't fit."""
    if used + len(more) > len(values):
        values = np.concatenate([values, np.zeros(len(values) + len(more), values.dtype)])
    values[used:used + len(more)] = more
    return values


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The process's model for a file, loaded once."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)

    def lists(rows: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                        pa.array(np.concatenate(rows), pa.int32()))

    for batch in batches:
        first, size, rows = 0, 0, []
        for i, text in enumerate(batch.column("text")):
            ids, bounds = model.encode(text.as_py())
            rows.append((ids, bounds, model.decode(ids.tolist())))
            size += int(bounds[-1])
            if size > _CHUNK or i + 1 == batch.num_rows:
                ids, bounds, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(rows)), lists(ids), lists(bounds),
                                                  pa.array(texts, pa.string())], ["id", "ids", "bounds", "decoded"])
                first, size, rows = i + 1, 0, []


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, bounds, decoded)``: each text's piece ids, the bytes they cover, and their text.

    Piece i covers bytes ``bounds[i]`` to ``bounds[i + 1]`` of the text's UTF-8 form; of a
    character written as several byte pieces the last covers it all. A null text counts
    as empty, and an empty text has no ids. Every row is encoded, repeated rows and rows
    without an id too; other columns are ignored. ``model`` is the path of a model file
    on every executor.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(lambda batches: _encode_batches(batches, model),
                            f"id {kind}, ids array<int>, bounds array<int>, decoded string")
