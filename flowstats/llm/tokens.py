"""Token ids of whole text columns, with every distinct word encoded once.

The word-level BPE vocabulary drops white space and never merges across it, so
the ids of a text are the ids of its space-separated pieces, joined. A bounded
cache of encoded pieces turns most of the work into array look-ups.
"""

from __future__ import annotations

import os
import re

import numpy as np

from flowstats.llm.blocks import Block, ragged

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,!?;:", np.uint8))
_ASCII_LETTER = np.isin(np.arange(256), np.frombuffer(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LONGEST_CLOSING = 4


def byte_characters() -> dict[int, str]:
    """Byte-level BPE's character for each byte: itself where printable, else the
    next free character from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes blocks of documents with a tokenizer file of the word-level kind.

    ``cached`` bounds the number of distinct pieces kept; a full cache starts anew.
    """

    def __init__(self, path: str, cached: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = str.maketrans(byte_characters())
        self._limit = cached
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._entry = np.zeros(0, np.int64)
        self._begin = np.zeros(1, np.int64)                 # of each entry in _ids, and the end
        self._ids = np.zeros(1 << 16, np.uint32)

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one piece of text. Words of Latin letters skip the normaliser,
        which changes nothing in them but case."""
        if _LETTERS.fullmatch(piece):
            text = piece.lower()
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(self._bytes)
            return [t.id for t in self._model.tokenize(text)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    @staticmethod
    def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Words, with up to four closing marks after a Latin letter as pieces of their own."""
        starts, ends = block.words()
        cut = ends.copy()
        for _ in range(_LONGEST_CLOSING):
            move = (cut > starts) & _CLOSING[block.data[cut - 1]]
            cut[move] -= 1
        last, before = block.data[cut - 1], block.data[np.maximum(cut, 2) - 2]
        accented = (before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7) & (cut - starts >= 2)
        split = (cut < ends) & (cut > starts) & (_ASCII_LETTER[last] | accented)
        cuts = cut[split]
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    def _learn(self, block: Block, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the pieces with these (new, distinct) keys to the cache."""
        raw = block.data.tobytes()
        found = [self.piece_ids(raw[s:e].decode("utf-8", "replace"))
                 for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        used, entries = int(self._begin[-1]), len(self._begin) - 1
        if used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(flat)), np.uint32)])
        self._ids[used:used + len(flat)] = flat
        self._begin = np.concatenate([self._begin, used + np.cumsum(lengths)])
        all_keys = np.concatenate([self._keys, keys])
        entry = np.concatenate([self._entry, np.arange(entries, entries + len(keys))])
        order = np.argsort(all_keys, kind="stable")
        self._keys, self._entry = all_keys[order], entry[order]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's documents in order, and each document's number of ids.

        The block must be read with ``fold_case``: the vocabulary is lower case.
        """
        starts, ends = self._pieces(block)
        keys = block.hashes(starts, ends)
        if b"<|" in block.data.tobytes():
            # Control tokens are told apart by case, unlike other text.
            marks = np.flatnonzero((block.data[:-1] == 0x3C) & (block.data[1:] == 0x7C))
            held = np.unique(np.searchsorted(starts, marks, "right") - 1)
            keys[held] = ~Block(block.data, block.bounds).hashes(starts[held], ends[held])
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        distinct, sample = ordered[new], order[new]
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        if len(self._keys) + len(distinct) > self._limit:
            self._clear()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            self._learn(block, distinct[~known], starts[sample[~known]], ends[sample[~known]])
            at = np.searchsorted(self._keys, distinct)
        entry = self._entry[at][group] if len(distinct) else np.zeros(0, np.int64)
        lengths = self._begin[entry + 1] - self._begin[entry]
        ids = self._ids[ragged(self._begin[entry], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        first = np.searchsorted(starts, block.bounds)
        return ids, total[first[1:]] - total[first[:-1]]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
