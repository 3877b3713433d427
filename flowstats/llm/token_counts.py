"""Counting the tokens of a document's sections.

Each document is encoded once as a whole. Byte-level tokens join up to the very text,
so their lengths give every token's place, and an interval join assigns tokens to
sections. A token that crosses a border belongs to the section that holds most of its
bytes, the earlier one in a tie.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import binary_view
from flowstats.session import ship_package

# How the vocabulary was trained to split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split leaves a run of white space whole but for its last character, which may belong
# to the next word. The splitter fails on very long runs, so those are taken out before.
LONG_RUN = 100_000
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_loaded: dict[str, tuple] = {}


def rank_encoder(path: str) -> tuple:
    """The encoder of a rank file, and the number of bytes of each token."""
    if path not in _loaded:
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(t) for t in ranks]
        _loaded[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes
    return _loaded[path]


def encode_text(encoder, text: str, long_run: int = LONG_RUN) -> np.ndarray:
    """The ids of ``text``, whatever white space it holds."""
    parts, done = [], 0
    for run in re.finditer(f"[{_WHITE}]{{{long_run},}}", text) if len(text) >= long_run else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                  np.array(encoder._encode_single_piece(text[run.start():end]), np.uint32)]
        done = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[done:], disallowed_special=())])


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token. Tokens and sections both cover the text without gaps."""
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    starts = np.concatenate([[0], section_ends[:-1]])
    for i in np.flatnonzero(last > first).tolist():
        part = np.arange(first[i], last[i] + 1)
        held = np.minimum(section_ends[part], token_ends[i]) - np.maximum(starts[part], token_starts[i])
        owner[i] = part[held.argmax()]
    return owner


def _count_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoder, sizes = rank_encoder(ranks)
    for batch in batches:
        raw, bounds = binary_view(batch.column("text"))
        edges = batch.column("section_bytes")
        flat, cuts = edges.flatten().to_numpy(), edges.offsets.to_numpy() - edges.offsets[0].as_py()
        totals, counts = np.zeros(batch.num_rows, np.int64), np.zeros(len(flat), np.int64)
        for i in range(batch.num_rows):
            tokens = encode_text(encoder, raw[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace"))
            totals[i] = len(tokens)
            ends = np.cumsum(flat[cuts[i]:cuts[i + 1]])
            if len(tokens) and len(ends):
                owner = np.minimum(attribute(np.cumsum(sizes[tokens]), ends), len(ends) - 1)
                counts[cuts[i]:cuts[i + 1]] = np.bincount(owner, minlength=len(ends))
        lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(counts))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals), lists], ["id", "n_tokens", "section_tokens"])


def count_section_tokens(docs: DataFrame, ranks: str, sections: Column | None = None, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, section_tokens)``: the tokens of each text, in all and by section.

    ``sections`` is an array of strings, fields or parts of a document; joined they are
    the text that is encoded. Without it, the lines of ``text_col`` are the sections.
    Null sections count as empty, and an empty section has no tokens. A null text has
    one empty section. ``ranks`` is the path of a rank file on every executor.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    if sections is None:
        # A line's bytes and its line feed's; the last line has none.
        sizes = F.transform(F.split(text, "\n"), lambda line: F.octet_length(line).cast("long") + 1)
        plain = docs.select(F.col(id_col).alias("id"), text.alias("text"), sizes.alias("section_bytes"))
    else:
        parts = F.transform(F.coalesce(sections, F.array(F.lit(""))), lambda s: F.coalesce(s, F.lit("")))
        plain = docs.select(F.col(id_col).alias("id"), F.array_join(parts, "").alias("text"),
                            F.transform(parts, lambda s: F.octet_length(s).cast("long")).alias("section_bytes"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(lambda b: _count_batches(b, ranks), f"id {kind}, n_tokens long, section_tokens array<long>")
