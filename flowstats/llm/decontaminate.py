"""Finding benchmark items inside documents.

A document is read in windows as long as an item. Each window gets a 64-bit
SimHash of its five-word shingles, and an index over eight blocks of the items'
fingerprints finds every item within the search radius: two fingerprints that
differ in at most 23 bits differ in at most two bits in some block. Candidates are
then compared exactly by the weighted Jaccard similarity of their shingles.

A window that shares no shingle with any item has similarity zero, so only windows
around shared shingles are fingerprinted; this changes no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowstats.llm.blocks import blocks, windows
from flowstats.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in about 10 bits; one pair in 100,000 exceeds this.
RADIUS = 23
BLOCK_ERRORS = 2
# Items are searched for in blocks of at most about this many, each sent to every task.
ITEMS_AT_ONCE = 20_000
_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Each hash's bits as +1 and -1, (n, 64)."""
    return (((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) << 1) - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """Bytes of the SimHash for each row of summed signs, (n, 8)."""
    return np.packbits(sums > 0, axis=1)


def without_case(text: Column) -> Column:
    """Text in lower case in every script. Capitals write the German sharp s as two letters, so it becomes two."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


class ItemIndex:
    """Benchmark items, looked up by shingle, and by fingerprint for each length."""

    def __init__(self, names: list, texts: pa.Array):
        self.names: list = []
        self.bags: list[Counter] = []
        self.lengths: list[int] = []
        prints, shingles = [], []
        for block in blocks(texts):
            word_hashes, first = block.word_hashes()
            hashes, document, _ = windows(word_hashes, first, SHINGLE_WORDS)
            for i in np.unique(document).tolist():
                own = hashes[document == i]
                self.names.append(names[block.first + i])
                self.bags.append(Counter(own.tolist()))
                self.lengths.append(int(first[i + 1] - first[i]))
                prints.append(_fingerprints(_signs(own).sum(axis=0)[None])[0])
                shingles.append(own)
        self.shingles = np.unique(np.concatenate(shingles)) if shingles else np.zeros(0, np.uint64)
        self._filter = np.zeros(1 << 22, bool)
        self._filter[(self.shingles >> np.uint64(42)).astype(np.int64)] = True
        self.prints = np.array(prints, np.uint8).reshape(-1, 8)
        of_length = defaultdict(list)
        for i, n in enumerate(self.lengths):
            of_length[n].append(i)
        self.of_length = {n: np.array(v) for n, v in of_length.items()}
        # near[n][block][byte]: which items of length n are within BLOCK_ERRORS bits there.
        every = np.arange(256, dtype=np.uint8)
        self.near = {n: _ONES[every[None, :, None] ^ self.prints[v].T[:, None, :]] <= BLOCK_ERRORS
                     for n, v in self.of_length.items()}

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are some item's shingle."""
        maybe = np.flatnonzero(self._filter[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.searchsorted(self.shingles, hashes[maybe])
        return maybe[self.shingles[np.minimum(at, len(self.shingles) - 1)] == hashes[maybe]]

    def search(self, hashes: np.ndarray, hits: np.ndarray, n_words: int) -> dict[int, tuple[float, int]]:
        """Best (similarity, first word) for each item found in a document.

        ``hashes`` are the document's shingles in order, ``hits`` the shared ones.
        """
        found: dict[int, tuple[float, int]] = {}
        for length, items in self.of_length.items():
            if length > n_words or length < SHINGLE_WORDS and length != n_words:
                continue
            size = max(1, length - SHINGLE_WORDS + 1)
            reach = np.zeros(len(hashes) - size + 2, np.int64)
            np.add.at(reach, np.maximum(hits - size + 1, 0), 1)
            np.add.at(reach, np.minimum(hits, len(hashes) - size) + 1, -1)
            starts = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
            # Neighbouring windows are summed together, a few thousand at a time.
            for cut in range(0, len(starts), 4096):
                part = starts[cut:cut + 4096]
                runs = np.split(part, np.flatnonzero(np.diff(part) > size) + 1)
                for run in runs:
                    if len(run):
                        self._compare(hashes, run, size, length, items, found)
        return found

    def _compare(self, hashes, run, size, length, items, found) -> None:
        low = run[0]
        sums = np.zeros((run[-1] - low + size + 1, 64), np.int32)
        np.cumsum(_signs(hashes[low:run[-1] + size]), axis=0, out=sums[1:])
        prints = _fingerprints(sums[run - low + size] - sums[run - low])
        near = self.near[length]
        candidate = near[0][prints[:, 0]]
        for block in range(1, 8):
            candidate = candidate | near[block][prints[:, block]]
        window, item = np.nonzero(candidate)
        apart = _ONES[prints[window] ^ self.prints[items[item]]].sum(axis=1)
        for w, i in zip(window[apart <= RADIUS].tolist(), items[item[apart <= RADIUS]].tolist(), strict=True):
            start = int(run[w])
            bag = Counter(hashes[start:start + size].tolist())
            common = sum((bag & self.bags[i]).values())
            similarity = common / (size + sum(self.bags[i].values()) - common)
            if similarity >= SIMILARITY and similarity > found.get(i, (0.0, 0))[0]:
                found[i] = (similarity, start)


def _search_batches(batches: Iterator[pa.RecordBatch], index: ItemIndex,
                    match_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The batches with the matches of their last column, the text to search, in its place."""
    for batch in batches:
        matches: list[list] = [[] for _ in range(batch.num_rows)]
        for block in blocks(batch.column(batch.num_columns - 1)) if index.names else ():
            word_hashes, first = block.word_hashes()
            hashes, document, _ = windows(word_hashes, first, SHINGLE_WORDS)
            hits = index.shared(hashes)
            bounds = np.searchsorted(document, np.arange(len(block) + 1))
            for d in np.unique(document[hits]).tolist():
                low, high = bounds[d], bounds[d + 1]
                own = hits[(hits >= low) & (hits < high)] - low
                found = index.search(hashes[low:high], own, int(first[d + 1] - first[d]))
                matches[block.first + d] = [
                    {"item": index.names[i], "similarity": s, "first_word": at} for i, (s, at) in sorted(found.items())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(matches, match_type)],
                                         [*batch.schema.names[:-1], "benchmark_matches"])


def find_benchmark_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` with a column ``benchmark_matches``: the items found in each text.

    Each match has the item's id, the similarity of the best window and the window's
    first word. Words are separated by white space and compared without case; an item of fewer than
    five words only matches a text of the same words. Items without a word,
    and null or empty texts, match nothing. Equal items all match. A column already
    named ``benchmark_matches`` is replaced.

    Items go to the tasks in blocks of about ``items_at_once``, one after another, so their
    number is not limited by the memory of a task or the driver. With several blocks, the
    documents and each block's matches are written to the shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("benchmark_matches")
    wanted = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where(
        "text is not null").withColumn("text", without_case(F.col("text")))
    parts = max(1, -(-wanted.count() // items_at_once))
    item_type = wanted.schema["item"].dataType
    match = T.ArrayType(T.StructType([T.StructField("item", item_type), T.StructField("similarity", T.DoubleType()),
                                      T.StructField("first_word", T.LongType())]))

    def searched(rows: DataFrame, part: int) -> DataFrame:
        """``rows`` with the matches of one block of items."""
        block = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        index = ItemIndex(block["item"].to_pylist(), block["text"].combine_chunks())
        arrow = pa.list_(pa.struct([("item", block["item"].type), ("similarity", pa.float64()), ("first_word", pa.int64())]))
        return rows.withColumn("_text", without_case(F.col(text_col))).mapInArrow(
            lambda batches: _search_batches(batches, index, arrow),
            T.StructType([*rows.schema.fields, T.StructField("benchmark_matches", match)]))

    if parts == 1:
        return searched(docs, 0)
    keyed = cut_lineage(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "benchmark")
    texts = keyed.select("_row", text_col)
    found = [cut_lineage(spark, searched(texts, part).where(F.size("benchmark_matches") > 0).select(
        "_row", "benchmark_matches"), "benchmark") for part in range(parts)]
    matches = reduce(DataFrame.union, found).groupBy("_row").agg(
        F.sort_array(F.flatten(F.collect_list("benchmark_matches"))).alias("benchmark_matches"))
    return keyed.join(matches, "_row", "left").select(
        *docs.columns, F.coalesce("benchmark_matches", F.array().cast(match)).alias("benchmark_matches"))
