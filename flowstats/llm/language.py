"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read each window of a text's UTF-8 bytes, one in each
direction. Together they give every byte a probability for each language; a
document's probabilities are the mean over all of its bytes. The network is
trained with numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowstats.llm.blocks import Block, blocks, ragged
from flowstats.session import ship_package

WINDOW = 64                  # bytes read from a zero state
UNITS = 8                    # state size in each direction
PAD = 0                      # fills the last window of a text
EXCERPTS_PER_LANGUAGE = 1500 # texts that training reads, whatever the corpus size
EXCERPT_CHARS = 400          # characters it reads of each
EPOCHS = 4
LEAST_STEPS = 300            # a small sample is read more often
BATCH = 256
UNKNOWN = "und"


@dataclass
class ByteTagger:
    """The network. ``read`` holds each byte's input to the gates, first for the
    forward and then for the backward direction. The cheap x / (1 + |x|) stands in
    for both sigmoids."""

    languages: list[str]
    read: np.ndarray             # (3 * units, 512)
    carry: np.ndarray            # (2, 3 * units, units)
    out: np.ndarray              # (2, languages, units)
    bias: np.ndarray             # (languages, 1)

    @staticmethod
    def fresh(languages: list[str], units: int = UNITS, seed: int = 7) -> ByteTagger:
        rng = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return ByteTagger(languages, normal(0.5, 3 * units, 512), normal(units ** -0.5, 2, 3 * units, units),
                          normal(0.3, 2, len(languages), units), np.zeros((len(languages), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.carry, self.out, self.bias]

    def _states(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after every byte, (length + 1, 2, units, windows), each direction in its own order."""
        units, length, rows = self.carry.shape[2], windows.shape[1], len(windows)
        forward = windows.T.astype(np.intp)
        backward = forward[::-1] + 256
        states = np.zeros((length + 1, 2, units, rows), self.read.dtype)
        given, size = np.empty((2, 3 * units, rows), self.read.dtype), np.empty((2, 2 * units, rows), self.read.dtype)
        for t in range(length):
            before = states[t]
            np.take(self.read, forward[t], axis=1, out=given[0], mode="clip")
            np.take(self.read, backward[t], axis=1, out=given[1], mode="clip")
            carried = self.carry @ before
            gates = carried[:, :2 * units] + given[:, :2 * units]
            np.abs(gates, out=size)
            size += 1
            gates /= size
            gates *= 0.5
            gates += 0.5
            keep, use = gates[:, :units], gates[:, units:]
            new = use * carried[:, 2 * units:]
            new += given[:, 2 * units:]
            spread = np.abs(new, out=size[:, :units])
            spread += 1
            new /= spread
            after = np.subtract(before, new, out=states[t + 1])
            after *= keep
            after += new
            if trace is not None:
                trace.append((forward[t], backward[t], keep, use, carried[:, 2 * units:], new))
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """(length, languages, windows)."""
        scores = self.out[0] @ states[1:, 0]
        scores += self.out[1] @ states[:0:-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte, (length, languages, windows)."""
        return self._probabilities(self._states(windows))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes but padding, and its gradients."""
        units, trace = self.carry.shape[2], []
        states = self._states(windows, trace)
        probable = self._probabilities(states)
        real = (windows.T != PAD).astype(self.read.dtype)[:, None] / max(1, int((windows != PAD).sum()))
        right = np.zeros_like(probable)
        right[:, labels, np.arange(len(labels))] = 1
        loss = -float((np.log(np.maximum(probable, 1e-9)) * right * real).sum())
        error = (probable - right) * real
        d_out = np.stack([(error @ states[1:, 0].transpose(0, 2, 1)).sum(axis=0),
                          (error @ states[:0:-1, 1].transpose(0, 2, 1)).sum(axis=0)])
        towards = np.stack([self.out[0].T @ error, self.out[1].T @ error[::-1]], axis=1)
        d_read, d_carry = np.zeros_like(self.read), np.zeros_like(self.carry)
        flowing = np.zeros_like(states[0])
        for t in range(len(trace) - 1, -1, -1):
            ahead, back, keep, use, carried, new = trace[t]
            before = states[t]
            flowing = flowing + towards[t]
            d_new = flowing * (1 - keep) * (1 - np.abs(new)) ** 2
            d_keep = flowing * (before - new) * (1 - np.abs(2 * keep - 1)) ** 2 * 0.5
            d_use = d_new * carried * (1 - np.abs(2 * use - 1)) ** 2 * 0.5
            d_given = np.concatenate([d_keep, d_use, d_new], axis=1)
            d_carried = np.concatenate([d_keep, d_use, d_new * use], axis=1)
            for row in range(3 * units):
                d_read[row] += np.bincount(ahead, d_given[0, row], 512) + np.bincount(back, d_given[1, row], 512)
            d_carry += d_carried @ before.transpose(0, 2, 1)
            flowing = flowing * keep + self.carry.transpose(0, 2, 1) @ d_carried
        return loss, [d_read, d_carry, d_out, error.sum(axis=(0, 2))[:, None]]

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> list[float]:
        """Adam with a falling step size; returns the loss of every batch."""
        rng, losses, step = np.random.default_rng(seed), [], 0
        slow = [np.zeros_like(w) for w in self.weights()]
        square = [np.zeros_like(w) for w in self.weights()]
        batches = max(1, -(-len(windows) // BATCH))
        epochs = max(epochs, -(-LEAST_STEPS // batches))
        total = epochs * batches
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                chosen = order[start:start + BATCH]
                loss, slopes = self.gradients(windows[chosen], labels[chosen])
                losses.append(loss)
                step += 1
                rate = 0.02 * (1 - 0.9 * step / total)
                for w, g, m, v in zip(self.weights(), slopes, slow, square, strict=True):
                    g = np.clip(g, -1, 1)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return losses


def cut_windows(block: Block, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a block as rows of ``size`` bytes, and each row's document."""
    lengths = np.diff(block.bounds)
    rows = -(-lengths // size)
    document = np.repeat(np.arange(len(lengths)), rows)
    windows = np.full((len(document), size), PAD, np.uint8)
    first = np.cumsum(rows) - rows
    windows.reshape(-1)[ragged(first * size, lengths)] = block.data
    return windows, document


def document_probabilities(tagger: ByteTagger, block: Block, at_once: int = 1024) -> np.ndarray:
    """Mean probabilities over all bytes of each document; zero for empty ones."""
    windows, document = cut_windows(block)
    sums = np.zeros((len(windows), len(tagger.languages)))
    for start in range(0, len(windows), at_once):
        part = windows[start:start + at_once]
        sums[start:start + at_once] = np.einsum("tlb,bt->bl", tagger.tag(part), (part != PAD).astype(np.float32))
    out = np.stack([np.bincount(document, s, len(block)) for s in sums.T], axis=1)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def train_tagger(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                 excerpts: int = EXCERPTS_PER_LANGUAGE, chars: int = EXCERPT_CHARS) -> ByteTagger | None:
    """Fit the network on excerpts of rows with a text and a label; None without any.

    Training reads a bounded sample: about ``excerpts`` different texts of each label,
    chosen by a hash, and of each a piece of ``chars`` characters at a hashed place. However
    many copies a text has, it is read once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & has_letter(F.col("text")))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, excerpts / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(1))) + 1
    sample = (rows.where(chance < F.element_at(share, F.col("label")))
              .select("label", F.substring("text", place.cast("int"), F.lit(chars)).alias("text"))
              .distinct().toArrow().sort_by([("label", "ascending"), ("text", "ascending")]))
    languages = sorted(counts)
    known = {name: i for i, name in enumerate(languages)}
    labels = np.array([known[x] for x in sample["label"].to_pylist()])
    cut = [(w, labels[b.first + d]) for b in blocks(sample["text"].combine_chunks()) for w, d in [cut_windows(b)]]
    tagger = ByteTagger.fresh(languages)
    if cut:
        tagger.train(np.concatenate([w for w, _ in cut]), np.concatenate([y for _, y in cut]))
    return tagger


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, tagger: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with two columns more: ``lang_pred`` and ``score``, its mean probability.

    A text that is null or has no letter gives ``und`` and 0, as does every text when
    there is no trained network. A column already named so is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    if tagger is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known, position = has_letter(F.col(text_col)), docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(tagger.languages, object)
        for batch in batches:
            parts = [document_probabilities(tagger, b) for b in blocks(batch.column(position))]
            mean = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[mean.argmax(axis=1)], pa.string()),
                 pa.array(np.minimum(mean.max(axis=1), 1.0), pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(predict, schema).withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0)})
