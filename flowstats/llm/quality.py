"""Document and host quality rules.

Every document is measured and judged by simple rules. Failures are then counted
per host; each host's failure rates are shrunk towards the corpus with a beta
prior estimated from all hosts, and a host that mostly fails a rule is rejected
with all its documents. The prior keeps hosts of a few documents from being
judged on little evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import SPACE, Block, blocks, mix, windows
from flowstats.session import cut_lineage, ship_package

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A host is rejected when its shrunk failure rate of one rule reaches this value.
MAX_HOST_RATE = 0.5
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicates(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of values seen earlier in their document, and of all values seen twice."""
    keys = mix(hashes ^ mix(document.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = order[1:][same]
    return later, np.union1d(later, order[:-1][same])


def measure(block: Block) -> dict[str, np.ndarray]:
    """The measures of each document of a block."""
    data, bounds, n = block.data, block.bounds, len(block)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    starts, ends = block.words()
    first_word = np.searchsorted(starts, bounds)
    out = {"n_words": np.diff(first_word),
           "word_chars": count(((data & 0xC0) != 0x80) & ~SPACE[data]),
           "n_symbols": count(_SYMBOL[data])}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    document = block.documents_of(line_starts)
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
                           bounds[document + 1])
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    later, _ = _duplicates(block.hashes(line_starts[worded], line_ends[worded]), document[worded])
    out["n_dup_lines"] = np.bincount(document[worded][later], minlength=n)

    hashes, document, index = windows(block.hashes(starts, ends), first_word, REPEAT_WINDOW, short=False)
    _, repeated = _duplicates(hashes, document)
    cover = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int64)
    cover[index[repeated]] += 1
    cover[index[repeated] + REPEAT_WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(starts)] > 0)])
    out["n_repeat_words"] = covered[first_word[1:]] - covered[first_word[:-1]]
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(b) for b in blocks(batch.column("text"))]
        columns = [pa.array(np.concatenate([p[m] for p in parts]).astype(np.int64) if parts else [], pa.int64())
                   for m in MEASURES]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("host"), *columns],
                                         ["id", "host", *MEASURES])


def document_measures(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """``id``, ``host`` and the measures of each text.

    Words are runs of characters other than ASCII white space. A null text has no
    words and measures zero everywhere; repeated rows are measured each.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                        F.col(text_col).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(_measure_batches, f"id {kind}, host string, "
                            + ", ".join(f"{m} long" for m in MEASURES))


def rule_failures() -> dict[str, Column]:
    """Each rule's name and the condition under which a document fails it."""
    words = F.col("n_words")
    return {
        "few_words": words < MIN_WORDS,
        "repeated": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "duplicate_lines": 10 * F.col("n_dup_lines") > words,
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
    }


def rule_priors(hosts: DataFrame) -> DataFrame:
    """``(rule, mean, weight)`` from ``hosts(host, n, rule, failed)``: what to expect of any host.

    The mean is the corpus failure rate. The weight, in documents, comes from how much host
    rates differ beyond chance: little difference gives a heavy prior.
    """
    rate = F.col("failed") / F.col("n")
    squares = F.sum(F.col("n") * rate * rate)
    # Chance alone adds hosts * (chance - between) to the squares' excess over the mean's.
    between = F.try_divide(F.col("squares") - F.col("documents") * F.col("mean") * F.col("mean") - F.col("hosts") * F.col("chance"),
                           F.col("documents") - F.col("hosts"))
    return (hosts.groupBy("rule")
            .agg(F.sum("n").alias("documents"), F.count(F.lit(1)).alias("hosts"), (F.sum("failed") / F.sum("n")).alias("mean"), squares.alias("squares"))
            .withColumn("chance", F.col("mean") * (1 - F.col("mean")))
            .withColumn("between", between)
            .select("rule", "mean", F.when(F.col("between") > 0, F.least(F.greatest(
                F.col("chance") / F.col("between") - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(1000.0).alias("weight")))


def rejected_hosts(measures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Hosts whose shrunk failure rate of some rule is at least ``max_rate``.

    Documents without a host judge no host.
    """
    rules = rule_failures()
    hosts = (measures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("long")).alias(r) for r, c in rules.items()]))
    hosts = hosts.select("host", "n", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules])).alias("r")).select(
        "host", "n", "r.rule", "r.failed")
    # One row per rule: the number of rules bounds this broadcast.
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.join(F.broadcast(rule_priors(hosts)), "rule").where(shrunk >= max_rate)
            .groupBy("host").agg(F.sort_array(F.collect_set("rule")).alias("host_failures")))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, host, measures, and the verdicts.

    ``base_failed`` is the document's own failure (too few words, or too many words
    in repeated five-word runs); ``host_failures`` lists the rules that its host
    fails (null: none, or no host); ``kept`` is false in either case.
    """
    measures = cut_lineage(docs.sparkSession, document_measures(docs, id_col, host_col, text_col), "quality")
    # Written down, the few rejected hosts are joined without gathering a host's documents.
    rejected = cut_lineage(docs.sparkSession, rejected_hosts(measures), "quality")
    rules = rule_failures()
    return (measures.join(rejected, "host", "left")
            .withColumn("base_failed", rules["few_words"] | rules["repeated"])
            .withColumn("kept", ~F.col("base_failed") & F.col("host_failures").isNull()))
