"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm.decontaminate import find_benchmark_items
from flowstats.llm.language import identify_language, train_tagger
from flowstats.llm.lines import remove_repeated_lines
from flowstats.llm.manifest import prove_rows, row_digest
from flowstats.llm.minhash import near_duplicates
from flowstats.llm.packing import pack_documents
from flowstats.llm.personal import KINDS, find_personal_data, written
from flowstats.llm.pieces import encode_pieces
from flowstats.llm.prefix_trie import shared_prefixes
from flowstats.llm.quality import judge_documents
from flowstats.llm.suffixes import remove_repeated_strings
from flowstats.llm.token_counts import count_section_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts for every document, judged with its source as host."""
    judged = judge_documents(table(spark, folder, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "host_failures")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2048 ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "window", "step_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least doc_id of its class of near copies."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("class").alias("class_id"), "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every benchmark item found in a document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_matches").alias("m")).select(
        "doc_id", F.col("m.item").alias("item_id"), "m.similarity", "m.first_word")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept from training."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    tagger = train_tagger(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), tagger).select(
        "doc_id", "held_out", "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    found = remove_repeated_strings(table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later occurrences of repeated passages of three lines."""
    cleaned = remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, in all and by line."""
    counted = count_section_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return counted.withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    found = find_personal_data(table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree by source, and whether it still leads to the root
    after a fifth of all texts were put in lower case."""
    docs = table(spark, folder, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    proved = prove_rows(docs.select(F.col("doc_id").alias("id"), F.col("source").alias("part"), row_digest(*fields, F.col("text")).alias("leaf"),
                                    F.when(changed, row_digest(*fields, lower)).alias("claim")))
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                         F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all prefixes of conversations whose first turns come from the first of their group of five."""
    found = shared_prefixes(table(spark, folder, "conversations"), lambda c: c - c % 5,
                            lambda c: F.crc32(c.cast("string")) % 9, longest_head=8)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved_bytes").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    found = encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
