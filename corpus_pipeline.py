"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last returns packed pieces. ``run`` applies all of them and
keeps every stage's result as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm.decontaminate import find_benchmark_items
from flowstats.llm.language import UNKNOWN, has_letter, identify_language, train_tagger
from flowstats.llm.lines import remove_repeated_lines
from flowstats.llm.minhash import near_duplicates
from flowstats.llm.packing import pack_documents
from flowstats.llm.queries import table, tokenizer_file
from flowstats.session import cut_lineage


# The mean probability of the likeliest language over a document's bytes. Of 2,500 documents
# kept from training the least certain one had 0.41, a licence line after two words.
LEAST_CERTAIN = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told.

    Those without a text or a letter go, and those that look like several languages at
    once, with less than ``LEAST_CERTAIN`` for each. Repeated rows are judged alike. Without
    any labelled document nothing can be learned, and every document with a letter stays.
    """
    tagger = train_tagger(docs)
    if tagger is None:
        return docs.where(has_letter(F.col("text")))
    told = identify_language(docs, tagger).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN))
    return told.select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three or more lines that came before, and count characters anew.

    Every row stays: a null text stays null, and a repeated one becomes empty.
    """
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near copies: the one with the least id.

    Ids can be missing or repeated, so rows are told apart by a key that is written down
    with them. A row without an id stays only if no other of its class has one.
    """
    keyed = cut_lineage(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "corpus")
    classes = near_duplicates(keyed, "_row").select(F.col("id").alias("_row"), "class")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = classes.join(keyed.select("_row", "doc_id"), "_row").groupBy("class").agg(F.min_by("_row", order).alias("_row"))
    return keyed.join(firsts, "_row", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none."""
    found = find_benchmark_items(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("benchmark_matches") == 0).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All remaining documents' pieces in sequences of up to 2048 token ids.

    Each row is packed, repeated ones too; a null text gives the one id that ends a document.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder), "corpus")
    return docs
