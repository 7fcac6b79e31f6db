"""From raw documents to piece ids: the stages of a training corpus, each written before the next one reads it.

Every stage takes (spark, docs, source_dir) and returns a table; all but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontaminate import without_items
from touchline.llm.jobs import PIECE_MODEL, read_table
from touchline.llm.line_dedup import repeated_lines, without_lines
from touchline.llm.ngram_join import one_of_each_class
from touchline.llm.pieces import encode_pieces
from touchline.llm.quality_rules import good_documents
from touchline.workspace import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents long and varied enough to learn from."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every line once in the corpus. A document all of whose lines stand elsewhere goes."""
    rest = without_lines(docs, repeated_lines(docs))
    rest = rest.where(F.col("text").isNull() | (F.length("text") > 0))
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_items(docs, read_table(spark, source_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids with their places in the text, ready for training."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in `source_dir`."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), read_table(spark, source_dir, "documents")
    last = None
    for title, stage in STAGES:
        name = title.replace(" ", "-")
        docs = scratch.write(stage(spark, docs, source_dir), name)
        if last:
            scratch.drop(last)
        last = name
    return docs
