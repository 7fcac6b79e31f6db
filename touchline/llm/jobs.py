"""Corpus jobs: each reads its whole tables from a folder of Parquet files and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import rotate_perspectives
from .decontaminate import find_items
from .fill_in_middle import fill_in_middle, original_text
from .line_dedup import repeated_lines
from .nearest_neighbours import nearest_neighbours
from .ngram_join import similar_documents
from .pieces import encode_pieces
from .private_data import KINDS, PATTERN_KINDS, find_private_data, train_field
from .quality_rules import judge_quality
from .token_alignment import align_tokens
from .token_counts import count_tokens
from .url_rules import judge_urls

#: Hosts and path starts with a fixed verdict; the longest that fits decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def dialogue_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers as the assistant, with loss masks."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, to plan token budgets and context lengths."""
    return count_tokens(read_table(spark, source_dir, "documents"), BYTE_TOKENIZER)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind, and all spans as kind:start:end."""
    docs = read_table(spark, source_dir, "documents")
    found = find_private_data(docs, train_field(docs))
    count = lambda kind: F.size("base") - F.size(F.array_remove("base.kind", kind))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ranked = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(ranked).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for every page, by fixed host rules and by rules mined from labelled pages.

    A page's url ends in the number of the document that it shows, which is the one that has the label.
    """
    pages, labels = read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "labels")
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id"))
    return judge_urls(pages, shown.join(labels, "doc_id").drop("doc_id"), URL_RULES)


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts and compression bands of every document, and whether it is kept."""
    return judge_quality(read_table(spark, source_dir, "documents"))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to, to compare corpora without moving them."""
    encoded = encode_pieces(read_table(spark, source_dir, "documents"), PIECE_MODEL)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold benchmark items, up to a few edits."""
    return find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the numbers of its lines that stand elsewhere in the corpus, up to small changes."""
    docs = read_table(spark, source_dir, "documents")
    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    found = known.join(repeated_lines(docs), ["doc_id", "text_hash"], "left").drop("text_hash")
    return found.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_repeats"), "lines")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and the number of documents it is linked with."""
    return similar_documents(read_table(spark, source_dir, "documents"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document line up, with a digest of their groups."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = align_tokens(read_table(spark, source_dir, "documents"), BYTE_TOKENIZER, PIECE_MODEL, keep_groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def middle_filling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training: its form, sizes, and digests of the output and of the text rebuilt from it."""
    out = fill_in_middle(read_table(spark, source_dir, "documents"))
    return out.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)
