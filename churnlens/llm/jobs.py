"""Jobs over a folder of input tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    byte_bpe,
    decontaminate,
    near_duplicates,
    page_text,
    phrases,
    quality,
    repeated_lines,
    repeated_passages,
    shards,
    token_alignment,
    token_files,
    token_rollup,
)
from churnlens.session import checkpointed, fresh_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, base_dir, "documents")
    model = quality.fit_quality_model(docs, read(spark, base_dir, "labels"))
    return quality.judge_documents(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and list them again from the files."""
    folder = fresh_dir(spark, "token-files")
    files = token_files.write_token_files(read(spark, base_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut passages that earlier documents have from every document; a digest stands for the text left."""
    return repeated_passages.cut_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_byte_bpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    return byte_bpe_digests(read(spark, base_dir, "documents"))


def byte_bpe_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its tokens and digests of its ids and of the text they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 contiguous shards of nearly equal bytes (8 more per document for its header)."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    items = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.balanced_shards(items, 24, tie="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return page_text.extract_main_text(read(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how closely it matches."""
    return decontaminate.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and the number of documents it is similar to."""
    return near_duplicates.near_duplicates(read(spark, base_dir, "documents"))


def run_token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals of the corpus without its exact copies: all documents are added, then the copies deleted."""
    docs = read(spark, base_dir, "documents")
    counts = checkpointed(token_rollup.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = texts.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    copies = texts.join(first, ["a", "b"]).filter("doc_id > first").select("doc_id")
    store = fresh_dir(spark, "token-totals")
    token_rollup.commit_batch(store, "load", token_rollup.inserts(counts))
    token_rollup.commit_batch(store, "copies", token_rollup.deletes(counts.join(copies, "doc_id", "left_semi")))
    return token_rollup.totals(spark, store)


def run_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most, counted over all documents."""
    return phrases.mine_phrases(read(spark, base_dir, "documents"))


def run_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one; a digest stands for the text left."""
    return repeated_lines.drop_repeated_lines(read(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of a byte-level BPE and a sentencepiece vocabulary in every document."""
    return token_alignment.align_tokenizers(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))
