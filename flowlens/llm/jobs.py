"""Jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowlens.llm import (byte_bpe, byte_repeats, jaccard_join, line_rules, main_text, mixing, pii, quality, token_files, top_scores, whitening,
                          word_repeats)
from flowlens.llm.labelled_pages import labelled_pages
from flowlens.llm.tables import read
from flowlens.session import scratch_path


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, by a field trained on labelled pages of common layouts."""
    tagger = main_text.train(labelled_pages())
    return main_text.extract_pages(read(spark, root, "pages"), tagger).select("page_id", "url", "text", "n_chars")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out third."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, read(spark, root, "labels").where(~held_out))
    scored = quality.score(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources, weighted 1, 2, 3 in turn, takes each document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def check_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are free of repetition and not made of lines that their source repeats everywhere."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return line_rules.check_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_left")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the common kinds, and where each span stands."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    common = ["email", "ip", "card", "phone"]
    found = pii.detect(docs)
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(pii.joined(of_kind(*common)), 256).alias("base_sha256"), pii.joined(F.col("spans")).alias("spans"))


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing at least 90 % of their three-word shingles."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs, length=3, percent=90).select("doc_id", "n_shingles", "component_id")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), top_scores.whole_numbers("embedding").alias("vector"))
    return top_scores.largest_products(vectors, F.col("id") % 50 == 0)


def remove_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 20 words and more that stand earlier: words removed, and a digest of the rest."""
    cleaned = word_repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without strings of 100 bytes and more that stand earlier: bytes and spans removed, and a digest of the rest."""
    cleaned = byte_repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def store_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as read back from token files: where their ids start, how many there are, and a checksum."""
    folder, path = tokenizers or os.environ["TOKENIZER_DIR"], scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents").select("doc_id", "text"), os.path.join(folder, "byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen leading components of every vector, scaled to variance one."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), whitening.scaled("embedding").alias("vector"))
    return whitening.whiten(vectors, 16).withColumnRenamed("id", "vec_id")
