"""The operators applied to whole tables of a data folder, with production parameters.

Every function takes a session and the folder and returns a DataFrame with one row per
document, page or piece; digests stand for long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.llm import (
    fill_in_middle,
    hash_ring,
    jaccard,
    line_dedup,
    neighbours,
    packing,
    personal_data,
    phrases,
    quality,
    secrets,
    source_mix,
    suffix_dedup,
    warc,
)
from tallyml.llm.common import WORD, text_of
from tallyml.sources.tables import read_table

SHARDS = 16


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and the spans."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), "doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list the records."""
    pages = read_table(spark, data_dir, "pages")
    folder = warc.archive_folder(pages)
    return warc.read_archives(warc.write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), "doc_id", "text",
                                    tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most."""
    text = text_of("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return hash_ring.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard")


def word_count(text_col: str = "text"):
    return F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with weighted sources."""
    mix = source_mix.mix_sources(read_table(spark, data_dir, "documents"), "doc_id", "source",
                                 word_count())
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = quality.measure(docs, "text")
    # the measures are there anyway; rules that need more are tried only on what those let pass
    rules = quality.measured_rules() + quality.order_rules(docs, quality.character_rules("text"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.base_failed().alias("base_failed"), quality.passes(rules).alias("kept"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; digest of what remains of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, "doc_id", "text").select(
        "doc_id", "__kept.n_lines", "__kept.n_dropped",
        F.sha2("__kept.text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"), "doc_id", "text",
                                  width=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                              F.col("id") % 100 == 0)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all strings of 400 bytes that occur twice; digest of what remains."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what the plain text shows, and all spans."""
    found = personal_data.scan_personal_data(read_table(spark, data_dir, "documents"), "doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents; digests of the new text and of the way back."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), "doc_id", "text")
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return phrases.top_collocations(read_table(spark, data_dir, "documents"), "text", "lang")
