"""The steps of the corpus pipeline: each applies one operator to documents.

Every step takes ``(spark, docs, sf_dir)``.  All but the last return the columns of ``docs``;
what the operator decides takes effect on the rows or their texts.  Rows that repeat a document
are decided alike.  An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.llm import jaccard, line_dedup, packing, quality, source_mix
from tallyml.llm.common import column, written
from tallyml.llm.queries import tokenizer_path, word_count
from tallyml.operators.joins import likely_in


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule; a null text has too few words."""
    rules = quality.text_rules("text")
    return docs.where(quality.passes(quality.order_rules(docs.select("text"), rules)))


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds.

    ``n_chars`` follows the new text.  Documents of which nothing is left stay, empty.
    """
    kept = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    text = F.when(column("text").isNotNull(), F.col("__kept.text"))
    changed = {"text": text, "n_chars": F.when(column("text").isNull(), column("n_chars"))
               .otherwise(F.length("__kept.text").cast("long"))}
    return kept.select(*[changed.get(c, column(c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Near duplicates share four fifths of their five-word shingles.  Documents without words
    are no duplicates of anything.
    """
    groups = jaccard.similar_groups(docs.where("doc_id is not null"), "doc_id", "text")
    others = written(groups.where("doc_id != component_id").select(F.col("doc_id").alias("__other")), "others")
    flagged = likely_in(docs, "doc_id", others, "__likely")
    checked = flagged.where("__likely").join(others, F.col("doc_id") == F.col("__other"), "left_anti")
    return flagged.where("not __likely").union(checked).drop("__likely")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, or up to three times.

    A document of which the mix takes a part counts whole from one half on.
    """
    mix = source_mix.mix_sources(docs, "doc_id", "source", word_count()) \
        .select(F.col("doc_id").alias("__id"), (F.col("copies") + F.when(
            F.col("part") > 0, (2 * F.col("part") >= F.col("size")).cast("long")).otherwise(0)).alias("__copies")) \
        .where("__copies > 0") \
        .dropDuplicates(["__id"])
    taken = docs.join(mix, docs["doc_id"].eqNullSafe(F.col("__id")))
    return taken.withColumn("__turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))) \
        .select(*[column(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, as pieces with their token ids."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_path())

