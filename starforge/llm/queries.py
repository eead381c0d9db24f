"""The corpus jobs over stored tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    disclosure,
    exact_dedup,
    harmonic_packing,
    language_id,
    line_dedup,
    minhash_dedup,
    repeated_passages,
    source_mixing,
    toxicity,
    training_order,
    vector_dedup,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.copy_groups(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    return harmonic_packing.pack_documents(_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mix = source_mixing.mix_sources(_documents(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.explode(F.sequence(F.lit(1), F.col("rows")))
    ).drop("col")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as fixed-length token sequences in training order."""
    return training_order.in_training_order(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, on two-word shingles."""
    return minhash_dedup.near_duplicates(_documents(spark, data_dir), width=2)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and the group it belongs to."""
    return vector_dedup.vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def lines_seen_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the blocks of lines that it shares with an earlier document."""
    return line_dedup.drop_shared_lines(_documents(spark, data_dir))


def _remainder(of: int) -> Column:
    """A fixed split of documents by the checksum of their id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out of learning."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_remainder(3) != 1)
    scores = toxicity.toxicity(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def passages_seen_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one holds already, and a checksum of what is left."""
    left = repeated_passages.drop_repeated_passages(_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out of learning."""
    docs = _documents(spark, data_dir)
    model = language_id.train(docs.where(_remainder(5) != 0).select("text", "lang"))
    return language_id.identify(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that give it away, and how much of each kind."""
    found = disclosure.personal_data(_documents(spark, data_dir))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number_of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [number_of(kind) for kind in disclosure.KINDS]
    base = F.sha2(shown(F.filter("spans", lambda s: s.kind != "term")), 256)
    return found.select("doc_id", *counts[:-1], base.alias("base_sha256"), shown("spans").alias("spans"), counts[-1])
