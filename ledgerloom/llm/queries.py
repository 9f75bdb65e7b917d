"""Queries that run each corpus operator over a full table with its production settings.

The corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Texts and token ids are reported
as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    to_json,
)

from ledgerloom.llm import (
    language_id,
    packing,
    perplexity,
    quality_rules,
    sharding,
    toxicity,
)
from ledgerloom.llm.bpe import ID_TYPE, BytePairCodec
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.embedding_dedup import find_near_duplicates
from ledgerloom.llm.jaccard_join import JaccardJoin

NUM_SHARDS = 16


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = packing.pack_documents(
        Corpus(spark, corpus_dir).documents(), BytePairCodec()
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec()
    documents = Corpus(spark, corpus_dir).documents()
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, range-partitioned by id and balanced by byte size."""
    documents = Corpus(spark, corpus_dir).documents().select("doc_id", "text")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded_df = sharding.assign_shards(
        documents, NUM_SHARDS, sharding.text_size(), ["doc_id", checksum]
    )
    return sharded_df.select(
        "doc_id",
        "size",
        checksum.alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and ``kept`` flag."""
    corpus = Corpus(spark, corpus_dir)
    model = quality_rules.train_quality_model(corpus.documents(), corpus.labels())
    return quality_rules.score_quality(corpus.documents(), model)


def perplexity_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using models trained on trusted text."""
    corpus = Corpus(spark, corpus_dir)
    trusted_df = perplexity.select_trusted_documents(
        corpus.documents(), corpus.labels()
    )
    return perplexity.evaluate_perplexity(
        corpus.documents(), perplexity.train_fold_models(trusted_df)
    )


def toxicity_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected severity, most likely toxicity grade and ``kept`` flag."""
    corpus = Corpus(spark, corpus_dir)
    model = toxicity.train_toxicity_model(corpus.documents(), corpus.labels())
    return toxicity.grade_toxicity(corpus.documents(), model).drop("probabilities")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's languages, with 25% ``held_out`` of training to measure accuracy."""
    documents = Corpus(spark, corpus_dir).documents()
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.train_language_model(documents.where(~held_out))
    mixture = to_json(map_from_entries("mixture"))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        mixture.alias("mixture"),
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links, its near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(Corpus(spark, corpus_dir).embeddings())


def shingle_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return JaccardJoin(Corpus(spark, corpus_dir).documents()).components()
