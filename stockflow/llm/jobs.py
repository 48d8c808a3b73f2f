"""Jobs over a folder of Parquet tables, one for each text operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import byte_pairs, embeddings, jaccard, mixing, phrases, pieces, quality, sentences, suffixes, toxicity, url_filter
from stockflow.sources.tables import read_table

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, and when first."""
    return mixing.mixture_report(mixing.assign_positions(read_table(spark, base, "documents")))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document."""
    return quality.quality_statistics(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of each document by 90 % overlap of three-word shingles."""
    return jaccard.similar_groups(read_table(spark, base, "documents"), words=3, percent=90) \
        .select("doc_id", "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return toxicity.judge_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, and their groups."""
    return embeddings.near_vectors(read_table(spark, base, "embeddings"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document holds, found by sorted suffixes."""
    return suffixes.repeated_passages(read_table(spark, base, "documents")).drop("text_hash")


def repeated_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Passages of several sentences that an earlier document holds."""
    return sentences.repeated_sentences(read_table(spark, base, "documents")).drop("text_hash")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece numbers of each document, its two next best segmentations, and whether decoding restores it."""
    return pieces.encode_texts(read_table(spark, base, "documents"), pieces.load_vocabulary(), n_best=3, check=True)


def byte_pair_digests(spark: SparkSession, base: str) -> DataFrame:
    """Number and checksum of each document's byte-pair numbers, and the checksum of the text that they give back."""
    vocabulary = byte_pairs.load_byte_pairs()
    encoded = byte_pairs.encode_texts(read_table(spark, base, "documents").fillna("", "text"), vocabulary)
    return byte_pairs.encoding_digests(byte_pairs.decode_ids(encoded, vocabulary))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, base, "documents"))
