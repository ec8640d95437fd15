"""Reports that run each operator on a folder of tables with production settings, one row per document or piece.

Texts are reported as digests so that two runs can be compared without moving the corpus. Models are
trained on a subset of the id folds, and ``held_out`` flags the rows that can be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.decontamination import flag_contaminated
from fieldledger.llm.documents import in_fold, read_table, table_path, text_or_empty
from fieldledger.llm.exact_dedup import find_exact_duplicates
from fieldledger.llm.jaccard_join import cluster_near_duplicates
from fieldledger.llm.language_id import identify_languages, train_dictionaries
from fieldledger.llm.lexicon import Lexicon
from fieldledger.llm.line_dedup import drop_common_lines
from fieldledger.llm.lm_scoring import score_texts, train_language_model
from fieldledger.llm.packing import (
    tokenize_into_pieces,
    pack_pieces,
    resolve_tokenizer_path,
)
from fieldledger.llm.sharding import assign_shards, document_size, text_group_key
from fieldledger.llm.shingles import SimilarityConfig
from fieldledger.llm.substring_dedup import remove_duplicate_substrings
from fieldledger.llm.toxicity import train_lexicon, score_toxicity
from fieldledger.workspace import short_lived_copy

# Tokenizer file, end-of-document token id, and training sequence length.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after dropping lines that appear in ten or more documents."""
    deduplicated_df = drop_common_lines(_read_texts(spark, folder), min_documents=10)
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing duplicate 400-byte substrings."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(_read_texts(spark, folder), width=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus; ``language`` is ``und`` if ambiguous."""
    is_held_out = in_fold(1, 3)
    dictionaries = train_dictionaries(
        read_table(spark, folder, "documents").filter(~is_held_out)
    )
    return identify_languages(_read_texts(spark, folder), dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        "language",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and identify the item."""
    return flag_contaminated(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text")


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report document log10 probabilities under a language model and a unigram baseline, fit on 80% of the corpus."""
    docs_df = _read_texts(spark, folder)
    is_held_out = in_fold(1, 5)
    model = train_language_model(docs_df.filter(~is_held_out))
    train_tokens = (
        F.lit(model.vocabulary.total_tokens).cast("long").alias("train_tokens")
    )
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, co-locating identical texts."""
    metadata_df = _read_texts(spark, folder).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    with short_lived_copy(metadata_df) as materialized_df:
        sharded_df = assign_shards(
            materialized_df,
            24,
            size=F.col("size"),
            group=F.col("group"),
            order=F.col("doc_id"),
        )
    # Size-based sharding recomputes every boundary when the shard count changes, so grown_shard is unknown.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def train_corpus_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on 80% of the folder's ``labels`` table."""
    return train_lexicon(
        _read_texts(spark, folder),
        read_table(spark, folder, "labels").filter(~in_fold(0, 5)),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using the lexicon from ``train_corpus_lexicon``."""
    return score_toxicity(
        _read_texts(spark, folder), train_corpus_lexicon(spark, folder)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        _read_texts(spark, folder), SimilarityConfig(words=4, percent=85)
    ).drop("text")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which document is retained from each group of duplicates that differ only in whitespace."""
    return find_exact_duplicates(
        spark, table_path(folder, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        build_training_pieces(_read_texts(spark, folder)).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenise ``docs_df`` into pieces that fit a training sequence, and add a checksum of their token ids."""
    return tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
