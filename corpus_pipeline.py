"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return rows of ``documents`` and
preserve the input columns; nulls, duplicate rows and empty tables are handled as documented by the
operators in ``fieldledger.llm``. The input directory also contains the ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.decontamination import drop_contaminated
from fieldledger.llm.documents import read_table, unwrap_rows, wrap_rows
from fieldledger.llm.jaccard_join import drop_near_duplicates
from fieldledger.llm.line_dedup import drop_common_lines
from fieldledger.llm.packing import pack_pieces
from fieldledger.llm.queries import (
    SEQUENCE_TOKENS,
    train_corpus_lexicon,
    build_training_pieces,
)
from fieldledger.llm.shingles import SimilarityConfig
from fieldledger.llm.toxicity import drop_toxic
from fieldledger.workspace import Scratch


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the ``labels`` table."""
    return drop_toxic(docs, train_corpus_lexicon(spark, sf_dir))


def without_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars`` to match.

    A document is dropped only if lines were removed from it and nothing but whitespace remains.
    """
    stripped_df = drop_common_lines(
        wrap_rows(docs, F.col("doc_id"), F.col("text")), min_documents=10
    )
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_rows(
        stripped_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")),
        **column_updates
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_common_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_copies),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack) = STAGES
    with Scratch() as scratch:
        for _, stage in filter_stages:
            filtered_df = scratch.copy(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = filtered_df
        # Packing materializes its pieces, so the result stays valid after the scratch documents are deleted.
        return pack(spark, docs, sf_dir)
