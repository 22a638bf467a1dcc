"""Queries that run each corpus operator with production settings on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm import decontamination, exact_dedup, line_dedup, near_dedup, packing
from shopstrata.llm.documents import in_fold
from shopstrata.llm.language_model import score_documents
from shopstrata.llm.quality import QualityModel, train_quality_model
from shopstrata.llm.token_counts import count_tokens
from shopstrata.llm.toxicity import train_toxicity_chain
from shopstrata.session import configure_session

TOKEN_LIMIT = 512
END_ID = 2
SEQUENCE_LIMITS = packing.PackingLimits(tokens=1024)

# Spark defaults for document-sized rows. Each applies only if the deployment has not already set it.
CORPUS_SETTINGS = {
    # A Python task holds several copies of each text batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Aggregates of sketches and short lists otherwise fall back to sorting after only 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def configure_for_corpus(spark: SparkSession) -> SparkSession:
    """Apply the corpus and library defaults to any Spark settings that are unset."""
    for name, value in CORPUS_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return configure_session(spark)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Configure the session for corpus processing and read a Parquet table from ``data_dir``."""
    return configure_for_corpus(spark).read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark items."""
    return decontamination.flag_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those with more than 512 tokens."""
    return count_tokens(read_table(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates and identify which copy of each document to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir)).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 80% of the corpus."""
    return score_documents(read_table(spark, data_dir), held_out=in_fold(5, 1))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_piece_layout(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity threshold of 0.85."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir), near_dedup.SimilarityConfig(0.85)
    ).drop("text_hash")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    return line_dedup.remove_boilerplate(
        read_table(spark, data_dir).select("doc_id", "source", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for insults, contempt and overall toxicity, and flag those predicted to be toxic."""
    docs = read_table(spark, data_dir)
    scores = train_toxicity_chain(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scores.drop("text_hash").withColumn("toxic", F.col("toxic_score") >= 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    scores = quality_model(spark, data_dir).score(read_table(spark, data_dir))
    return scores.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the model for :func:`quality_scores`. Its only metadata is size, so language and source aren't features."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    return train_quality_model(
        read_table(spark, data_dir), labels, metadata=["n_chars"]
    )


def build_piece_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC32 checksum."""
    pieces = packing.tokenize_and_split(docs, SEQUENCE_LIMITS.longest_piece, END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LIMITS
    )
