"""Build packed training sequences from raw documents: quality filter, exact and near dedup, decontaminate, pack.

Each stage consumes the output of the previous one. The four filter stages return the retained rows unchanged and
preserve all input columns, regardless of name. Null text is treated as empty, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopstrata import build_session
from shopstrata.llm.decontamination import drop_leaks
from shopstrata.llm.exact_dedup import drop_exact_duplicates
from shopstrata.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from shopstrata.llm.queries import (
    configure_for_corpus,
    build_piece_layout,
    quality_model,
    read_table,
)
from shopstrata.scratch import materialize, temporary_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. No-op if there are no labels."""
    return quality_model(spark, sf_dir).accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate texts (ignoring whitespace) and repeated rows. Keep the longest text, then the smallest id."""
    configure_for_corpus(spark)
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity, 5-word shingles). All blank texts are kept."""
    configure_for_corpus(spark)
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``. No-op if there are no items."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens, plus an end token, into 1,024-token sequences. Return one row per piece."""
    configure_for_corpus(spark)
    return build_piece_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets the packed pieces; must not exist yet")
    arguments = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        run(spark, arguments.data_dir).write.parquet(arguments.output_dir)


if __name__ == "__main__":
    main()
