"""Five-stage pipeline that converts raw documents to tokenised training text, materializing each stage's output.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``benchmark.parquet`` (item_id,
text). Every stage except the last returns the same columns as its input, including any extra ones. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.decontamination import Decontaminator
from featureworks.llm.jaccard import JaccardJoin
from featureworks.llm.language import train_language_model
from featureworks.llm.pieces import PieceCodec
from featureworks.llm.rows import pack_columns, unpack_columns
from featureworks.llm.sanitisation import Sanitiser
from featureworks.session import build_session
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import read_table, ensure_min_partitions


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not exclude a document.
    """
    identified_df = train_language_model(docs).identify(
        pack_columns(ensure_min_partitions(docs), text=F.col("text"))
    )
    return unpack_columns(identified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Rows with no id or no words are all kept."""
    return JaccardJoin().deduplicate(ensure_min_partitions(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return Decontaminator(read_table(spark, data_dir, "benchmark")).remove_contaminated(
        ensure_min_partitions(docs)
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``. No rows are dropped."""
    masked_df = Sanitiser().sanitise(
        pack_columns(ensure_min_partitions(docs), text=F.col("text"))
    )
    row = (
        F.col("row")
        .withField("text", F.col("sanitised"))
        .withField("n_chars", F.length("sanitised").cast("long"))
    )
    return unpack_columns(masked_df.select(row.alias("row")))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each document, adding sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag."""
    packed_df = pack_columns(
        ensure_min_partitions(docs), doc_id=F.col("doc_id"), text=F.col("text")
    )
    encoded_df = (
        PieceCodec()
        .encode(packed_df, verify=True)
        .withColumn("n_pieces", F.array_size("piece_ids"))
    )
    return unpack_columns(encoded_df, "piece_ids", "n_pieces", "lossless")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order. Each stage's output is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitise and tokenise a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, on storage that all executors reach",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
