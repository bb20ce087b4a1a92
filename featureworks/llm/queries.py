"""Prebuilt reports that apply each text operator to a full table in a directory of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.chat import format_conversations
from featureworks.llm.decontamination import Decontaminator
from featureworks.llm.extraction import extract_main_text
from featureworks.llm.jaccard import JaccardJoin
from featureworks.llm.language import train_language_model
from featureworks.llm.pieces import PieceCodec
from featureworks.llm.quality import assess_quality
from featureworks.llm.repeats import deduplicate_text_units
from featureworks.llm.sanitisation import BASE_KINDS, TERM_KIND, Sanitiser
from featureworks.llm.toxicity import train_toxicity
from featureworks.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, the spans of PII and disclosing terms, and the sanitised text.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a digest of the pattern-matched spans only.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    sanitised = Sanitiser().sanitise(
        read_table(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    )
    return sanitised.select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        F.col("sanitised").alias("text"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim overlap with the benchmark: word counts, matched items and match positions."""
    documents = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    matches = Decontaminator(read_table(spark, data_dir, "benchmark")).find_matches(
        documents
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        F.to_json("matches").alias("matches"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant turn spans, dropping duplicates and snapshots of other ones."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and Jaccard similarity >= 0.75."""
    return JaccardJoin().components(
        read_table(spark, data_dir, "documents", spread=True)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A third of the labels are ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    held_out = _assign_fold(3) == 1
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its failed rules and whether it is kept.

    ``base_failed`` flags documents that are rejected regardless of thresholds: under 10 words, or over 20% repeated.
    """
    assessed = assess_quality(read_table(spark, data_dir, "documents", spread=True))
    counts = F.col("quality.counts")
    base_failed = (counts["n_words"] < 10) | (
        100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )
    return assessed.select(
        "doc_id",
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed.alias("base_failed"),
        (F.col("quality.kept") & ~base_failed).alias("kept"),
        F.array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it decodes to the original text."""
    encoded = PieceCodec().encode(
        read_table(spark, data_dir, "documents", spread=True), verify=True
    )
    return encoded.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), "lossless"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. A quarter are ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    held_out = _assign_fold(4) == 2
    predictions = train_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the same document or in one with a smaller id, and report their spans."""
    cleaned = deduplicate_text_units(
        read_table(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_removed_words",
        "removed_spans",
        F.col("deduplicated").alias("text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages", spread=True))


REPORTS = (
    personal_data,
    benchmark_contamination,
    formatted_conversations,
    near_duplicate_groups,
    toxicity_scores,
    quality_verdicts,
    sampled_pieces,
    document_languages,
    repeated_passages,
    page_texts,
)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
