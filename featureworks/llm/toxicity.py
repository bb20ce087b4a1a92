"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Each feature is the log-scaled count of an n-gram, multiplied by its log-likelihood ratio between toxic and non-toxic
text (Wang and Manning, 2012). N-grams are extracted within words, so they also match inflected and misspelt forms.
Text length is an additional feature, because longer texts contain more toxic-looking n-grams by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.functions.columns import column
from featureworks.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    segment_sums,
)
from featureworks.llm.rows import with_text_results
from featureworks.llm.words import (
    ALPHANUMERIC,
    Words,
    split_words,
    subword_buckets,
    text_slices,
)
from featureworks.models.training import choose_partition_count
from featureworks.operators.lookups import broadcast_if_small
from featureworks.session import cached
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe

NGRAM_SIZES = (4, 5, 6, 7, 8)
BUCKET_BITS = 22
SLICE_BYTES = 1 << 19
# G-test critical value at a significance level of 0.001.
MIN_G_STATISTIC = 10.83
PRIOR_COUNT = 4.0
SHORT_TEXT_WORDS = 100
MAX_ITERATIONS = 1000
MODEL_SCHEMA = "buckets array<int>, weights array<double>, intercept double"


@dataclass(frozen=True)
class ToxicityModel:
    """Selected hash ``buckets`` and their ``weights``, scaled by log-count ratio. The last weight is for length."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``toxicity``, the probability that the whole text is toxic. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            indices, values, offsets = _build_sparse_features(texts, self.buckets)
            return [
                np.exp(
                    -np.logaddexp(
                        0,
                        -self.intercept
                        - segment_sums(self.weights[indices] * values, offsets),
                    )
                )
            ]

        return with_text_results(
            documents,
            predict_proba,
            "toxicity double",
            text,
            slice_bytes=2 * SLICE_BYTES,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be reused to score unlabelled corpora."""
        fields = self.buckets.tolist(), self.weights.tolist(), self.intercept
        create_local_dataframe(spark, [fields], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        buckets, weights, intercept = (
            spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        )
        return cls(np.array(buckets, np.int32), np.array(weights), intercept)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 200_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, sampling at most ``max_examples`` labels.

    Examples are deduplicated by text and label, so heavily duplicated documents cannot inflate significance. The top
    ``max_features`` n-grams significantly associated with the label are used, with an L2 ``penalty``. Rows with a null
    id, text or label are ignored. If no features are selected, the model always predicts the smoothed base rate.
    """
    examples = _select_training_examples(
        documents, labels, column(doc_id), column(text), column(label), max_examples
    )
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    buckets, ratios = _log_count_ratios(examples, max_features)
    if not len(buckets):
        return ToxicityModel(
            buckets, np.zeros(1), math.log((n_toxic + 1) / (n_examples - n_toxic + 1))
        )
    scales = np.append(ratios, 1.0)

    def build_sparse_vectors(texts: pa.Array) -> list[pa.Array]:
        indices, values, offsets = _build_sparse_features(texts, buckets)
        type_and_size = np.zeros(len(texts), np.int8), np.full(
            len(texts), len(scales), np.int32
        )
        entries = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (indices, scales[indices] * values)
        )
        return [
            pa.StructArray.from_arrays(
                [*type_and_size, *entries], VectorUDT.sqlType().names
            )
        ]

    schema = StructType().add("features", VectorUDT())
    vectors = with_text_results(
        examples, build_sparse_vectors, schema, "text", slice_bytes=2 * SLICE_BYTES
    ).drop("text")
    estimator = LogisticRegression(
        regParam=penalty / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    with cached(
        vectors.repartition(choose_partition_count(n_examples))
    ) as training_data:
        model = estimator.fit(training_data)
    return ToxicityModel(
        buckets, model.coefficients.toArray() * scales, model.intercept
    )


def _select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: Column,
    text: Column,
    label: Column,
    max_examples: int,
) -> DataFrame:
    """Return the distinct ``label`` and ``text`` pairs for a sample of at most ``max_examples`` labels."""
    keyed_labels = labels.filter(doc_id.isNotNull()).select(
        F.xxhash64(doc_id).alias("id"), label.cast("int").alias("label")
    )
    sample = materialize(
        keyed_labels.filter("label IN (0, 1)")
        .distinct()
        .orderBy("id", "label")
        .limit(max_examples)
    )
    texts = documents.select(
        F.xxhash64(doc_id).alias("id"), F.make_valid_utf8(text).alias("text")
    )
    labelled = texts.filter("text IS NOT NULL").join(broadcast_if_small(sample), "id")
    return materialize(labelled.select("label", "text").distinct())


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G statistic, in ascending bucket order, and their smoothed log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket int, clean long, toxic long"
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.int32), np.empty(0)
    shares = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }
    bucket_total = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(label) * F.zeroifnull(F.log(F.col(label) / bucket_total / share))
        for label, share in shares.items()
    )
    log_clean, log_toxic = (
        F.log(F.col(label) / share + PRIOR_COUNT) for label, share in shares.items()
    )
    top_buckets = (
        counts.filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
    )
    selected = (
        top_buckets.select("bucket", (log_toxic - log_clean).alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency among a partition's clean and toxic texts."""
    counts = np.zeros(2 << BUCKET_BITS, np.int32)
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            text_indices, buckets, _ = _ngram_counts(_words(batch["text"][row_slice]))
            np.add.at(
                counts,
                2 * buckets + batch["label"][row_slice].to_numpy()[text_indices],
                np.int32(1),
            )
    clean, toxic = counts[0::2], counts[1::2]
    for chunk in np.array_split(np.flatnonzero(clean | toxic), 16):
        columns = [
            chunk.astype(np.int32),
            clean[chunk].astype(np.int64),
            toxic[chunk].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["bucket", "clean", "toxic"])


def _build_sparse_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in CSR format with one row per text: ascending indices, unscaled values and row offsets."""
    words = _words(texts)
    text_indices, features, counts = _ngram_counts(words, buckets)
    row_sizes = np.bincount(text_indices, minlength=len(texts))
    row_ends = np.cumsum(row_sizes)
    log_lengths = np.log(np.maximum(words.counts / SHORT_TEXT_WORDS, 1))
    return (
        np.insert(features, row_ends, len(buckets)),
        np.insert(np.log1p(counts), row_ends, log_lengths),
        lengths_to_offsets(row_sizes + 1),
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _ngram_counts(
    words: Words, selected_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, bucket) pairs and their counts.

    If ``selected_buckets`` is given, only those buckets are counted, and they are returned as indices into that array.
    N-grams are hashed once per distinct word in the batch.
    """
    features, offsets = subword_buckets(words.vocabulary, NGRAM_SIZES, BUCKET_BITS)
    if selected_buckets is not None:
        is_selected = np.isin(features, selected_buckets, kind="table")
        features = np.searchsorted(selected_buckets, features[is_selected])
        offsets = lengths_to_offsets(is_selected)[offsets]
    lengths = np.diff(offsets)[words.codes]
    pairs = np.sort(
        np.repeat(lengths_to_parent_indices(words.counts), lengths) << 32
        | features[ranges(offsets[words.codes], lengths)]
    )
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts].astype(np.int32), counts
