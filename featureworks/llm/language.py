"""Language identification using averaged embeddings of hashed character n-grams (based on Joulin et al., 2017).

A linear softmax classifier maps the mean embedding to a probability per language. Temperature scaling on held-out text
calibrates the probabilities (Guo et al., 2017), so that low-confidence predictions can be rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm.arrays import lengths_to_offsets, ranges, segment_sums
from featureworks.llm.rows import with_text_results
from featureworks.llm.words import ALPHABETIC, split_words, subword_buckets
from featureworks.sources.tables import create_local_dataframe

UNDETERMINED = "und"
LETTER = r"\p{L}"
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
MAX_LANGUAGES = 1000
MODEL_SCHEMA = "languages array<string>, embeddings array<array<float>>, output array<array<double>>, temperature double"

BATCH_SIZE = 32
LEARNING_RATE = 2.0
CALIBRATION_SHARE = 0.1
CALIBRATION_SNIPPETS = 2000
TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has one column per hash bucket, and ``output`` has one row per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def identify(
        self, documents: DataFrame, text: str = "text", min_confidence: float = 0.6
    ) -> DataFrame:
        """Add the most probable ``language`` of each full text, its ``confidence``, and a ``rejected`` flag.

        Text that is null or has no letters is labeled ``und`` with confidence 0, as is all text if the model had no
        training data.
        """
        language_names = pa.array([UNDETERMINED, *self.languages])

        def predict(
            texts: pa.Array, has_letter: pa.Array
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            probs = self.probabilities(texts) * has_letter.fill_null(False).to_numpy(
                zero_copy_only=False
            )
            probs = np.vstack([np.zeros(len(texts)), probs])
            best_index = probs.argmax(axis=0)
            confidence = probs.max(axis=0)
            return (
                language_names.take(best_index),
                confidence,
                (best_index == 0) | (confidence < min_confidence),
            )

        schema = "language string, confidence double, rejected boolean"
        return with_text_results(
            documents, predict, schema, text, column(text).rlike(LETTER)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per language and one column per text."""
        return _softmax(self._logits(texts) / self.temperature)

    def calibrated(self, texts: pa.Array, labels: np.ndarray) -> "LanguageModel":
        """Return a copy of the model with the temperature that minimizes log loss on held-out texts.

        Labels are smoothed as if one extra text were misclassified. Otherwise, an error-free sample would make the
        model overconfident.
        """
        logits = self._logits(texts)
        targets = np.eye(len(self.languages))[:, labels] + 1 / logits.size

        def log_loss(temperature: float) -> float:
            return -(
                targets * np.log(_softmax(logits / temperature) + np.finfo(float).tiny)
            ).sum()

        return replace(self, temperature=float(min(TEMPERATURES, key=log_loss)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, for reuse on unlabeled corpora."""
        fields = (
            self.languages,
            self.embeddings.tolist(),
            self.output.tolist(),
            self.temperature,
        )
        create_local_dataframe(spark, [fields], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        languages, embeddings, output, temperature = (
            spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        )
        matrices = np.array(embeddings, np.float32), np.reshape(
            output, (len(languages), DIMENSIONS)
        )
        return cls(tuple(languages), *matrices, temperature)

    def _logits(self, texts: pa.Array) -> np.ndarray:
        """Compute logits, summing n-gram embeddings once per distinct word in the batch and then per text."""
        words = split_words(pc.utf8_lower(texts), ALPHABETIC)
        buckets, offsets = subword_buckets(words.vocabulary, NGRAM_SIZES, BUCKET_BITS)
        buckets, codes = buckets.astype(np.intp), words.codes.astype(np.intp)
        totals = [
            segment_sums(
                segment_sums(row[buckets], offsets).astype(float)[codes], words.offsets
            )
            for row in self.embeddings
        ]
        return self.output @ (
            np.array(totals)
            / np.maximum(segment_sums(np.diff(offsets)[codes], words.offsets), 1)
        )


def train_language_model(
    labeled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    max_examples: int = 20_000,
    excerpt_chars: int = 500,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample with stochastic gradient descent, using ``steps`` mini-batches of random word spans.

    The sample is stratified evenly by language. It takes an excerpt of ``excerpt_chars`` characters, at a random
    offset, from each of up to ``max_examples`` distinct texts. Rows with no language label or no letters are ignored.
    """
    sample = _sample_excerpts(
        labeled_df, column(text), column(language), max_examples, excerpt_chars, seed
    )
    languages, labels = np.unique(sample["language"].to_pylist(), return_inverse=True)
    texts = sample["excerpt"].to_pylist()
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((DIMENSIONS, 1 << BUCKET_BITS), np.float32)
    model = LanguageModel(
        tuple(languages.tolist()),
        embeddings,
        rng.normal(0, 0.5, (len(languages), DIMENSIONS)),
    )
    if not texts:
        return model

    n_holdout = int(CALIBRATION_SHARE * len(texts))
    for step in range(steps):
        indices = rng.integers(n_holdout, len(texts), BATCH_SIZE)
        _apply_gradient_step(
            model,
            _sample_snippets(texts, indices, rng),
            labels[indices],
            LEARNING_RATE * (1 - step / steps),
        )
    if not n_holdout:
        return model
    indices = rng.integers(0, n_holdout, CALIBRATION_SNIPPETS)
    return model.calibrated(_sample_snippets(texts, indices, rng), labels[indices])


def _sample_excerpts(
    labeled_df: DataFrame,
    text: Column,
    language: Column,
    max_examples: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    """Return a stratified sample of excerpts in random order. Sampling is by text hash, so duplicates count once."""
    rows = labeled_df.select(
        text.alias("text"), language.cast("string").alias("language")
    )
    rows = rows.filter(F.col("language") != UNDETERMINED)
    counts = rows.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the label column holds more than {MAX_LANGUAGES} languages")
    fractions = F.create_map(
        *(
            F.lit(value)
            for name, n in counts
            for value in (name, max_examples / len(counts) / n)
        )
    )
    fraction = F.try_element_at(
        fractions.cast("map<string, double>"), F.col("language")
    )
    sampled = rows.withColumn("draw", F.xxhash64(F.lit(seed), "text")).filter(
        F.col("draw") / 2.0**64 + 0.5 < fraction
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = F.make_valid_utf8(F.substring("text", start, excerpt_chars))
    excerpts = (
        sampled.select("language", excerpt.alias("excerpt"))
        .distinct()
        .filter(F.col("excerpt").rlike(LETTER))
    )
    return (
        excerpts.orderBy(F.xxhash64("excerpt"), "language")
        .limit(max_examples)
        .toArrow()
    )


def _sample_snippets(
    texts: list[str], indices: np.ndarray, rng: np.random.Generator
) -> pa.Array:
    """Sample a word span from each selected text, favoring short spans because that is where errors occur."""
    snippets = []
    for index, (length_exponent, start_fraction) in zip(
        indices.tolist(), rng.random((len(indices), 2)).tolist()
    ):
        words = texts[index].split()
        length = round(len(words) ** length_exponent)
        start = int(start_fraction * (len(words) - length + 1))
        snippets.append(" ".join(words[start : start + length]))
    return pa.array(snippets)


def _apply_gradient_step(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, learning_rate: float
) -> None:
    """Update the model in place with one gradient descent step on the batch's log loss."""
    words = split_words(pc.utf8_lower(texts), ALPHABETIC)
    buckets, offsets = subword_buckets(words.vocabulary, NGRAM_SIZES, BUCKET_BITS)
    lengths = np.diff(offsets)[words.codes]
    features = buckets[ranges(offsets[words.codes], lengths)]
    counts = np.diff(lengths_to_offsets(lengths)[words.offsets])
    active_buckets, inverse = np.unique(features, return_inverse=True)
    flat_indices = inverse * len(texts) + np.repeat(np.arange(len(texts)), counts)
    freqs = np.bincount(
        flat_indices, minlength=len(active_buckets) * len(texts)
    ).reshape(-1, len(texts)) / np.maximum(counts, 1)
    mean_embeddings = model.embeddings[:, active_buckets] @ freqs
    errors = (
        _softmax(model.output @ mean_embeddings)
        - np.eye(len(model.languages))[:, labels]
    )
    model.embeddings[:, active_buckets] -= (
        learning_rate * (model.output.T @ errors) @ freqs.T
    )
    model.output[:] -= learning_rate * errors @ mean_embeddings.T / len(texts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0, initial=-np.inf))
    return weights / weights.sum(axis=0)
