"""Tests for language identification accuracy and confidence calibration on held-out text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.llm.language import LanguageModel, train_language_model
from featureworks.llm.queries import document_languages
from featureworks.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, data):
    return train_language_model(
        with_conflicting_columns(
            read_table(spark, data, "documents").filter("doc_id % 2 = 0")
        )
    )


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, data):
    pairs = zip(
        collect_sorted_by_id(document_languages(spark, data)),
        read_table_rows(data, "documents"),
        strict=True,
    )
    held_out = [(row, document) for row, document in pairs if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == document["lang"] for row, document in held_out])
        > 0.97
    )
    assert np.mean([row["rejected"] for row, _ in held_out]) < 0.02


def test_single_word_confidence_is_calibrated_and_rejection_improves_accuracy(
    spark, data, model
):
    held_out = [
        row
        for row in read_table_rows(data, "documents")
        if row["doc_id"] % 2 and row["n_chars"] > 1000
    ]
    words = [
        (word, row["lang"])
        for row in held_out
        for word in row["text"].split()[60:65]
        if word.isalpha()
    ]
    rows = collect_sorted_by_id(
        model.identify(create_documents(spark, [word for word, _ in words]))
    )
    correct = np.array(
        [row["language"] == language for row, (_, language) in zip(rows, words)]
    )
    rejected = np.array([row["rejected"] for row in rows])
    assert abs(np.mean([row["confidence"] for row in rows]) - correct.mean()) < 0.05
    assert correct[rejected].mean() < 0.7 and correct[~rejected].mean() > 0.9


def test_texts_without_letters_are_undetermined_and_unknown_script_is_rejected(
    spark, model
):
    chinese = "".join(chr(0x4E00 + i * 37 % 9000) for i in range(600))
    rows = collect_sorted_by_id(
        model.identify(
            with_conflicting_columns(
                create_documents(spark, [chinese, "12 + 3 😀", *EDGE_CASE_TEXTS])
            )
        )
    )
    assert rows[0]["rejected"] and rows[0]["language"] in model.languages
    assert {
        (row["language"], row["confidence"], row["rejected"]) for row in rows[1:5]
    } == {("und", 0.0, True)}
    assert all(
        row["language"] in model.languages and 0 < row["confidence"] <= 1
        for row in rows[5:]
    )


def test_save_and_load_preserves_predictions(spark, small_data, warehouse, model):
    loaded_model = LanguageModel.load(spark, warehouse.save_model("languages", model))
    unlabelled = read_table(spark, small_data, "documents").drop("lang")
    assert collect_sorted_by_id(
        loaded_model.identify(unlabelled)
    ) == collect_sorted_by_id(model.identify(unlabelled))


def test_prediction_uses_full_text(spark, data, model):
    by_length = sorted(
        read_table_rows(data, "documents"), key=lambda row: row["n_chars"]
    )
    longest_by_lang = {row["lang"]: row["text"] for row in by_length}
    mixed_df = create_documents(
        spark, [longest_by_lang["en"][:5000] + longest_by_lang["de"] * 20]
    )
    assert model.identify(mixed_df).first().language == "de"


@pytest.mark.parametrize("label, expected", [(None, "und"), ("xx", "xx")])
def test_trains_with_zero_or_one_language(spark, label, expected):
    documents = create_documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "lang", F.lit(label).cast("string")
    )
    rows = collect_sorted_by_id(
        train_language_model(documents, steps=5).identify(documents)
    )
    assert [row["language"] for row in rows] == (["und"] * 3 + [expected] * 3) * 2
