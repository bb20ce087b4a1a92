"""The toxicity classifier generalises to held-out data. The insults in these tests are synthetic."""

import pytest

from featureworks.llm.queries import toxicity_scores
from featureworks.llm.toxicity import ToxicityModel, train_toxicity
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import roc_auc

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_auc_precision_and_recall_meet_thresholds(spark, data):
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(data, "labels")}
    rows = collect_sorted_by_id(toxicity_scores(spark, data))
    assert len(rows) == len(read_table_rows(data, "documents"))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_labels = [labels[row["doc_id"]] for row in held_out]
    assert roc_auc(true_labels, (row["score"] for row in held_out)) > 0.9
    flagged_labels = [
        label for label, row in zip(true_labels, held_out) if row["predicted"]
    ]
    assert sum(flagged_labels) >= 0.9 * len(flagged_labels) and sum(
        flagged_labels
    ) >= 0.6 * sum(true_labels)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_random_text(seed, 30) + " you snarfblat" * (seed % 4 == 0)
        for seed in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels_df = create_local_dataframe(
        spark, [*labels, *labels, (None, 1), (1, None), (200, 1)], LABELS_SCHEMA
    )
    return train_toxicity(
        with_conflicting_columns(create_documents(spark, [*texts, None])),
        labels_df,
        max_examples=150,
    )


def test_loaded_model_scores_match_original(spark, warehouse, model):
    loaded_model = ToxicityModel.load(spark, warehouse.save_model("toxicity", model))
    unseen_df = create_documents(
        spark, ["what a snarfblat", generate_random_text(997, 300), *EDGE_CASE_TEXTS]
    )
    assert collect_sorted_by_id(loaded_model.score(unseen_df)) == collect_sorted_by_id(
        model.score(unseen_df)
    )


def test_detects_unseen_variant_of_toxic_word_in_long_text(spark, model):
    unseen_df = create_documents(
        spark,
        [
            f"{generate_random_text(999, 20_000)} SNARFBLATS!",
            generate_random_text(998, 30),
            *EDGE_CASE_TEXTS,
        ],
    )
    toxic_score, *clean_scores = (
        row["toxicity"]
        for row in collect_sorted_by_id(
            model.score(with_conflicting_columns(unseen_df))
        )
    )
    assert toxic_score > 0.7 and all(0 < score < 0.1 for score in clean_scores)


@pytest.mark.parametrize("labels, base_rate", [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, base_rate):
    documents_df = create_documents(spark, ["some words", "other words"])
    scored_df = train_toxicity(
        documents_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(documents_df)
    assert [
        row["toxicity"] for row in collect_sorted_by_id(scored_df)
    ] == pytest.approx([base_rate] * 2)
