"""Tests for every corpus pipeline stage, including edge-case and empty inputs. All addresses are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featureworks.llm.__main__ import main
from featureworks.llm.queries import REPORTS
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    collect_sorted_by_id,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_sanitisation import reference_sanitised_texts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents", "benchmark", "labels", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(Path(small_data, f"{table}.parquet")).empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_cli_writes_report(spark, small_data, tmp_path):
    main(
        [
            "quality-verdicts",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "verdicts"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(
        read_table_rows(small_data, "documents")
    )


def test_each_stage_affects_only_expected_documents(spark, small_data):
    base_rows = [
        tuple(row.values()) for row in read_table_rows(small_data, "documents")
    ]
    english_words = [
        word
        for _, text, lang, *_ in base_rows
        if lang == "en"
        for word in text.split()
        if word.isalpha()
    ]
    words = list(dict.fromkeys(english_words))[::-1]
    clean_text, contaminated_text, pii_text, long_text = (
        " ".join(words[start::4]) for start in range(4)
    )
    pii_text += " and of the" * 20
    injected_texts = {
        1000: clean_text,
        1001: f"{clean_text} the",
        1002: f"{contaminated_text} {read_table_rows(small_data, 'benchmark')[0]['text']}",
        1003: f"{pii_text} ann@example.org",
        1004: None,
        1005: "",
        1006: "12345",
        None: f"{long_text} " * 20,
    }
    rows = [
        *base_rows,
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in [*injected_texts.items(), (1000, clean_text)]
        ),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("rejected", "matches", "spans", "sanitised", "decoded")
        }
    )
    columns = docs.columns
    retained_ids = [set(injected_texts)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, small_data))
        retained_ids.append({row.doc_id for row in docs.select("doc_id").collect()})
    dropped_ids = [
        (before - after) & set(injected_texts)
        for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert dropped_ids == [{1004, 1005, 1006}, {1001}, {1002}, set(), set()]

    results = collect_sorted_by_id(docs)
    assert len(results) == len(retained_ids[-1]) > 0.75 * len(base_rows)
    assert all(
        row["lossless"] and row["n_pieces"] > 0 and row["spans"] == "spans"
        for row in results
    )
    original_texts = {doc_id: text for doc_id, text, *_ in rows}
    expected = list(
        reference_sanitised_texts([original_texts[row["doc_id"]] for row in results])
    )
    assert [(row["text"], row["n_chars"]) for row in results] == [
        (text, len(text)) for text in expected
    ]
    assert results[-1]["text"].endswith(" and of the [EMAIL]")
