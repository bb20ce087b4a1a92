import json
import math
import statistics

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from featureworks.operators import scoring
from featureworks.operators.histories import apply_to_histories, summarise_histories
from featureworks.operators.pii import PiiScanner
from featureworks.operators.scoring import (
    make_batch_udf,
    load_batch_model,
    register_batching_udtfs,
    make_row_udf,
)
from featureworks.operators.user_functions import (
    drop_functions,
    register_python_function,
    register_sql_function,
)
from featureworks.plans.cards.trend import (
    combine_spending,
    spending_trend,
    summarise_spending,
)
from featureworks.session import using_settings
from featureworks.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_final_plan


def row_sums(rows):
    assert 1 <= len(rows) <= 1000
    return rows.sum(axis=1)


def test_registering_udf_replaces_existing_function(spark):
    def to_uppercase(text: str | None) -> str:
        return (text or "nothing").upper()

    register_sql_function(spark, "restyled", "text STRING", "reverse(text)")
    assert_rows_equal(spark.sql("SELECT restyled('ab')"), [("ba",)])
    register_python_function(spark, "restyled", to_uppercase)
    assert_rows_equal(
        spark.sql("SELECT restyled('ab'), restyled(string(NULL))"), [("AB", "NOTHING")]
    )
    drop_functions(spark, "restyled", "never_registered")
    with pytest.raises(AnalysisException):
        spark.sql("SELECT restyled('ab')")


def test_udf_with_unknown_return_type_is_rejected(spark):
    with pytest.raises(TypeError, match="SQL type"):
        register_python_function(spark, "untyped", lambda value: value)


def test_history_is_complete_and_aligned_across_arrow_batches(spark):
    def check_alignment(steps, values):
        return {
            "aligned": values == [step if step % 2 else None for step in sorted(steps)],
            "length": len(steps),
        }

    events = spark.range(90).selectExpr(
        "id % 3 AS entity", "89 - id AS step", "if(step % 2 = 1, step, NULL) AS value"
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        metrics = apply_to_histories(
            events, "entity", ["step"], ["step", "value"], check_alignment
        )
        assert_rows_equal(
            metrics,
            [
                (key, *entry)
                for key in range(3)
                for entry in [("aligned", 1.0), ("length", 30.0)]
            ],
        )


def test_non_decomposable_aggregate_receives_full_history(spark):
    events = spark.range(60_003).selectExpr(
        "int(id >= 60000) AS card", "id", "double(id * id) AS amount"
    )
    medians = apply_to_histories(
        events,
        "card",
        ["id"],
        ["amount"],
        lambda amounts: {"median": statistics.median(amounts)},
    )
    assert_rows_equal(
        medians,
        [(0, "median", (29_999**2 + 30_000**2) / 2), (1, "median", 60_001.0**2)],
    )


def test_chunked_aggregation_respects_max_rows_and_matches_full_history(spark):
    def with_size_check(func):
        def wrapper(days, amounts):
            assert len(days) <= 20
            return func(days, amounts)

        return wrapper

    events = spark.range(600).selectExpr(
        "if(id % 3 = 0, -1, id % 40) AS card",
        "id",
        "id div 100 AS day",
        "if(id < 450, sin(id), NULL) AS amount",
    )
    chunk_options = {
        "stretch": F.col("day"),
        "summarise": with_size_check(summarise_spending),
        "combine": combine_spending,
    }
    chunked_result = summarise_histories(
        events, "card", ["id"], ["day", "amount"], **chunk_options, max_rows=20
    )
    assert_rows_equal(
        chunked_result,
        apply_to_histories(events, "card", ["id"], ["day", "amount"], spending_trend),
    )


def test_row_udf_returns_null_for_missing_input_unless_filled(spark):
    df = create_local_dataframe(
        spark, [(1, 2.0), (None, 2.0), (1, math.nan)], "a int, b double"
    )
    scores = df.select(
        make_row_udf(row_sums)("a", "b"),
        make_row_udf(row_sums, "int", fill=0.0)("a", "b"),
    )
    assert_rows_equal(scores, [(3.0, 3), (None, 2), (None, 1)])


@pytest.mark.parametrize("count", [0, 1, 1000, 1001])
def test_batch_scoring_preserves_all_rows(spark, count):
    df = spark.range(count, numPartitions=1)
    expected = [(row_id, row_id + 1.0) for row_id in range(count)]
    assert_rows_equal(df.select("id", make_row_udf(row_sums)("id", F.lit(1))), expected)

    register_batching_udtfs(spark)
    spark.udf.register("row_sums", make_batch_udf(row_sums))
    batches = spark.sql(
        "SELECT * FROM batch_rows(TABLE(SELECT id, array(id, 1) AS inputs FROM {rows}))",
        rows=df,
    )
    assert_rows_equal(
        batches.select(F.size("ids")),
        [(min(1000, count - start),) for start in range(0, count, 1000)],
    )
    assert "BatchEvalPython" not in get_final_plan(batches)
    scored_df = batches.selectExpr("ids", "row_sums(inputs) AS sums")
    assert_rows_equal(
        spark.sql(
            "SELECT id, output FROM {scored}, LATERAL unbatch_rows(ids, sums)",
            scored=scored_df,
        ),
        expected,
    )


def test_model_file_is_loaded_once_across_batches(spark, tmp_path):
    def load(file):
        return {"factor": json.load(file), "batches": 0}

    def predict(model, rows):
        model["batches"] += 1
        return np.full(len(rows), model["factor"] * model["batches"])

    (tmp_path / "model.json").write_text("10")
    score_udf = make_row_udf(
        load_batch_model(spark, str(tmp_path / "model.json"), load, predict),
        batch_rows=2,
    )
    assert_rows_equal(
        spark.range(5, numPartitions=1).select(score_udf("id")),
        [(10.0,), (10.0,), (20.0,), (20.0,), (30.0,)],
    )


def test_oversized_model_file_is_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 1)
    (tmp_path / "model.json").write_text("10")
    with pytest.raises(ValueError, match="bytes"):
        load_batch_model(spark, str(tmp_path / "model.json"), json.load, row_sums)


def test_pii_scanner_runs_in_sql_without_python_udfs(spark):
    # The PII in these rows is synthetic.
    texts = [("call 555-0100",), ("it's EMP-7 🙂",), ("nothing",), (None,)]
    PiiScanner().adding(badge=r"'s\sEMP-\d").register(spark)
    posts = create_local_dataframe(spark, texts, "text string").repartition(1)
    scanned_df = spark.sql(
        "SELECT holds_pii(text), text_length(text) FROM {posts}", posts=posts
    )
    assert_rows_equal(scanned_df, [(True, 13), (True, 12), (False, 7), (None, None)])
    assert "Python" not in get_final_plan(scanned_df)
