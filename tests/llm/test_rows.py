"""Python workers receive texts in Arrow batches of bounded size."""

from featureworks.llm.rows import ARROW_BATCH_BYTES, with_text_results


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_bytes(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    batch_sizes_df = with_text_results(
        texts_df, measure_batch_bytes, "held long", "text"
    )
    row_count, max_batch_bytes = batch_sizes_df.selectExpr(
        "count(*)", "max(held)"
    ).first()
    assert row_count == 2000 and max_batch_bytes < 2 * ARROW_BATCH_BYTES
