"""Text deduplication matches a single-pass reference implementation over the ranked corpus."""

import random
import re
from itertools import groupby

import pytest

from featureworks.llm.queries import repeated_passages
from featureworks.llm.repeats import deduplicate_text_units
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)

UNIT_END_PATTERNS = {
    "paragraph": r"\n[ \t]*\r?\n\s*",
    "line": r"\n\s*",
    "sentence": r"(?:[.!?]\s|[。\n])\s*",
}


def split_into_units(text, unit):
    start = 0
    end_pattern = re.compile(UNIT_END_PATTERNS[unit], re.ASCII)
    while start < len(text):
        match = end_pattern.search(text, start + 1)
        end = match.end() if match else len(text)
        yield start, end, tuple(text[start:end].lower().encode().split())
        start = end


def reference_repeated_spans(texts, unit, min_words):
    seen = set()

    def find_duplicate_runs(text, kind):
        def is_duplicate(segment):
            already_seen = (kind, segment[2]) in seen
            seen.add((kind, segment[2]))
            return already_seen

        runs = [
            list(run)
            for already_seen, run in groupby(split_into_units(text, kind), is_duplicate)
            if already_seen
        ]
        for run in runs:
            start = run[0][0]
            end = run[-1][1]
            word_count = sum(len(segment[2]) for segment in run)
            if word_count >= (
                min_words if kind == "sentence" and end - start < len(text) else 1
            ):
                yield start, end

    for text in texts:
        spans, kinds = [], [unit, "line"] if unit == "sentence" else [unit]
        for start, end in sorted(
            run for kind in kinds for run in find_duplicate_runs(text or "", kind)
        ):
            if spans and start <= spans[-1]["end"]:
                start, end = spans[-1]["start"], max(end, spans.pop()["end"])
            spans.append(
                {
                    "start": start,
                    "end": end,
                    "words": len(text[start:end].encode().split()),
                }
            )
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        yield spans, text


@pytest.mark.parametrize(
    "unit, min_words", [("paragraph", 1), ("line", 1), ("sentence", 4)]
)
def test_spans_and_texts_match_reference(spark, unit, min_words):
    rng = random.Random(2)
    fragments = ["a", "B ", "b ", "😀", ". ", ".", "? ", "\n", "\n\n", " \r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Again. \n\n" * 10_000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(100)),
    ]
    documents_df = with_conflicting_columns(create_documents(spark, texts))
    rows = collect_sorted_by_id(
        deduplicate_text_units(documents_df, unit=unit, min_words=min_words)
    )
    assert [(row["removed_spans"], row["deduplicated"]) for row in rows] == list(
        reference_repeated_spans(texts, unit, min_words)
    )


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    sentences = [f"{generate_random_text(seed, 12)}." for seed in range(6)]
    texts = [
        "Thank you.\n" + "\n".join(sentences),
        f"Thank you. As they say, {' '.join(sentences).upper()} The end.",
    ]
    first, second = collect_sorted_by_id(
        deduplicate_text_units(create_documents(spark, texts))
    )
    assert first["deduplicated"] == texts[0]
    assert (
        second["deduplicated"]
        == f"Thank you. As they say, {sentences[0].upper()} The end."
    )
    assert second["n_removed_words"] == 60


def test_removes_short_duplicate_lines_and_texts_but_keeps_unique_lines(spark):
    pages = [
        f"{generate_random_text(seed, 30)}\nShare this. Thank you.\n{generate_random_text(seed + 9, 30)}"
        for seed in range(3)
    ]
    unique_text = f"Thank you.\n{generate_random_text(20, 30)}. Share this."
    texts = [*pages, "Back soon. Ann", "Back soon. Ann", "Back soon.\nAnn", unique_text]
    deduplicated_pages = [
        page.replace("Share this. Thank you.\n", "") for page in pages[1:]
    ]
    rows = collect_sorted_by_id(deduplicate_text_units(create_documents(spark, texts)))
    assert [row["deduplicated"] for row in rows] == [
        pages[0],
        *deduplicated_pages,
        "Back soon. Ann",
        "",
        "",
        unique_text,
    ]


def test_keeps_top_ranked_occurrence_and_treats_identical_rows_as_one_document(spark):
    rows = [
        (1, 5, "x\n"),
        (2, None, "x\n"),
        (2, None, "x\n"),
        (3, 7, "y\na"),
        (4, 7, "y\nb"),
    ]
    documents_df = create_local_dataframe(
        spark, rows, "doc_id long, priority int, text string"
    )
    texts = [
        row["deduplicated"]
        for row in collect_sorted_by_id(
            deduplicate_text_units(documents_df, ["priority"], min_words=1)
        )
    ]
    assert texts[:3] == ["", "x\n", "x\n"] and texts[3:] in (
        ["y\na", "b"],
        ["a", "y\nb"],
    )


def test_report_matches_reference(spark, data):
    texts = [row["text"] for row in read_table_rows(data, "documents")]
    rows = collect_sorted_by_id(repeated_passages(spark, data))
    assert [(row["removed_spans"], row["text"]) for row in rows] == list(
        reference_repeated_spans(texts, "sentence", 25)
    )
