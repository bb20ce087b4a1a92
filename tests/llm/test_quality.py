"""Quality counts match a plain Python reference, and each rule rejects the low-quality text it targets."""

import re
from collections import Counter

from featureworks.llm.quality import assess_quality
from featureworks.llm.queries import quality_verdicts
from featureworks.sources.tables import create_local_dataframe, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan

SENTENCE = "The ferry left the harbour at dawn and was soon lost in a bank of fog."


def reference_quality_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\r\na\n<b>",
        "a a a a a",
        "a a a a a a",
        "b " * 50_000,
        generate_random_text(0, 50_000, 12),
    ]
    texts += [generate_random_text(seed, seed, vocabulary=2) for seed in range(40)]
    rows = collect_sorted_by_id(
        assess_quality(with_conflicting_columns(create_documents(spark, texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        assert (
            reference_quality_counts(text).items() <= row["quality"]["counts"].items()
        )
    assert not any(row["quality"]["kept"] for row in rows[: len(EDGE_CASE_TEXTS)])


def test_each_rule_rejects_low_quality_text(spark):
    # These texts are deliberately corrupted for the test.
    words = SENTENCE.split()
    bad_text_by_rule = {
        "too_short": "The ferry left.",
        "odd_word_length": " ".join(word * 6 for word in words),
        "symbols": " | ".join(words),
        "few_stop_words": generate_random_text(1, 100),
        "repeated_phrases": f"{SENTENCE} {SENTENCE}",
        "repeated_words": " ".join(f"{word} {word}" for word in words),
        "few_letters": " ".join(f"{word}1234567" for word in words),
        "shouting": SENTENCE.upper(),
        "repeated_lines": f"{SENTENCE}\nMore\nMore\nMore",
        "bullets": "\n".join(f"- {word}" for word in words),
        "ellipses": "\n".join(f"{word}... " for word in words),
    }
    assessed_df = assess_quality(
        create_documents(spark, [SENTENCE, *bad_text_by_rule.values()])
    )
    clean, *rows = (row["quality"] for row in collect_sorted_by_id(assessed_df))
    assert clean["kept"] and clean["failed_rules"] == []
    assert all(
        rule in row["failed_rules"] and not row["kept"]
        for rule, row in zip(bad_text_by_rule, rows, strict=True)
    )


def test_thresholds_from_rules_table_are_inclusive(spark):
    schema = "name string, signal string, lowest double, highest double, from_words int"
    rules_df = create_local_dataframe(
        spark,
        [
            ("length", "n_words", 2.0, 3.0, None),
            ("marks", "symbol_ratio", None, 0.0, 3),
        ],
        schema,
    )
    rows = collect_sorted_by_id(
        assess_quality(
            create_documents(spark, ["a", "a #", "a b #", "a b c d"]),
            rules_df.collect(),
        )
    )
    assert [row["quality"]["failed_rules"] for row in rows] == [
        ["length"],
        [],
        ["marks"],
        ["length"],
    ]


def test_rules_compile_to_single_projection(spark, small_data):
    plan = get_final_plan(assess_quality(read_table(spark, small_data, "documents")))
    assert plan.count("Project") == 1 and not re.search(
        "Exchange|Python|Arrow|Generate", plan
    )


def test_report_matches_reference_counts_and_agrees_with_labels(spark, data):
    rows = collect_sorted_by_id(quality_verdicts(spark, data))
    for row, document in zip(rows, read_table_rows(data, "documents"), strict=True):
        assert reference_quality_counts(document["text"]).items() <= row.items()
    confusion = Counter(
        (label["quality"], rows[label["doc_id"]]["kept"])
        for label in read_table_rows(data, "labels")
    )
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )
