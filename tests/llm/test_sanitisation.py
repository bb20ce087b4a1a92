"""PII detection matches reference regexes, and term masking follows the disclosure risk formula.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import math
import random
import re
import unicodedata
from collections import Counter
from itertools import groupby, product

import pytest

from featureworks.llm.queries import personal_data
from featureworks.llm.sanitisation import BASE_KINDS, EntityKind, Sanitiser
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    digit_sums = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(digit_sums) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_terms(text):
    for is_term, run in groupby(
        range(len(text)), lambda offset: unicodedata.category(text[offset])[0] in "LMN"
    ):
        if is_term:
            offsets = list(run)
            yield text[offsets[0] : offsets[-1] + 1].lower(), offsets[0], offsets[
                -1
            ] + 1


def reference_sanitised_texts(texts, threshold=0.9):
    """Yield sanitised texts, using document-level co-occurrence counts of every entity with every term and stem."""
    entities = [
        {
            (kind, text[start:end].lower())
            for kind, start, end in reference_pii_spans(text)
        }
        for text in texts
    ]
    forms = [
        {form for term, *_ in reference_terms(text) for form in (term, f"{term[:3]}*")}
        for text in texts
    ]
    doc_freq = Counter(
        key
        for doc in zip(entities, forms)
        for key in (*doc[0], *doc[1], *product(*doc))
    )

    def discloses(entity, form):
        information_content = math.log(len(texts) / doc_freq[entity])
        return (
            math.log(doc_freq[entity, form] / doc_freq[form]) + information_content
        ) / information_content >= threshold

    for text, doc_entities in zip(texts, entities):
        spans = [
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in reference_pii_spans(text)
        ]
        for term, start, end in reference_terms(text if doc_entities else ""):
            if disclosed := [
                entity for entity in doc_entities if discloses(entity, term)
            ]:
                stem = f"{term[:3]}*"
                is_safe = len(term) > 3 and not any(
                    discloses(entity, stem) for entity in disclosed
                )
                spans.append((start, end, stem if is_safe else "[REMOVED]"))
        result, cursor = "", 0
        for start, end, replacement in sorted(spans, key=lambda span: span[0]):
            result += text[cursor:start] + replacement if start >= cursor else ""
            cursor = max(cursor, end)
        yield result + text[cursor:]


def test_pii_spans_match_reference_on_edge_cases_and_random_texts(spark):
    fragments = ["a", "@", ".", "-", "+", " ", "_", "(", "😀", "1", "255", "256", "007"]
    fragments += ["b.c", "4111 1111 1111 1111", "+1 20"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "é 1.2.3.4 " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    sanitised_df = Sanitiser(min_texts=1000).sanitise(
        with_conflicting_columns(create_documents(spark, texts))
    )
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in collect_sorted_by_id(sanitised_df)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PII_RULES)


def test_masks_entities_and_preserves_other_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "﻿😀 ann@example.org﻿, +44 20 7946 0000.",
        "see 10.0.0.1@example.org now",
        "Ann Roe!",
    ]
    documents_df = create_documents(spark, texts)
    sanitiser = Sanitiser(
        kinds=(*BASE_KINDS, EntityKind("name", r"\bAnn Roe\b")), min_texts=3
    )
    expected = [
        *EDGE_CASE_TEXTS,
        "﻿😀 [EMAIL]﻿, [PHONE].",
        "see [EMAIL] now",
        "[NAME]!",
    ]
    rows = collect_sorted_by_id(sanitiser.sanitise(documents_df.union(documents_df)))
    assert [row["sanitised"] for row in rows] == [
        text for text in expected for _ in range(2)
    ]


def test_generalises_or_redacts_terms_that_only_cooccur_with_entity(spark):
    letters = [
        f"letter{i} the Harpsichordist ann@example.org of Zzyzx" for i in range(3)
    ]
    duplicates = ["the oboist bob@example.org"] * 3
    background = [
        f"the harbour of {generate_random_text(seed, 20)}" for seed in range(60)
    ]
    rows = collect_sorted_by_id(
        Sanitiser(min_texts=3).sanitise(
            create_documents(spark, [*letters, *duplicates, *background])
        )
    )
    assert [row["sanitised"] for row in rows] == [
        *(f"letter{i} the har* [EMAIL] of [REMOVED]" for i in range(3)),
        *["the oboist [EMAIL]"] * 3,
        *background,
    ]
    assert [span["kind"] for span in rows[0]["spans"]] == ["term", "email", "term"]


def test_masks_every_occurrence_of_name_cooccurring_with_email(spark):
    filler = "and so on " * 30
    texts = [
        f"Quillfeather: q@example.org {filler}zebra Quillfeather",
        *(f"{filler}{n}" for n in range(60)),
    ]
    rows = collect_sorted_by_id(Sanitiser().sanitise(create_documents(spark, texts)))
    assert [row["sanitised"] for row in rows] == [
        f"[REMOVED]: [EMAIL] {filler}[REMOVED] [REMOVED]",
        *texts[1:],
    ]


def test_masks_name_regardless_of_distance_from_email(spark):
    filler = "and so on " * 500
    letters = [f"Quillfeather {gap}q@example.org" for gap in ("", filler, filler * 2)]
    rows = collect_sorted_by_id(
        Sanitiser().sanitise(create_documents(spark, [*letters, *["and so on"] * 60]))
    )
    assert [row["sanitised"] for row in rows[:3]] == [
        f"[REMOVED] {gap}[EMAIL]" for gap in ("", filler, filler * 2)
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_masking_matches_document_cooccurrence_reference(
    spark, without_broadcasts, threshold
):
    emails = [f"name{i}@example.org" for i in range(100)]
    letters = [
        f"Name{seed % 110} {generate_random_text(seed, 80)} {emails[seed % 100]}"
        for seed in range(150)
    ]
    contact_list = (
        f"{generate_random_text(150, 300)} {' '.join(emails)} 10.0.0.1 10.0.0.2"
    )
    texts = [
        *letters,
        *letters[:9],
        contact_list,
        *(generate_random_text(seed, 40) for seed in range(200, 260)),
    ]
    rows = collect_sorted_by_id(
        Sanitiser(max_disclosure=threshold).sanitise(create_documents(spark, texts))
    )
    assert [row["sanitised"] for row in rows] == list(
        reference_sanitised_texts(texts, threshold)
    )


def test_fully_sanitises_document_with_thousands_of_entities(spark):
    contact_list = " ".join(f"person{i} p{i}@example.org" for i in range(3000))
    rows = collect_sorted_by_id(
        Sanitiser().sanitise(
            create_documents(spark, [contact_list, *["per example org"] * 20])
        )
    )
    assert rows[0]["sanitised"] == " ".join(["per* [EMAIL]"] * 3000)


def test_threshold_applies_to_ratio_of_pmi_to_information_content(spark):
    # Of 64 documents, 8 contain the term and 4 of those also contain the entity: log(8) / log(16) = 0.75.
    texts = (
        [f"n{i} cellist 10.0.0.1" for i in range(4)] + ["cellist"] * 4 + ["celery"] * 56
    )
    for threshold, expected in ((0.74, "n0 cel* [IP]"), (0.76, "n0 cellist [IP]")):
        rows = collect_sorted_by_id(
            Sanitiser(max_disclosure=threshold, min_texts=3).sanitise(
                create_documents(spark, texts)
            )
        )
        assert rows[0]["sanitised"] == expected


def test_report_covers_every_document_without_python_udfs(spark, small_data):
    report_df = personal_data(spark, small_data)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(report_df))
    for row, document in zip(
        collect_sorted_by_id(report_df),
        read_table_rows(small_data, "documents"),
        strict=True,
    ):
        spans = reference_pii_spans(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PII_RULES
        )
        assert (row["text"] == document["text"]) == (not spans)
