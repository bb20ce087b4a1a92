import re

from featureworks.plans.posts.queries import pii_scan_legacy
from tests.support import assert_rows_equal, collect_rows, run_sql


def is_valid_email(text):
    local_part, _, domain = text.removesuffix("\n").partition("@")
    labels_are_valid = all(
        re.fullmatch(r"(?!-)[A-Za-z0-9-]{1,63}(?<!-)", label)
        for label in domain.split(".")
    )
    return labels_are_valid and re.fullmatch(
        r"[\w.!#$%&'*+/=?^`{|}~-]+", local_part, re.ASCII
    )


def test_legacy_scan_matches_unicode_digits_and_whitespace_like_python(spark, data):
    posts = collect_rows(
        run_sql(data, "SELECT tweet_id, text FROM tweets WHERE text IS NOT NULL")
    )

    def find_pii_post_ids(flags):
        return [
            (key,)
            for key, text in posts
            if re.search(r"\d{3}[-.\s]?\d{4}", text, flags) or is_valid_email(text)
        ]

    assert len(find_pii_post_ids(re.UNICODE)) > len(find_pii_post_ids(re.ASCII))
    assert_rows_equal(
        pii_scan_legacy(spark, data).select("tweet_id"), find_pii_post_ids(re.UNICODE)
    )
