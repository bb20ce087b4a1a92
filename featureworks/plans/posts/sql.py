"""The personal data scans stated in DuckDB SQL, whose patterns have no lookaround. The tests compare the two."""

_LOCAL_PART_CHAR = "[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]"
_DOMAIN_LABEL = "([A-Za-z0-9]|[A-Za-z0-9][A-Za-z0-9-]{0,61}[A-Za-z0-9])"

HAS_PHONE = r"regexp_matches(text, '[0-9]{3}[-.[:space:]]?[0-9]{4}')"
HAS_UNICODE_PHONE = (
    r"regexp_matches(text, '\p{Nd}{3}[-.\p{Z}\x09-\x0D\x1C-\x1F\x85]?\p{Nd}{4}')"
)
HAS_EMAIL = f"regexp_matches(text, '{_LOCAL_PART_CHAR}@[A-Za-z0-9]')"
HAS_SSN = r"""len([
    digits FOR digits IN [
        regexp_replace(found, '[- ]', '', 'g')
        FOR found IN regexp_extract_all(text, '\b(\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4}|\d{9})\b')
    ]
    IF digits[:3] NOT IN ('000', '666') AND digits[1] <> '9' AND digits[4:5] <> '00' AND digits[6:] <> '0000'
       AND digits <> repeat(digits[1], 9)
]) > 0"""

_FLAGGED_SELECT = "SELECT tweet_id, text, length(text)::INT AS text_length, true AS contains_pii FROM tweets WHERE "

PII_SCAN = _FLAGGED_SELECT + f"{HAS_PHONE} OR {HAS_SSN} OR {HAS_EMAIL}"

IS_AN_EMAIL = rf"regexp_full_match(text, '{_LOCAL_PART_CHAR}+@({_DOMAIN_LABEL}\.)*{_DOMAIN_LABEL}\n?')"
PII_SCAN_LEGACY = _FLAGGED_SELECT + f"{HAS_UNICODE_PHONE} OR {IS_AN_EMAIL}"

PII_KIND_REPORT = rf"""
WITH kinds AS (
    SELECT source, {HAS_PHONE} AS phone, {HAS_SSN} AS ssn, {HAS_EMAIL} AS email,
           regexp_matches(text, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AS ip
    FROM documents
)
SELECT source, count(*) AS document_count, count(*) FILTER (phone) AS phone_count, count(*) FILTER (ssn) AS ssn_count,
       count(*) FILTER (email) AS email_count, count(*) FILTER (ip) AS ip_count,
       count(*) FILTER (phone OR ssn OR email OR ip) AS any_count
FROM kinds GROUP BY source
"""
