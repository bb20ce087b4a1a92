"""PII detection in text. The regexes run in the JVM over the full text, in time linear in its length."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, quote_all, sql_text
from featureworks.operators.user_functions import register_sql_function

# Longer phone numbers also end in these seven digits, so matching them is sufficient.
PHONE_PATTERN = r"[0-9]{3}[-.\s]?[0-9]{4}"

# The legacy rules match Unicode digits and whitespace, and treat the four information separators as whitespace.
UNICODE_PHONE_PATTERN = r"(?U)\d{3}[-.\s\x1C-\x1F]?\d{4}"

# Groups of 3, 2 and 4 digits with matching separators, between word boundaries. Excludes numbers that are never
# issued: area 000, 666 or 900 and above, group 00, serial 0000, and the same digit repeated nine times.
SSN_PATTERN = (
    r"([0-8])(?<![A-Za-z0-9_].)(?!(?:[- ]?\1){8})[0-9]{2}(?<!000|666)"
    r"([- ]?)[0-9]{2}(?<!00)"
    r"\2[0-9]{4}(?<!0000)(?![A-Za-z0-9_])"
)

# An at sign between a valid local-part character and the start of a domain.
LOCAL_PART_CHAR_PATTERN = r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]"
EMAIL_PATTERN = rf"@(?<={LOCAL_PART_CHAR_PATTERN}@)[A-Za-z0-9]"

# The entire text must be one email address. A domain label has up to 63 characters and no leading or trailing hyphen.
DOMAIN_LABEL_PATTERN = r"(?!-)[A-Za-z0-9-]{1,63}+(?<!-)"
EMAIL_FULL_MATCH_PATTERN = rf"\A{LOCAL_PART_CHAR_PATTERN}++@{DOMAIN_LABEL_PATTERN}(?:\.{DOMAIN_LABEL_PATTERN})*+\n?\z"


@dataclass(frozen=True)
class PiiScanner:
    """Detects PII using one Java regular expression per PII type, matched anywhere in the text."""

    patterns: Mapping[str, str] = field(
        default_factory=lambda: {
            "phone": PHONE_PATTERN,
            "ssn": SSN_PATTERN,
            "email": EMAIL_PATTERN,
        }
    )

    @classmethod
    def legacy(cls) -> "PiiScanner":
        """Create a scanner with only the legacy rules: phone numbers anywhere, and emails as a full match."""
        return cls({"phone": UNICODE_PHONE_PATTERN, "email": EMAIL_FULL_MATCH_PATTERN})

    def adding(self, **patterns: str) -> "PiiScanner":
        """Return a new scanner extended with the given patterns."""
        return PiiScanner({**self.patterns, **patterns})

    def holds_any(self, text_col: str) -> Column:
        """Return whether the column contains any PII, or null for null input. Short-circuits on the first match."""
        return F.expr(self._any(text_col))

    def scan(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the rows containing PII, adding ``text_length`` (in code points) and ``contains_pii``."""
        flagged = df.filter(self.holds_any(text_col))
        return flagged.withColumns(
            {"text_length": F.length(quote(text_col)), "contains_pii": F.lit(True)}
        )

    def with_kinds(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``has_<pii_type>`` flag for each PII type. All flags are false for null text."""
        flags = (
            f"({self._test(text_col, pii_type)}) IS TRUE AS {quote(f'has_{pii_type}')}"
            for pii_type in self.patterns
        )
        return df.selectExpr("*", *flags)

    def report(self, df: DataFrame, text_col: str, within: Sequence[str]) -> DataFrame:
        """Count rows per group: total (``row_count``), by type (``<pii_type>_count``) and any PII (``any_count``)."""
        flags = {pii_type: quote(f"has_{pii_type}") for pii_type in self.patterns}
        counts = [
            F.count_if(flag).alias(f"{pii_type}_count")
            for pii_type, flag in flags.items()
        ]
        any_count = F.count_if(F.expr(" OR ".join(flags.values()))).alias("any_count")
        by_group = self.with_kinds(df, text_col).groupBy(*quote_all(within))
        return by_group.agg(F.count("*").alias("row_count"), *counts, any_count)

    def register(
        self,
        spark: SparkSession,
        check_name: str = "holds_pii",
        length_name: str = "text_length",
    ) -> None:
        """Register the PII check and the text length as SQL functions."""
        register_sql_function(spark, check_name, "text STRING", self._any("text"))
        register_sql_function(spark, length_name, "text STRING", "length(text)")

    def _test(self, text_col: str, pii_type: str) -> str:
        return f"{quote(text_col)} RLIKE {sql_text(self.patterns[pii_type])}"

    def _any(self, text_col: str) -> str:
        return " OR ".join(self._test(text_col, pii_type) for pii_type in self.patterns)
