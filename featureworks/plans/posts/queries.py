"""PII scans over the ``tweets`` and ``documents`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.pii import PiiScanner
from featureworks.sources.tables import read_table

# Four dot-separated groups of 1-3 digits. The pattern is unanchored, so one digit of each outer group is enough.
IP_ADDRESS = r"[0-9](?:\.[0-9]{1,3}){2}\.[0-9]"


def pii_scan(
    spark: SparkSession, data_dir: str, scanner: PiiScanner = PiiScanner()
) -> DataFrame:
    """Return the posts that contain a phone number, social security number or email address.

    Also registers the same check as the SQL function ``holds_pii(text)``, along with ``text_length(text)``.
    """
    scanner.register(spark)
    return scanner.scan(read_table(spark, data_dir, "tweets"), "text")


def pii_scan_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts flagged by the narrower legacy rules, to reconcile earlier audits with current ones."""
    return PiiScanner.legacy().scan(read_table(spark, data_dir, "tweets"), "text")


def pii_kind_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents containing each PII type per source, with IP addresses as an additional type."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    report = (
        PiiScanner().adding(ip=IP_ADDRESS).report(documents, "text", within=["source"])
    )
    return report.withColumnRenamed("row_count", "document_count")
