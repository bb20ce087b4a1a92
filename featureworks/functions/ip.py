"""Convert IPv4 addresses to integers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureworks.functions.columns import quote, sql_text

OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"\A{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}\z"


def ipv4_to_number(address: str) -> Column:
    """Return the 32-bit value of a dotted IPv4 address, or null if invalid. Zero-padded octets parse as decimal."""
    quoted_col = quote(address)
    octets = (
        f"bigint(substring_index(substring_index({quoted_col}, '.', {i}), '.', -1))"
        for i in range(1, 5)
    )
    number_sql = reduce(lambda acc, octet: f"({acc} * 256 + {octet})", octets)
    return F.expr(
        f"CASE WHEN {quoted_col} RLIKE {sql_text(IPV4_PATTERN)} THEN {number_sql} END"
    )
