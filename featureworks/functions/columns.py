"""Helpers for building column references and SQL literals with special characters safely escaped."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote(name) for name in names]


def column(value: Column | str) -> Column:
    """Return the column with this exact name, or ``value`` unchanged if it is already a Column."""
    return F.col(quote(value)) if isinstance(value, str) else value


def sql_text(text: str) -> str:
    """Format ``text`` as a SQL string literal. Braces are also escaped to prevent ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def sql_number(number: int | float) -> str:
    """Format a finite number as a SQL bigint or double literal without loss of precision."""
    return f"({number}L)" if isinstance(number, int) else f"({float(number)!r}D)"


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single JSON string and constant-folded once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_present(*names: str) -> Column:
    """Return true where all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in quote_all(names)))


def feature_array(names: Iterable[str]) -> Column:
    """Assemble feature columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({name})' for name in quote_all(names))})")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
