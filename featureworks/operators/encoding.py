"""Ordinal and one-hot encoding of categorical columns, fitted on one DataFrame and applied to others."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import column, quote, quote_all, sql_text
from featureworks.operators.lookups import join_lookups
from featureworks.operators.ordering import number_rows
from featureworks.sources.files import read_json, write_json
from featureworks.sources.scratch import materialize
from featureworks.sources.tables import create_local_dataframe

MAX_LISTED_CATEGORIES = 10_000
MAX_INLINE_CATEGORIES = 64
MAX_SHIPPED_CATEGORIES = 2_000_000
CODES_SCHEMA = "code long, category string"


@dataclass(frozen=True)
class _Categories:
    """A column's non-null category count and, for low-cardinality columns, the sorted categories."""

    count: int
    has_null: bool
    listed: Sequence[str] | None

    @classmethod
    def among(cls, pairs: Sequence[Row], place: int) -> "_Categories":
        values = [category for index, category in pairs if index == place]
        sorted_values = sorted(value for value in values if value is not None)
        return cls(len(sorted_values), None in values, sorted_values)

    @property
    def size(self) -> int:
        return self.count + self.has_null

    @property
    def is_inline(self) -> bool:
        return self.listed is not None and self.count <= MAX_INLINE_CATEGORIES


@dataclass(frozen=True)
class Vocabulary:
    """Per-column category codes, assigned from 0 in code point order with null last. Unseen values map to -1.

    Low-cardinality columns are encoded with an inline expression, and the rest with a lookup join. At most
    ``MAX_LISTED_CATEGORIES`` in total are collected to the driver; the rest are sorted by Spark and kept in ``tables``.
    """

    categories: Mapping[str, _Categories]
    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, training: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Fit the categories of all ``columns`` at once. Values are compared as exact strings."""
        string_casts = ", ".join(f"string({name})" for name in quote_all(columns))
        distinct_df = training.selectExpr(
            f"posexplode(array({string_casts})) AS (place, category)"
        ).distinct()
        pairs = distinct_df.head(MAX_LISTED_CATEGORIES + 1) if columns else []
        if len(pairs) <= MAX_LISTED_CATEGORIES:
            return cls(
                {
                    name: _Categories.among(pairs, index)
                    for index, name in enumerate(columns)
                },
                {},
            )
        return cls._of_many(materialize(distinct_df), columns)

    @classmethod
    def _of_many(cls, distinct_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        counts = sorted(
            distinct_df.groupBy("place")
            .agg(F.count("category"), F.count("*"))
            .collect()
        )
        low_cardinality_indices = [
            index
            for index, _, size in counts
            if size <= MAX_LISTED_CATEGORIES // len(columns)
        ]
        pairs = distinct_df.filter(
            F.col("place").isin(low_cardinality_indices)
        ).collect()
        categories, tables = {}, {}
        for name, (index, count, size) in zip(columns, counts, strict=True):
            if index in low_cardinality_indices:
                categories[name] = _Categories.among(pairs, index)
            else:
                categories[name] = _Categories(count, size > count, None)
                categories_df = distinct_df.filter(
                    f"place = {index} AND category IS NOT NULL"
                ).select("category")
                tables[name] = materialize(
                    number_rows(categories_df.orderBy("category"), "code")
                )
        return cls(categories, tables)

    @property
    def size(self) -> int:
        """The total number of categories across all columns."""
        return sum(categories.size for categories in self.categories.values())

    def encode(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Ordinal-encode each column into ``<column><suffix>``, replacing the original column by default."""
        keyed_df, lookups = df, {}
        for name, categories in self.categories.items():
            if not categories.is_inline:
                codes_df = self.tables.get(name) or create_local_dataframe(
                    df.sparkSession, enumerate(categories.listed), CODES_SCHEMA
                )
                lookups[f"_text_{name}"] = codes_df.toDF(
                    f"_code_{name}", f"_text_{name}"
                )
                keyed_df = keyed_df.withColumn(
                    f"_text_{name}", column(name).cast("string")
                )
        joined_df = join_lookups(keyed_df, lookups, spread_by=df.columns)
        encoded_df = joined_df.withColumns(
            {name + suffix: self._code(name) for name in self.categories}
        )
        return encoded_df.drop(
            *(
                temp_column
                for lookup_df in lookups.values()
                for temp_column in lookup_df.columns
            )
        )

    def batch_encoder(self) -> Callable[[Sequence[pa.Array]], list[np.ndarray]]:
        """Return an Arrow equivalent of :meth:`encode`. The closure holds all categories, so their count is capped."""
        if self.size > MAX_SHIPPED_CATEGORIES:
            raise ValueError(
                f"more than {MAX_SHIPPED_CATEGORIES} categories can be encoded by joins only"
            )
        value_sets = []
        for name, categories in self.categories.items():
            sorted_values = categories.listed
            if sorted_values is None:
                sorted_values = (
                    self.tables[name].toArrow().sort_by("code")["category"].to_pylist()
                )
            value_sets.append(
                pa.array([*sorted_values, *[None] * categories.has_null], pa.string())
            )

        def encode(columns: Sequence[pa.Array]) -> list[np.ndarray]:
            code_arrays = (
                pc.index_in(values.cast(pa.string()), value_set)
                for values, value_set in zip(columns, value_sets, strict=True)
            )
            return [codes.fill_null(-1).to_numpy() for codes in code_arrays]

        return encode

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector over all categories as ``vector_size`` and ascending ``hot_positions``."""
        code_columns = [f"{name}_ordinal" for name in self.categories]
        offsets = accumulate(
            (categories.size for categories in self.categories.values()), initial=0
        )
        positions = ", ".join(
            f"nullif({code}, -1) + {offset}"
            for code, offset in zip(quote_all(code_columns), offsets)
        )
        return self.encode(df, "_ordinal").selectExpr(
            *quote_all(df.columns),
            f"{self.size} AS vector_size",
            f"array_compact(array({positions})) AS hot_positions",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary to a new folder."""
        for index, name in enumerate(self.categories):
            if name in self.tables:
                self.tables[name].write.parquet(f"{folder}/categories-{index}")
        write_json(
            spark,
            f"{folder}/vocabulary.json",
            {name: asdict(categories) for name, categories in self.categories.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a vocabulary written by :meth:`save`."""
        categories = {
            name: _Categories(**fields)
            for name, fields in read_json(spark, f"{folder}/vocabulary.json").items()
        }
        tables = {
            name: spark.read.schema(CODES_SCHEMA).parquet(
                f"{folder}/categories-{index}"
            )
            for index, (name, column_categories) in enumerate(categories.items())
            if column_categories.listed is None
        }
        return cls(categories, tables)

    def _code(self, name: str) -> Column:
        categories = self.categories[name]
        quoted_name = quote(name)
        if categories.is_inline:
            code_sql = f"array_position(array({', '.join(map(sql_text, categories.listed))}), string({quoted_name})) - 1"
        else:
            code_sql = quote(f"_code_{name}")
        return F.expr(
            f"int(if({quoted_name} IS NULL, {categories.count if categories.has_null else -1}, coalesce({code_sql}, -1)))"
        )
