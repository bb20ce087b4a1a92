"""Impute missing passenger values and encode the features as integers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.coding import map_codes
from featureworks.operators.preprocessing import (
    fill_missing,
    compute_fill_values,
    with_bins,
)
from featureworks.operators.profile import missing_profile
from featureworks.sources.delimited import read_csv
from featureworks.sources.warehouse import Warehouse

PASSENGER_SCHEMA = (
    "passengerid bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
KEY = "passengerid"
LABEL = "survived"
INPUTS = [
    "pclass",
    "family_size",
    "is_alone",
    "embarked_encoded",
    "sex_encoded",
    "age_encoded",
    "fare_encoded",
]
BINS = {"age": 5, "fare": 4}

PASSENGERS = "passengers"
MISSING_VALUES = "passenger_missing_values"
ENCODED = "encoded_passengers"


def family_size() -> Column:
    """Return the number of family members aboard, including the passenger."""
    return F.expr("sibsp + parch + 1")


def encode_sex() -> Column:
    """Encode ``sex`` as 0 for 'male' and 1 for anything else."""
    return map_codes("sex", {"male": 0}, default=1)


def encode_passengers(passengers: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Return the key, label and ``INPUTS``, imputing ``age`` with the median and ``embarked`` with the mode.

    ``legacy`` uses the original feature definitions, for models trained on them: ``is_alone`` is inverted, and the
    maximum age and fare each fall into an overflow bin.
    """
    df = nullify_blank_ports(passengers)
    imputed_df = fill_missing(
        df, compute_fill_values(df, median=["age"], commonest=["embarked"])
    )
    return with_model_inputs(imputed_df, legacy=legacy).select(KEY, LABEL, *INPUTS)


def nullify_blank_ports(passengers: DataFrame) -> DataFrame:
    """Replace empty strings in ``embarked`` with null."""
    return passengers.withColumn("embarked", F.nullif("embarked", F.lit("")))


def with_model_inputs(
    imputed_df: DataFrame,
    ranges: Mapping[str, Sequence[float]] | None = None,
    *,
    legacy: bool = False
) -> DataFrame:
    """Add the ``INPUTS`` columns to imputed passenger data. Age and fare are binned over ``ranges``, if given."""
    feature_columns = {
        "family_size": family_size(),
        "is_alone": (family_size() > 1 if legacy else family_size() == 1).cast("int"),
        "embarked_encoded": map_codes("embarked", {"S": 0, "C": 1}, default=2),
        "sex_encoded": encode_sex(),
    }
    return with_bins(
        imputed_df, BINS, "_encoded", overflow=legacy, ranges=ranges
    ).withColumns(feature_columns)


def prepare_passengers(warehouse: Warehouse, path: str) -> DataFrame:
    """Load passenger CSV files with headers, profile missing values, and overwrite and return the encoded table."""
    raw_df = read_csv(
        warehouse.spark, path, PASSENGER_SCHEMA, header=True, multi_line=True
    )
    passengers = warehouse.replace(PASSENGERS, raw_df)
    tables = {
        ENCODED: encode_passengers(passengers),
        MISSING_VALUES: missing_profile(passengers),
    }
    return warehouse.replace_all(tables)[0]
