"""Join subscribers to their services, publish the result as views, and profile it."""

from pyspark.sql import DataFrame

from featureworks.functions.columns import quote, quote_all
from featureworks.operators.lookups import join_lookups
from featureworks.operators.profile import ColumnRoles, column_profile, label_shares
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse

KEY = "customerid"
TARGET = "churnvalue"

TRAINING_VIEW = "churn_training_view"
CATEGORICAL_VIEW = "churn_categorical_view"
TRAINING_TABLE = "churn_training"
CLASS_BALANCE = "churn_class_balance"
PROFILE = "churn_profile"


def join_subscriptions(demographics: DataFrame, services: DataFrame) -> DataFrame:
    """Left join subscribers to their services. Subscribers without services appear once, with null service columns.

    The right side can be skewed, and Spark cannot split skewed partitions on the right side of a left join. The join
    is therefore written as the union of an inner join and a left anti join.
    """
    matched_df = join_lookups(
        services, {KEY: demographics}, spread_by=services.columns, how="inner"
    )
    unmatched_df = demographics.join(services.select(KEY).distinct(), KEY, "left_anti")
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)


def infer_column_roles(df: DataFrame) -> ColumnRoles:
    """Classify the columns of the joined DataFrame as categorical or numeric."""
    return ColumnRoles.of(df, KEY, TARGET)


def publish_views(demographics: DataFrame, services: DataFrame) -> DataFrame:
    """Create the training and categorical temp views, and return the training view. No data is copied."""
    df = join_subscriptions(demographics, services)
    df.createOrReplaceTempView(TRAINING_VIEW)
    df.drop(*infer_column_roles(df).numeric).createOrReplaceTempView(CATEGORICAL_VIEW)
    return df.sparkSession.table(TRAINING_VIEW)


def publish_catalog_views(
    warehouse: Warehouse, demographics_path: str, services_path: str
) -> DataFrame:
    """Create persistent training and categorical views over two Parquet paths in the warehouse's catalog schema.

    No data is copied. Returns the training view, which has the same rows and schema as :func:`join_subscriptions`.
    """
    spark = warehouse.spark
    left = f"parquet.{quote(demographics_path)}"
    right = f"parquet.{quote(services_path)}"
    null_padding = ", ".join(
        ["NULL"] * (len(spark.read.parquet(services_path).columns) - 1)
    )
    warehouse.create_schema()
    spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.catalog_name(TRAINING_VIEW)} AS
        SELECT * FROM {left} JOIN {right} USING ({KEY})
        UNION ALL
        SELECT *, {null_padding} FROM {left} LEFT ANTI JOIN (SELECT DISTINCT {KEY} FROM {right}) USING ({KEY})
        """)
    df = spark.table(warehouse.catalog_name(TRAINING_VIEW))
    categorical_columns = ", ".join(
        quote_all(df.drop(*infer_column_roles(df).numeric).columns)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.catalog_name(CATEGORICAL_VIEW)} AS "
        f"SELECT {categorical_columns} FROM {warehouse.catalog_name(TRAINING_VIEW)}"
    )
    return df


def profile_subscriptions(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Write the column profile, class balance and training tables, and return the profile."""
    df, roles = materialize(df), infer_column_roles(df)
    tables = {
        PROFILE: column_profile(df, roles),
        CLASS_BALANCE: label_shares(df, TARGET),
        TRAINING_TABLE: df.select(*roles.inputs, TARGET),
    }
    return warehouse.replace_all(tables)[0]
