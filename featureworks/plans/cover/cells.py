"""Schema and CSV ingestion for forest cover grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.draws import split_label
from featureworks.sources.delimited import read_numbered_csv
from featureworks.sources.warehouse import Warehouse

# Export columns, in file order: ten terrain features, then one-hot indicators for wilderness area and soil unit.
TERRAIN_FEATURES = [
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
]
WILDERNESS_AREAS = range(1, 5)
SOIL_UNITS = """
    2702 2703 2704 2705 2706 2717 3501 3502 4201 4703 4704 4744 4758 5101 5151 6101 6102 6731 7101 7102
    7103 7201 7202 7700 7701 7702 7709 7710 7745 7746 7755 7756 7757 7790 8703 8707 8708 8771 8772 8776
""".split()
FEATURES = [
    *TERRAIN_FEATURES,
    *(f"wa_{area}" for area in WILDERNESS_AREAS),
    *(f"st_{unit}" for unit in SOIL_UNITS),
]

KEY = "cell_id"
LABEL = "cover_type"
COVER_TYPES = range(1, 8)
TEST_SHARE = 0.2
SEED = 0

CELLS = "cover_cells"
TEST_CELLS = "cover_test_cells"
LOAD_REPORT = "cover_load_report"


def cell_split(key: str = KEY) -> Column:
    """Return a column that assigns about 80% of cells to 'train' and the rest to 'test'."""
    return split_label([key], TEST_SHARE, SEED)


def load_cells(warehouse: Warehouse, path: str) -> DataFrame:
    """Load headerless CSV files, add a ``row_id`` line number and a train/test split, and return the cells table.

    Also writes the test set to its own table, and a report of the loaded and test row counts per cover type.
    """
    schema = ", ".join(f"{name} int" for name in [*FEATURES, LABEL])
    raw_df = read_numbered_csv(warehouse.spark, path, schema, "row_id")
    cells = warehouse.replace(CELLS, raw_df.withColumn("split", cell_split("row_id")))
    is_test = F.col("split") == "test"
    report = cells.groupBy(LABEL).agg(
        F.count("*").alias("loaded_rows"), F.count_if(is_test).alias("test_rows")
    )
    warehouse.replace_all(
        {TEST_CELLS: cells.filter(is_test).drop("split"), LOAD_REPORT: report}
    )
    return cells
