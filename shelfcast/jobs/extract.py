"""Extract one year of sales for a few stores from a large CSV export.

The extract is small enough for a spreadsheet or a laptop and keeps the export format, so it can be
used as sample input for any job that reads CSV.
"""

from collections.abc import Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import filter_sales
from shelfcast.sources.csv_exports import (
    publish_csv,
    read_csv_files,
    filter_well_formed,
)

# Default stores and year to extract.
STORES = (1, 2, 3)
YEAR = 2017


def extract_stores(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    stores: Sequence[int] = STORES,
    year: int = YEAR,
) -> dict:
    """Publish well-formed lines for ``stores`` and ``year`` as CSV, replacing any previous extract.

    The export is scanned once with no shuffle; report metrics are collected in the same pass.
    """
    if not stores:
        raise ValueError("name at least one store to extract")
    input_observation = Observation()
    output_observation = Observation()
    lines = read_csv_files(spark, csv_path).observe(
        input_observation, F.count("reason").alias("malformed")
    )
    extract = filter_sales(filter_well_formed(lines), year=year, stores=stores).observe(
        output_observation,
        F.count("*").alias("rows"),
        F.collect_set("store_nbr").alias("stores"),
    )
    publish_csv(extract, output_path)
    return {
        "folder": output_path,
        "rows": output_observation.get["rows"],
        "stores": sorted(output_observation.get["stores"]),
        "malformed_lines": input_observation.get["malformed"],
    }
