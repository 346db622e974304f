"""Load the history store from CSV exports and update it incrementally from nightly batches.

Exports and batches contain duplicate and conflicting records. The store resolves them to one row
per series and day so that reports and models don't have to. Invalid records are quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.cleaning import has_full_key
from shelfcast.operators.ordered import number_rows
from shelfcast.operators.revisions import (
    latest_update_revisions,
    latest_history_revisions,
)
from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.scratch import materialize, materialize_observed
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_exports import (
    RAW_LINE_ORDER,
    filter_malformed,
    parse_csv_lines,
    read_raw_lines,
    filter_well_formed,
)
from shelfcast.storage.day_table import PartitionSpec
from shelfcast.storage.history_store import HistoryStore
from shelfcast.storage.tables import Table

MISSING_KEY = "missing_key"


def archive_exports(
    spark: SparkSession, csv_path: str, archive_path: str
) -> dict[str, int]:
    """Append raw CSV lines to the archive, skipping file names that are already archived.

    Line ids continue from the archive's maximum, so later exports take precedence.
    """
    archive = Table(spark, archive_path)
    archive.create_if_missing(StructType.fromDDL(TABLE_SCHEMAS["sales_csv_lines"]))
    last_id_by_file = (
        archive.read().groupBy("file_name").agg(F.max("line_id").alias("last_id"))
    )
    archived_files, metrics = materialize_observed(
        last_id_by_file, "archived-files", last_id=F.max("last_id")
    )
    last_id = metrics["last_id"] or 0
    new_lines = materialize(
        read_raw_lines(spark, csv_path).join(archived_files, "file_name", "anti"),
        "new-lines",
    )
    lines = number_rows(new_lines, [], RAW_LINE_ORDER, "place").select(
        (F.col("place") + last_id).alias("line_id"), "file_name", "line"
    )
    return {"archived_lines": archive.append(lines, batch_id=last_id).row_count}


def quarantine_malformed_lines(
    lines: DataFrame, quarantine_path: str
) -> dict[str, int]:
    """Validate archived export lines and replace the quarantine table with the malformed ones."""
    malformed = filter_malformed(parse_csv_lines(lines))
    return {
        "malformed_lines": Table(lines.sparkSession, quarantine_path).replace(malformed)
    }


def load_exports(
    lines: DataFrame,
    store_path: str,
    quarantine_path: str,
    partition_spec: PartitionSpec = PartitionSpec(),
) -> dict[str, int]:
    """Load archived export lines, keeping the last line for each series and day.

    Every data line is either counted in its day's ``versions`` or quarantined with a reason.
    The load is idempotent for both tables.
    """
    spark = lines.sparkSession
    reason = F.coalesce("reason", F.when(~has_full_key(), MISSING_KEY))
    parsed = parse_csv_lines(lines).withColumn("reason", reason)
    parsed = materialize(
        parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))),
        "export",
    )
    store = HistoryStore(spark, store_path, partition_spec)
    quarantine = Table(spark, quarantine_path, key=["line_id"])
    sales = filter_well_formed(parsed).drop("id").withColumnRenamed("line_id", "id")
    day_count, quarantine_result = run_concurrently(
        spark,
        lambda: store.merge(latest_history_revisions(sales, versions=F.count("*"))),
        lambda: quarantine.upsert(filter_malformed(parsed)),
    )
    return {"days": day_count, "quarantined_lines": quarantine_result.row_count}


def initialize_store(
    history: DataFrame, store_path: str, partition_spec: PartitionSpec = PartitionSpec()
) -> dict[str, int]:
    """Create the store from a typed history if it doesn't already exist."""
    store = HistoryStore(history.sparkSession, store_path, partition_spec)
    return {
        "initial_days": (
            0 if store.exists() else store.merge(latest_history_revisions(history))
        )
    }


def merge_updates(
    updates: DataFrame, store_path: str, quarantine_path: str
) -> dict[str, int]:
    """Merge nightly batches into the store and quarantine updates with an incomplete key.

    Only affected partitions are read and rewritten. The merge is idempotent, and batches may be
    applied in any order.
    """
    spark = updates.sparkSession
    invalid_updates = (
        updates.where(~has_full_key())
        .distinct()
        .withColumn("reason", F.lit(MISSING_KEY))
    )
    day_count, quarantine_result = run_concurrently(
        spark,
        lambda: HistoryStore(spark, store_path).merge(latest_update_revisions(updates)),
        lambda: Table(spark, quarantine_path, key=["update_id"]).upsert(
            invalid_updates
        ),
    )
    return {
        "merged_days": day_count,
        "quarantined_updates": quarantine_result.row_count,
    }
