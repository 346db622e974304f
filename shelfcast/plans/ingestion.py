"""Queries that ingest raw exports, nightly batches and POS lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.extract import extract_stores
from shelfcast.jobs.history import (
    load_exports,
    merge_updates,
    quarantine_malformed_lines,
    initialize_store,
)
from shelfcast.operators.revisions import audit_corrections
from shelfcast.plans import sql
from shelfcast.schemas import PRODUCT_STORE_KEY, SERIES_DAY_KEY
from shelfcast.scratch import scratch_folder
from shelfcast.sources.csv_exports import (
    infer_column_types,
    read_csv_files,
    restore_files,
    filter_well_formed,
)
from shelfcast.sources.tables import read_table
from shelfcast.sources.till_lines import parse_till_lines
from shelfcast.storage.history_store import HistoryStore
from shelfcast.storage.tables import Table


def store_year_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 2017 sales for stores 1, 2 and 3 from the exports and read back the output CSV."""
    work_dir = scratch_folder(spark, "extract")
    restore_files(read_table(spark, data_dir, "sales_csv_lines"), f"{work_dir}/export")
    report = extract_stores(spark, f"{work_dir}/export", f"{work_dir}/extract")
    return filter_well_formed(read_csv_files(spark, report["folder"]))


STORE_YEAR_EXTRACT_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT id, sale_date, store_nbr, family, sales, onpromotion FROM csv_rows
WHERE reason IS NULL AND store_nbr IN (1, 2, 3) AND year(sale_date) = 2017
"""


def history_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived export lines into an empty history store and return its rows."""
    work_dir = scratch_folder(spark, "history-load")
    lines = read_table(spark, data_dir, "sales_csv_lines")
    load_exports(lines, f"{work_dir}/history", f"{work_dir}/quarantine")
    history = HistoryStore(spark, f"{work_dir}/history").read()
    return history.select(
        *SERIES_DAY_KEY, "sales", "onpromotion", "file_name", "versions"
    )


LOADED_HISTORY_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT store_nbr, family, sale_date, sales, onpromotion, file_name,
    count(*) OVER (PARTITION BY store_nbr, family, sale_date) AS versions
FROM csv_rows WHERE reason IS NULL AND {sql.KEY_NOT_NULL}
QUALIFY line_id = max(line_id) OVER (PARTITION BY store_nbr, family, sale_date)
"""


def history_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert nightly batches into the history store and return all rows with their merge status."""
    work_dir = scratch_folder(spark, "history-upsert")
    initialize_store(
        read_table(spark, data_dir, "sales_history"), f"{work_dir}/history"
    )
    updates = read_table(spark, data_dir, "sales_updates")
    merge_updates(updates, f"{work_dir}/history", f"{work_dir}/quarantine")
    history = HistoryStore(spark, f"{work_dir}/history").read()
    return history.select(*SERIES_DAY_KEY, "sales", "onpromotion", "status")


MERGED_HISTORY_SQL = f"WITH {sql.LATEST_REVISIONS} SELECT * FROM winners"


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days and units the nightly batches change in each store's history."""
    history = read_table(spark, data_dir, "sales_history")
    return audit_corrections(history, read_table(spark, data_dir, "sales_updates"))


CORRECTION_AUDIT_SQL = f"""
WITH {sql.LATEST_REVISIONS},
changes AS (
    SELECT store_nbr, sale_date, status, winners.sales - loaded.sales AS change,
        status = 'updated' AND winners.sales IS DISTINCT FROM loaded.sales AS corrects
    FROM winners LEFT JOIN loaded USING (store_nbr, family, sale_date) WHERE status <> 'kept'
)
SELECT store_nbr, count(*) FILTER (status = 'inserted') AS new_days,
    count(*) FILTER (status = 'updated' AND NOT corrects) AS confirmed_days,
    count(*) FILTER (corrects) AS corrected_days,
    min(sale_date) FILTER (corrects) AS first_corrected,
    coalesce(sum(change) FILTER (isfinite(change)), 0) AS net_units,
    coalesce(sum(abs(change)) FILTER (isfinite(change)), 0) AS moved_units
FROM changes GROUP BY store_nbr
"""


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines and return them with their rejection reasons."""
    quarantine_path = scratch_folder(spark, "quarantine")
    quarantine_malformed_lines(
        read_table(spark, data_dir, "sales_csv_lines"), quarantine_path
    )
    return Table(spark, quarantine_path).read()


CSV_LINE_REJECTS_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT line_id, file_name, reason, line FROM csv_rows WHERE reason IS NOT NULL
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each export file."""
    return infer_column_types(read_table(spark, data_dir, "sales_csv_lines"))


CSV_COLUMN_TYPES_SQL = f"""
WITH {sql.CSV_FIELDS},
header AS (SELECT ['id', 'date', 'store_nbr', 'family', 'sales', 'onpromotion'] AS names),
file_columns AS (
    SELECT DISTINCT file_name, unnest((SELECT names FROM header)) AS column_name
    FROM sales_csv_lines
),
cells AS (
    SELECT file_name, unnest((SELECT names FROM header)) AS column_name,
        unnest(field) AS text, line_id
    FROM csv_fields WHERE has_six_fields
)
SELECT file_name, column_name,
    CASE count(text) WHEN 0 THEN 'empty'
        WHEN count({sql.parse_csv_number("text", "INTEGER")}) THEN 'int'
        WHEN count({sql.parse_csv_number("text", "BIGINT")}) THEN 'bigint'
        WHEN count({sql.parse_csv_number("text", "DOUBLE")}) THEN 'double'
        WHEN count({sql.parse_date("text")}) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(text) AS filled_values, count(line_id) - count(text) AS empty_values
FROM file_columns LEFT JOIN cells USING (file_name, column_name) GROUP BY file_name, column_name
"""


def pos_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw POS lines into typed events, with nulls for unparseable fields."""
    events = parse_till_lines(read_table(spark, data_dir, "pos_lines"))
    return events.select("line_id", "event_time", *PRODUCT_STORE_KEY, "sales")


TILL_EVENTS_SQL = f"""
WITH {sql.TILL_EVENTS}
SELECT line_id, event_time, product_id, store_id, sales FROM till_events
"""
