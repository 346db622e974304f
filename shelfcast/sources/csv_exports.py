"""Read, validate, profile and write CSV exports of daily sales.

Exports arrive as files or as an archive table with one row per line. In both cases, fields are read
as strings and then validated against the declared types, so a malformed line gets a rejection
reason instead of failing the job or silently widening a column to string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.fields import parse_field, expand_struct
from shelfcast.storage import files

# The columns of an export in file order, with their types.
FIELD_TYPES = {
    "id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "family": "string",
    "sales": "double",
    "onpromotion": "int",
}
HEADER = ",".join(FIELD_TYPES)

# Sort keys that restore the original file order of raw lines.
RAW_LINE_ORDER = ("file_name", "file_block_start", "read_order")

# Type inference picks the first matching type. Numeric types are ordered narrowest to widest.
NUMBER_TYPES = ("int", "bigint", "double")
INFERRED_TYPES = (*NUMBER_TYPES, "date", "string")

# Name prefix of the files written by ``publish_csv``.
_PUBLISHED_PREFIX = "extract-"

_CORRUPT_RECORD_COLUMN = "_miscounted_line"
_TEXT_SCHEMA = ", ".join(
    f"{name} string" for name in (*FIELD_TYPES, _CORRUPT_RECORD_COLUMN)
)
_READ_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # Column pruning would prevent the parser from detecting extra fields.
    "columnPruning": "false",
    # A line with more fields than this would fail the parser instead of being rejected.
    "maxColumns": "1000000",
}
_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Disable comment lines so that a leading "#" does not need quoting.
    "comment": "\n",
}


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into typed sales columns, with a rejection ``reason`` on malformed rows.

    ``path`` is a file, directory or glob. A header that does not match the schema is an error.
    Malformed rows also keep their text in ``line``, with unnecessary quotes removed.
    """
    reader = spark.read.schema(_TEXT_SCHEMA).options(**_READ_OPTIONS)
    raw_df = reader.csv(path, header=True, enforceSchema=False)
    line = F.coalesce(
        _CORRUPT_RECORD_COLUMN, F.to_csv(F.struct(*FIELD_TYPES), _WRITE_OPTIONS)
    )
    is_header = F.col("id").eqNullSafe("id") & (line == HEADER)
    return _validate(
        raw_df.where(~is_header), F.when(F.col("reason").isNotNull(), line)
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the files at ``path`` and its ``file_name``; see ``RAW_LINE_ORDER``."""
    return spark.read.text(path).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse an archive's ``line`` column like :func:`read_csv_files`, keeping the input columns."""
    return _validate(_split_fields(lines.where(_is_data_line())), F.col("line"))


def filter_well_formed(validated_df: DataFrame) -> DataFrame:
    """Return the typed sales rows that passed validation."""
    return validated_df.where(F.col("reason").isNull()).drop("reason", "line")


def filter_malformed(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, without the parsed sales columns."""
    return validated_df.where(F.col("reason").isNotNull()).drop(
        *FIELD_TYPES, "sale_date"
    )


def _is_data_line() -> Column:
    return ~F.col("line").isin("", HEADER)


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*", expand_struct(F.from_csv("line", _TEXT_SCHEMA, _READ_OPTIONS))
    )


def _validate(raw_df: DataFrame, line: Column) -> DataFrame:
    """Cast the string fields, setting ``reason`` to ``field_count`` or the first invalid field."""
    aliases = {name: f"_typed_{name}" for name in FIELD_TYPES}
    typed_cols = [
        parse_field(F.col(name), FIELD_TYPES[name]).alias(aliases[name])
        for name in FIELD_TYPES
    ]
    reason = F.coalesce(
        F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "field_count"),
        *[
            F.when(F.col(name).isNotNull() & F.col(aliases[name]).isNull(), name)
            for name in FIELD_TYPES
        ],
    )
    passthrough_cols = [
        name
        for name in raw_df.columns
        if name not in (*FIELD_TYPES, _CORRUPT_RECORD_COLUMN, "line")
    ]
    return (
        raw_df.select("*", expand_struct(F.struct(*typed_cols)))
        .withColumn("reason", reason)
        .select(
            *passthrough_cols,
            *[F.col(aliases[name]).alias(name) for name in FIELD_TYPES],
            "reason",
            line.alias("line"),
        )
        .withColumnRenamed("date", "sale_date")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per archived file and column.

    Lines with the wrong number of fields are ignored. A column with no values is typed ``empty``.
    """
    raw_value = F.when(F.col("counts"), F.col("field"))
    type_rank = F.coalesce(
        *[
            F.when(parse_field(raw_value, dtype).isNotNull(), i)
            for i, dtype in enumerate(INFERRED_TYPES)
        ]
    )
    max_rank, min_rank = F.max("rank"), F.min("rank")
    types_compatible = (max_rank < len(NUMBER_TYPES)) | (max_rank == min_rank)
    inferred_type = (
        F.when(max_rank.isNull(), "empty")
        .when(types_compatible, F.lit([*INFERRED_TYPES])[max_rank])
        .otherwise("string")
    )
    return (
        _split_fields(lines)
        .withColumn("counts", _is_data_line() & F.col(_CORRUPT_RECORD_COLUMN).isNull())
        .unpivot(["file_name", "counts"], list(FIELD_TYPES), "column_name", "field")
        .withColumn("rank", type_rank)
        .groupBy("file_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count(raw_value).alias("filled_values"),
            F.count_if(F.col("counts") & raw_value.isNull()).alias("empty_values"),
        )
    )


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines to a new directory as CSV files, each starting with the header."""
    # The id's lower 33 bits are the row index within a partition, so 0 marks a file's first line.
    is_first_line = F.monotonically_increasing_id() % (1 << 33) == 0
    text = F.concat(F.when(is_first_line, f"{HEADER}\n").otherwise(""), "line")
    lines.select(text).write.option("maxRecordsPerFile", 0).text(output_dir)


def write_csv(sales: DataFrame, output_dir: str) -> None:
    """Write typed sales to a new directory as a CSV export that round-trips losslessly."""
    export_df = sales.withColumnRenamed("sale_date", "date").select(*FIELD_TYPES)
    export_df.write.options(**_WRITE_OPTIONS).csv(output_dir, header=True)


def publish_csv(sales: DataFrame, output_dir: str) -> None:
    """Publish ``sales`` as plain CSV files in ``output_dir``, replacing the previous export.

    New files are written to a staging directory and moved into place once all are complete. The
    previous files are archived under ``_replaced``, which readers skip. Other files are untouched.
    """
    spark = sales.sparkSession
    run_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_staged-{run_id}"
    archive_dir = f"{output_dir}/_replaced/{run_id}"
    write_csv(sales, staging_dir)
    for name in files.matching_names(
        spark, f"{output_dir}/{_PUBLISHED_PREFIX}part-*.csv"
    ):
        files.make_folder(spark, archive_dir)
        files.move(spark, f"{output_dir}/{name}", f"{archive_dir}/{name}")
    for name in files.matching_names(spark, f"{staging_dir}/part-*.csv"):
        files.move(
            spark, f"{staging_dir}/{name}", f"{output_dir}/{_PUBLISHED_PREFIX}{name}"
        )
    files.remove(spark, staging_dir)
