"""Test exact deduplication against reference SQL and hand-written duplicate groups."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from shelfcast.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.helpers import assert_rows
from tests.llm.corpus import documents, prose

LONG_TEXT = prose(200_000, 1)
ROWS = [
    *[(5, "a  b"), (3, "a\t\r\nb"), (3, "a\t\r\nb"), (None, "a b")],
    *[(6, "A b"), (7, " a b"), (8, "a b")],
    *[(10, None), (9, ""), (11, LONG_TEXT), (12, LONG_TEXT + "!"), (None, "alone")],
]


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_rows(
        exact_copies(spark, sample_dir), connection.sql(EXACT_COPIES_SQL).fetchall()
    )


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sound", "colliding"])
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    groups = find_exact_duplicates(documents(spark, ROWS), digest=digest)
    assert_rows(
        groups.select("doc_id", "keep_id", "group_size", "kept"),
        [
            *[(5, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False)],
            *[(6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True), (10, 9, 2, False)],
            *[
                (9, 9, 2, True),
                (11, 11, 1, True),
                (12, 12, 1, True),
                (None, None, 1, True),
            ],
        ],
    )


def test_hot_key_has_one_canonical_id_across_salts(spark):
    docs = spark.range(3000, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    group_sizes = find_exact_duplicates(docs).groupBy("keep_id", "group_size").count()
    assert_rows(group_sizes.where("count > 1"), [(1, 1000, 1000)])


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), [ROWS[1], *ROWS[4:7], *ROWS[8:]])


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_dedup_shuffles_text_once_and_removes_identical_rows(spark, large_plans):
    docs = spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 3 = 1, 1, id) AS doc_id"
    )
    deduplicated = drop_exact_duplicates(
        docs.withColumn("text", F.col("doc_id").cast("string"))
    )
    assert (
        deduplicated._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in range(3000) if n % 3 != 1 or n == 1],
    )
