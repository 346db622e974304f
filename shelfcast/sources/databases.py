"""Access Cassandra and MongoDB through their Spark connectors.

The connector must be on the classpath. Hosts and credentials come from its Spark configuration:
``spark.cassandra.connection.host``, ``spark.mongodb.read.connection.uri`` and
``spark.mongodb.write.connection.uri``. Executors connect to the database directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.schemas import TABLE_SCHEMAS

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
MONGO_FORMAT = "mongodb"

# Maps each MongoDB collection to the standard table it populates.
COLLECTION_TABLES = {"forecasts": "stored_forecasts", "alerts": "stored_alerts"}


def read_cassandra_sales(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """Read sales history from a Cassandra table with the CSV export columns; ``id`` is optional."""
    df = spark.read.load(format=CASSANDRA_FORMAT, keyspace=keyspace, table=table)
    if "id" not in df.columns:
        df = df.withColumn("id", F.xxhash64(*df.columns))
    schema = StructType.fromDDL(TABLE_SCHEMAS["sales_history"])
    typed_cols = [F.col(field.name).try_cast(field.dataType) for field in schema]
    return df.withColumnRenamed("date", "sale_date").select(*typed_cols)


def read_collection(spark: SparkSession, database: str, collection: str) -> DataFrame:
    """Read a ``COLLECTION_TABLES`` collection as its standard table, with ``_id`` as ``doc_id``."""
    schema = TABLE_SCHEMAS[COLLECTION_TABLES[collection]].replace("doc_id", "_id")
    documents = spark.read.load(
        format=MONGO_FORMAT, schema=schema, database=database, collection=collection
    )
    return documents.withColumnRenamed("_id", "doc_id")


def replace_collection(documents: DataFrame, database: str, collection: str) -> None:
    """Overwrite the collection with ``documents``, omitting null fields."""
    documents.write.save(
        format=MONGO_FORMAT,
        mode="overwrite",
        database=database,
        collection=collection,
        ignoreNullValues=True,
    )
