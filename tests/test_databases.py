"""Test calls to the database connectors, using local files as fake databases.

All rows and documents are synthetic.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from shelfcast.sources.databases import CASSANDRA_FORMAT, MONGO_FORMAT
from shelfcast.sources.history import CassandraSource, load_first_usable
from tests.helpers import assert_rows, day

FORECASTS = [
    {
        "store_nbr": 1,
        "family": "TEA",
        "forecast_date": "2017-08-16",
        "predicted_sales": 7.5,
    }
]
ALERTS = [
    {"store_nbr": 1, "family": "TEA", "alert_date": "2017-08-16", "alert_type": "DROP"},
    {
        "product_id": "P1",
        "store_id": "S1",
        "alert_date": "2017-08-16 23:04:30",
        "alert_type": "REALTIME_SPIKE",
        "message": "60 sold",
        "severity": "CRITICAL",
    },
]


@pytest.fixture
def databases(tmp_path, monkeypatch):
    """Redirect both connectors to JSON Lines directories, one per table or collection."""
    load = DataFrameReader.load
    save = DataFrameWriter.save
    path_keys = {
        CASSANDRA_FORMAT: ("keyspace", "table"),
        MONGO_FORMAT: ("database", "collection"),
    }

    def resolve_path(options: dict) -> str:
        return str(
            tmp_path.joinpath(*[options[key] for key in path_keys[options["format"]]])
        )

    def load_json(reader, **options):
        return load(reader, resolve_path(options), "json", options.get("schema"))

    def save_json(writer, **options):
        save(writer, resolve_path(options), "json", options["mode"])

    monkeypatch.setattr(DataFrameReader, "load", load_json)
    monkeypatch.setattr(DataFrameWriter, "save", save_json)
    return tmp_path


def store(folder: Path, records: list[dict]) -> None:
    folder.mkdir(parents=True)
    (folder / "all.json").write_text("\n".join(map(json.dumps, records)))


def read_stored_records(folder: Path) -> list[dict]:
    lines = [
        line for file in folder.glob("*.json") for line in file.read_text().splitlines()
    ]
    return sorted(map(json.loads, lines), key=len)


def test_documents_round_trip_and_export_overwrites_collections(run, databases):
    for collection, documents in {"forecasts": FORECASTS, "alerts": ALERTS}.items():
        with_ids = [
            {"_id": f"{n:024x}", **document} for n, document in enumerate(documents)
        ]
        store(databases / "shop" / collection, with_ids)
    data_dir = databases / "data"
    expected_counts = {"forecasts": 1, "alerts": 2}
    assert run("import-documents", database="shop", data=data_dir) == expected_counts

    tables = {name: data_dir / f"stored_{name}.parquet" for name in expected_counts}
    assert run("export-documents", **tables, database="shop") == expected_counts
    assert read_stored_records(databases / "shop" / "forecasts") == FORECASTS
    assert read_stored_records(databases / "shop" / "alerts") == ALERTS


def test_cassandra_table_is_cast_to_history_schema(spark, databases):
    sale = {"store_nbr": 3, "family": "TEA", "sales": 4, "onpromotion": 1}
    store(
        databases / "shop" / "sales",
        [sale | {"date": text} for text in ("2017-07-01", "soon")],
    )
    source, history_df = load_first_usable(
        spark, [CassandraSource("cassandra", "shop.sales")]
    )
    assert (source, history_df.select("id").distinct().count()) == ("cassandra", 2)
    assert_rows(
        history_df.drop("id"), [(day(1), 3, "TEA", 4.0, 1), (None, 3, "TEA", 4.0, 1)]
    )
