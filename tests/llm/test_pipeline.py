"""Test the corpus pipeline end to end, from documents to token ids."""

import json

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.execution import step
from shelfcast.llm.queries import tokenizer_path
from tests.helpers import make_arrow_table, assert_rows, collect_rows
from tests.llm.corpus import documents, replace_words, prose
from tests.llm.test_quality import junk


def write_labels(data_dir, rows) -> str:
    pq.write_table(
        make_arrow_table("doc_id long, quality int", rows), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [
        (n, prose(150, n), "rare" if n < 6 else "common") for n in range(60)
    ]
    high_quality += [(60, prose(60_000, 60), "common"), (61, prose(150, 61), None)]
    high_quality += [(None, prose(150, 62), "rare")]
    low_quality = [(100 + n, junk(150, n), "common") for n in range(20)]
    duplicates = [
        high_quality[7],
        (200, high_quality[8][1].replace(" ", "  ", 1), "rare"),
    ]
    near_duplicate = (201, replace_words(high_quality[9][1], 1, 0), "rare")
    blank = [(300, None, "common"), (301, "", None)]
    labels = [(n, 1) for n in range(40)] + [(100 + n, 0) for n in range(15)]
    data_dir = write_labels(tmp_path, labels)

    docs = documents(
        spark,
        [*high_quality, *low_quality, *duplicates, near_duplicate, *blank],
        "source string",
    )
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = step(stage(spark, docs, data_dir), name)
        ids[name] = [
            doc_id
            for (doc_id,) in collect_rows(docs, "doc_id")
            if doc_id not in (300, 301)
        ]

    clean_ids = [doc_id for doc_id, _, _ in high_quality]
    assert sorted(ids["quality"], key=str) == sorted([*clean_ids, 7, 200, 201], key=str)
    assert sorted(ids["exact_dedup"], key=str) == sorted([*clean_ids, 201], key=str)
    assert sorted(ids["near_dedup"], key=str) == sorted(clean_ids, key=str)
    assert set(ids["mixing"]) < set(clean_ids) and ids["mixing"].count(0) > 1

    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = {doc_id: text for doc_id, text, _ in high_quality}
    expected = [
        (doc_id, tokenizer.encode(texts[doc_id]).ids) for doc_id in ids["mixing"]
    ]
    assert_rows(docs.where("n_tokens > 0").select("doc_id", "ids"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, write_labels(tmp_path, []))
    assert result.columns == ["doc_id", "source", "ids", "n_tokens", "decoded"]
    assert result.count() == 0


def write_documents(data_dir, num_docs: int) -> None:
    rows = [(n, prose(60, n), "rare" if n < 3 else "common") for n in range(num_docs)]
    table = make_arrow_table("doc_id long, text string, source string", rows)
    pq.write_table(table, data_dir / "documents.parquet")


def test_cli_output_matches_run_result(spark, tmp_path, capsys):
    write_documents(tmp_path, 20)
    data_dir = write_labels(tmp_path, [])
    output_path = str(tmp_path / "tokens")
    corpus_pipeline.main([data_dir, output_path])
    counts = json.loads(capsys.readouterr().out.splitlines()[-1])

    expected = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert_rows(spark.read.parquet(output_path), expected)
    assert list(counts.values()) == [20, 20, 20, len(expected), len(expected)]
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([data_dir, output_path])


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name: str, condition: str):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, apply

    def run_pipeline(output_name: str, second_condition: str) -> dict:
        started_stages.clear()
        stages = [
            make_stage("first", "doc_id > 0"),
            make_stage("second", second_condition),
            make_stage("last", "true"),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        paths = (str(tmp_path / name) for name in ("", output_name, "work"))
        return corpus_pipeline.run_and_write(spark, *paths)

    write_documents(tmp_path, 5)
    write_labels(tmp_path, [(0, 1)])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("one", "assert_true(doc_id < 4, 'stopped') IS NULL")
    assert run_pipeline("one", "doc_id > 1") == {"first": 4, "second": 3, "last": 3}
    assert started_stages == ["second", "last"]

    write_documents(tmp_path, 7)
    assert run_pipeline("two", "doc_id > 1") == {"first": 6, "second": 5, "last": 5}
    write_labels(tmp_path, [(0, 1), (1, 0)])
    assert run_pipeline("three", "doc_id > 9") == {"first": 6, "second": 0, "last": 0}
    assert started_stages == ["first", "second", "last"]
