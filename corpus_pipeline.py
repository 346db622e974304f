"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. All but the last return rows of
``documents`` unchanged. Null text is treated as empty, and empty input produces empty output.
With ``--work-dir``, an interrupted run resumes after its last completed stage.
"""

import argparse
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import build_corpus_codec
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.execution import (
    fingerprint_input_files,
    load_or_materialize,
    step,
    write_rows,
)
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.queries import (
    MIN_QUALITY,
    fit_quality,
    read_corpus_table,
    tokenizer_path,
)
from shelfcast.scratch import clear_scratch, passing_scratch, scratch_folder
from shelfcast.session import build_session
from shelfcast.storage import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    If there are no labels, all documents are kept.
    """
    return docs.where(fit_quality(docs, sf_dir).score("text") >= MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, including null. A document appears once each time it is sampled."""
    return mix_sources(docs).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, BPE token ``ids``, token count and decoded text."""
    codec = build_corpus_codec(docs, tokenizer_path())
    encoded = docs.select("doc_id", "source", codec.round_trip("text").alias("coded"))
    return encoded.selectExpr(
        "doc_id",
        "source",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = step(stage(spark, docs, sf_dir), name)
    return docs


def run_and_write(
    spark: SparkSession, data_dir: str, output: str, work_dir: str
) -> dict[str, int]:
    """Write the result of :func:`run` to the new directory ``output``; return row counts by stage.

    Intermediate stages are checkpointed in ``work_dir`` and reused by later runs on the same input
    files. Each stage's scratch space is freed as soon as it has finished.
    """
    if files.exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    checkpoint_dir = (
        f"{work_dir}/{fingerprint_input_files(docs)}-{fingerprint_input_files(labels)}"
    )
    counts = {}
    *intermediate_stages, (last_name, last_stage) = STAGES
    for name, stage in intermediate_stages:
        with passing_scratch(spark):
            run_stage = partial(stage, spark, docs, data_dir)
            docs, counts[name] = load_or_materialize(
                spark, f"{checkpoint_dir}/{name}", run_stage
            )
    with passing_scratch(spark):
        counts[last_name] = write_rows(last_stage(spark, docs, data_dir), output)
    return counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the row count of each stage as a line of JSON."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="a shared folder that keeps finished stages for a rerun"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    try:
        work_dir = args.work_dir or scratch_folder(spark, "stages")
        print(json.dumps(run_and_write(spark, args.data_dir, args.output, work_dir)))
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
