"""Corpus operator commands. Each reads Parquet, writes a new folder and returns the row count."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import cli
from shelfcast.cli.options import CommandRegistry, Option
from shelfcast.llm.bpe import build_corpus_codec
from shelfcast.llm.chat import content_part, format_conversations
from shelfcast.llm.embedding_dedup import cluster_similar_vectors
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.execution import write_rows
from shelfcast.llm.language_id import fit_language_identifier
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import MixtureSettings, mix_sources
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.quality import fit_quality_classifier
from shelfcast.llm.queries import MIN_QUALITY
from shelfcast.llm.substring_dedup import remove_repeated_substrings
from shelfcast.session import empty_frame

COMMANDS = CommandRegistry()

DOCUMENTS = Option("--documents", "Parquet table with doc_id and text")
OUTPUT = Option("--output", "a new folder for the result")
TOKENIZER = Option(
    "--tokenizer", "vocabulary file on the machine that runs the application"
)


def _write_output(df: DataFrame, args: Namespace) -> dict:
    return {"rows": write_rows(df, args.output)}


@COMMANDS.add(
    DOCUMENTS,
    Option(
        "--labels",
        "Parquet table with doc_id and quality (1 good, 0 bad) for some documents",
    ),
    Option(
        "--min-score", "least chance of being good", type=float, default=MIN_QUALITY
    ),
    OUTPUT,
)
def filter_quality(spark: SparkSession, args: Namespace) -> dict:
    """Train a quality classifier on the labelled documents and filter the corpus by its score."""
    docs = spark.read.parquet(args.documents)
    classifier = fit_quality_classifier(docs, spark.read.parquet(args.labels))
    return _write_output(docs.where(classifier.score("text") >= args.min_score), args)


@COMMANDS.add(
    DOCUMENTS, Option("--examples", "Parquet table with doc_id, text and lang"), OUTPUT
)
def identify_languages(spark: SparkSession, args: Namespace) -> dict:
    """Predict each document's language, or und if no language in the examples is close enough."""
    prediction = fit_language_identifier(spark.read.parquet(args.examples)).identify(
        "text"
    )
    docs = spark.read.parquet(args.documents).select(
        "doc_id", prediction.alias("found")
    )
    return _write_output(docs.select("doc_id", "found.*"), args)


@COMMANDS.add(
    DOCUMENTS,
    Option(
        "--min-containment",
        "least share of a notice to be found",
        type=float,
        default=0.8,
    ),
    OUTPUT,
)
def find_licenses(spark: SparkSession, args: Namespace) -> dict:
    """Detect licence notices in each document and report their word spans."""
    docs = spark.read.parquet(args.documents)
    return _write_output(
        scan_licenses(docs, min_containment=args.min_containment), args
    )


@COMMANDS.add(DOCUMENTS, OUTPUT)
def drop_copies(spark: SparkSession, args: Namespace) -> dict:
    """Drop exact duplicates after normalising whitespace, keeping the smallest document id."""
    return _write_output(
        drop_exact_duplicates(spark.read.parquet(args.documents)), args
    )


@COMMANDS.add(
    DOCUMENTS,
    Option(
        "--threshold", "least Jaccard similarity of a link", type=float, default=0.8
    ),
    OUTPUT,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> dict:
    """Drop near-duplicates by five-word shingle similarity, keeping the first of each cluster."""
    return _write_output(
        drop_near_duplicates(spark.read.parquet(args.documents), args.threshold), args
    )


@COMMANDS.add(
    DOCUMENTS,
    Option("--min-bytes", "shortest passage to cut", type=int, default=50),
    OUTPUT,
)
def cut_repeats(spark: SparkSession, args: Namespace) -> dict:
    """Remove substrings seen in an earlier document; output their spans and the remaining bytes."""
    docs = spark.read.parquet(args.documents)
    return _write_output(remove_repeated_substrings(docs, args.min_bytes), args)


@COMMANDS.add(
    Option("--embeddings", "Parquet table with vec_id and embedding"),
    Option("--threshold", "least cosine of a link", type=float, default=0.95),
    OUTPUT,
)
def link_embeddings(spark: SparkSession, args: Namespace) -> dict:
    """Cluster embeddings by cosine similarity and mark one per cluster as kept."""
    return _write_output(
        cluster_similar_vectors(spark.read.parquet(args.embeddings), args.threshold),
        args,
    )


@COMMANDS.add(
    DOCUMENTS,
    Option("--by", "the column that names a document's source", default="source"),
    Option(
        "--entropy",
        "least evenness, from 0 to 1",
        type=float,
        default=MixtureSettings.entropy,
    ),
    Option(
        "--max-epochs",
        "most readings of a source",
        type=float,
        default=MixtureSettings.max_epochs,
    ),
    Option(
        "--budget",
        "tokens to fill, by default those of the corpus",
        type=int,
        default=None,
    ),
    Option("--seed", "seed of the order of blocks", type=int, default=0),
    OUTPUT,
)
def mix(spark: SparkSession, args: Namespace) -> dict:
    """Rebalance the sources and output each document occurrence with its mixture position."""
    docs = spark.read.parquet(args.documents)
    settings = MixtureSettings(args.entropy, args.max_epochs, args.budget)
    return _write_output(
        mix_sources(docs, settings, source_col=args.by, seed=args.seed), args
    )


@COMMANDS.add(
    Option(
        "--conversations", "Parquet table with conv_id, turn, role, and parts or text"
    ),
    Option(
        "--segment-turns",
        "cut conversations after so many turns",
        type=int,
        default=None,
    ),
    OUTPUT,
)
def format_chats(spark: SparkSession, args: Namespace) -> dict:
    """Format conversations as transcripts with a loss mask and attachment references."""
    turns = spark.read.parquet(args.conversations)
    text_parts = F.array(content_part("text", text=F.col("text")))
    parts = "parts" if "parts" in turns.columns else text_parts
    examples = format_conversations(
        turns, parts=parts, segment_turns=args.segment_turns
    )
    return _write_output(examples, args)


@COMMANDS.add(DOCUMENTS, TOKENIZER, OUTPUT)
def encode(spark: SparkSession, args: Namespace) -> dict:
    """Encode the full text of each document as token ids."""
    docs = spark.read.parquet(args.documents)
    token_ids = build_corpus_codec(docs, args.tokenizer).encode("text")
    return _write_output(docs.select("doc_id", token_ids.alias("ids")), args)


@COMMANDS.add(
    Option("--tokens", "Parquet table with doc_id and ids"), TOKENIZER, OUTPUT
)
def decode(spark: SparkSession, args: Namespace) -> dict:
    """Decode token ids to text using the tokenizer's vocabulary."""
    text = build_corpus_codec(empty_frame(spark, "text string"), args.tokenizer).decode(
        "ids"
    )
    return _write_output(
        spark.read.parquet(args.tokens).select("doc_id", text.alias("text")), args
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus command."""
    cli.main(arguments, COMMANDS, "python -m shelfcast.llm")
