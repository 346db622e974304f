"""Test the corpus CLI commands end to end on Parquet. All texts and chat turns are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfcast.llm.commands import main
from shelfcast.llm.queries import tokenizer_path
from tests.helpers import make_arrow_table, assert_rows
from tests.llm.corpus import replace_words, prose
from tests.llm.test_language_id import OTHER_SCRIPT_SYLLABLES
from tests.llm.test_quality import junk

TEXT = prose(200, 1)


@pytest.fixture
def table(spark, tmp_path):
    """Provide a function that writes rows to a Parquet file and returns its path."""

    def write(rows, schema: str = "doc_id long, text string") -> str:
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(schema, rows), path)
        return str(path)

    return write


@pytest.fixture
def result_of(spark, tmp_path, capsys):
    """Provide a function that runs a command and checks its reported row count.

    The output is written to ``tmp_path / command`` and returned as a DataFrame.
    """

    def run(command: str, **options):
        output_path = str(tmp_path / command)
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags, "--output", output_path])
        output_df = spark.read.parquet(output_path)
        assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
            "rows": output_df.count()
        }
        return output_df

    return run


def test_filter_quality_trains_on_labelled_documents(table, result_of):
    docs = table([(n, (prose if n % 2 else junk)(150, n)) for n in range(40)])
    labels = table([(n, n % 2) for n in range(30)], "doc_id long, quality int")
    filtered = result_of("filter-quality", documents=docs, labels=labels)
    assert_rows(filtered.select("doc_id"), [(n,) for n in range(1, 40, 2)])


def test_identify_languages_trains_on_examples_table(table, result_of):
    examples = [(0, TEXT, "aa"), (1, prose(200, 2, OTHER_SCRIPT_SYLLABLES), "bb")]
    examples = table(examples, "doc_id long, text string, lang string")
    docs = table(
        [(1, prose(200, 3)), (2, prose(200, 4, OTHER_SCRIPT_SYLLABLES)), (3, None)]
    )
    result = result_of("identify-languages", documents=docs, examples=examples)
    assert_rows(result.select("doc_id", "language"), [(1, "aa"), (2, "bb"), (3, "und")])


def test_find_licenses_lists_notices_per_document(table, result_of):
    docs = table([(1, f"{TEXT} Released under the MIT License."), (2, TEXT)])
    result = result_of("find-licenses", documents=docs)
    assert_rows(result.select("doc_id", "notices.license"), [(1, ["MIT"]), (2, [])])


def test_dedup_commands_drop_duplicates_and_do_not_overwrite_output(
    spark, tmp_path, table, result_of
):
    docs = table([(1, TEXT), (2, TEXT), (3, replace_words(TEXT, 1, 0))])
    assert_rows(result_of("drop-copies", documents=docs).select("doc_id"), [(1,), (3,)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        result_of("drop-copies", documents=table([(9, "other")]))
    assert_rows(
        result_of("drop-near-copies", documents=tmp_path / "drop-copies"), [(1, TEXT)]
    )


def test_cut_repeats_removes_duplicate_substrings(table, result_of):
    docs = table([(1, "0123456789ab"), (2, "<0123456789ab>")])
    deduplicated = result_of("cut-repeats", documents=docs, min_bytes=10)
    assert_rows(
        deduplicated.select("doc_id", "kept_bytes"), [(1, b"0123456789ab"), (2, b"<>")]
    )


def test_link_embeddings_uses_given_cosine_threshold(table, result_of):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, 1.0])]
    vectors = table(vectors, "vec_id long, embedding array<float>")
    clusters = result_of("link-embeddings", embeddings=vectors, threshold=0.85)
    assert_rows(clusters.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3)])


def test_mix_uses_given_source_column(table, result_of):
    docs = [(n, prose(9, n), "small" if n < 2 else "large") for n in range(8)]
    docs = table(docs, "doc_id long, text string, site string")
    mixture = result_of("mix", documents=docs, by="site", entropy=0.9999, budget=90)
    assert_rows(mixture.groupBy("doc.site").count(), [("small", 4), ("large", 4)])


def test_format_chats_builds_transcript_from_plain_turns(table, result_of):
    turns = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Open?")]
    turns = table(turns, "conv_id long, turn int, role string, text string")
    transcript = "<turn>user<says>Open?</turn>\n<turn>assistant<says>Yes.</turn>\n"
    assert_rows(
        result_of("format-chats", conversations=turns).select("formatted"),
        [(transcript,)],
    )


def test_encode_decode_round_trip(tmp_path, table, result_of):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = tokenizer.encode(TEXT, add_special_tokens=False).ids
    docs = table([(1, TEXT), (2, None)])
    encoded = result_of("encode", documents=docs, tokenizer=tokenizer_path())
    assert_rows(encoded, [(1, ids), (2, [])])
    decoded = result_of(
        "decode", tokens=tmp_path / "encode", tokenizer=tokenizer_path()
    )
    assert_rows(
        decoded, [(1, tokenizer.decode(ids, skip_special_tokens=False)), (2, "")]
    )
