"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.arrays import concat_lists
from shelfcast.llm.bpe import build_corpus_codec, count_words
from shelfcast.llm.lexicon import Lexicon, compile_lexicon
from shelfcast.llm.queries import token_round_trip, tokenizer_path
from shelfcast.llm.vocabulary import Vocabulary
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import documents, prose, read_table_rows

EDGE_CASE_TEXTS = [
    *[None, "", " \t\n", "It's THEY'RE ''s 'LL 1234 ½", "ΟΔΟΣ İstanbul ǅ ẞ", "é ́ Å"],
    *["a b c\x1cd\x85e\0f", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|≯"],
    *["漢字かな 한글 한 👩‍🔬", "a" * 30_000, prose(20_000, 1).replace(" ", "")],
    prose(100_000, 2),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_query_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids, decoded = round_trip(library, text)
        joined_ids = " ".join(map(str, ids))
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (joined_ids, decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows(token_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("max_words", [0, 40, 100_000])
def test_edge_case_texts_match_reference_for_any_lexicon_size(
    spark, library, max_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[7]),
    ]
    docs = documents(spark, rows)
    codec = build_corpus_codec(docs, tokenizer_path(), max_words=max_words)
    result = docs.select("doc_id", codec.encode("text").alias("ids"))
    expected = [(doc_id, *round_trip(library, text)) for doc_id, text in rows]
    assert_rows(result.withColumn("decoded", codec.decode("ids")), expected)


def test_tokenization_matches_reference_on_first_two_unicode_planes(library):
    vocabulary = Vocabulary(tokenizer_path())
    rng = random.Random(3)
    characters = [
        chr(code) for code in range(0x21, 0x20000) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{c}̣.{c}{c}{rng.choice(characters[:9000])}" for c in characters]
    expected = library.encode_batch(texts, add_special_tokens=False)
    words = vocabulary.splitter.split(pa.array(texts))
    actual = concat_lists(
        vocabulary.merge_all(words.flatten()), words.offsets.to_numpy()
    )
    for text, ids, encoding in zip(texts, actual.to_pylist(), expected, strict=True):
        assert ids == encoding.ids, text


def test_merges_match_reference_for_varied_word_lengths_and_tied_pairs(library):
    vocabulary = Vocabulary(tokenizer_path())
    rng = random.Random(4)
    alphabets = ["a", "ha", "eint", "!.", "éя漢"] * 20
    words = [
        "".join(rng.choices(chars, k=length))
        for chars in alphabets
        for length in range(1, 40)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(words, add_special_tokens=False)
    ]
    assert vocabulary.merge_all(pa.array(words)).to_pylist() == expected
    assert [vocabulary.merge(word.encode()) for word in words] == expected


def test_codec_from_empty_corpus_skips_invalid_token_ids(spark):
    docs = documents(spark, [])
    codec = build_corpus_codec(docs, tokenizer_path())
    assert_rows(docs.select(codec.encode("text")), [])
    ids = make_df(
        spark, "ids array<long>", [([320, None, -1, 10**12, 49407],), (None,), ([],)]
    )
    assert_rows(
        ids.select(codec.decode("ids")), [("a</w> <|endoftext|>",), ("",), ("",)]
    )


def test_count_words_uses_vocabulary_pretokenization(spark):
    docs = documents(spark, [(1, "It's it, IT 77"), (2, None), (3, "it,")])
    counts = count_words(docs, Vocabulary(tokenizer_path()))
    assert_rows(counts, [("it", 4), ("'s", 1), (",", 2), ("7", 2)])


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def make_lexicon(tmp_path_factory, entries) -> Lexicon:
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    return Lexicon(str(path))


WORDS = st.text("abé", max_size=5)


@settings(deadline=None, database=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
def test_lexicon_lookup_matches_dict(tmp_path_factory, entries, extra_words):
    words = [*extra_words, *entries]
    is_known, ids = make_lexicon(tmp_path_factory, entries).look_up(
        pa.array(words, pa.string())
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_suffixes_across_words_with_different_ids(tmp_path_factory):
    entries = {
        f"{prefix}alking": [token_id, 99] for token_id, prefix in enumerate("btw")
    }
    assert (
        len(make_lexicon(tmp_path_factory, entries).keys)
        == len("btw") + len("alking") + 1
    )
