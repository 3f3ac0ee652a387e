"""Test byte-pair encoding and decoding against the ``tokenizers`` library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from assaykit.llm.bpe import SHORT_WORD_BYTES, BytePairCodec
from assaykit.llm.queries import VOCABULARY_FILE, bpe_round_trip, load_default_codec
from assaykit.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support.rows import evaluate_expression, collect_sorted_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    "'s",
    "'LL",
    "  ",
    "\n",
    " a",
    "aaa",
    "12",
    "\x85\x1c",
]


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_arbitrary_texts_match_reference_and_round_trip(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode_ids(ids).to_pylist() == texts


def test_code_point_tokenization_matches_reference(codec, library):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    actual = codec.encode_texts(pa.array(texts)).to_pylist()
    expected = reference_token_ids(library, texts)
    assert [
        hex(code_point)
        for code_point, a, b in zip(code_points, actual, expected)
        if a != b
    ] == []


def test_encoding_matches_reference_around_short_word_threshold(codec, library):
    rng = random.Random(0)
    lengths = [*range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3), 5000]
    alphabets = ["a", "etaoinsh", "=-", " ", "é漢"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 300), 50256, 60_000], k=8) for _ in range(500)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    id_lists += [None, [None, -1, 64]]
    assert evaluate_expression(
        spark, codec.decode(col("x")), "array<int>", id_lists
    ) == [*expected, "", "a"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_edge_case_rows_round_trip(spark, codec, library, rows):
    ids = codec.encode(col("text"))
    actual = (
        make_documents(spark, rows).select("text", ids, codec.decode(ids)).collect()
    )
    texts = [text or "" for text, _, _ in actual]
    assert len(actual) == len(rows)
    assert [tuple(row[1:]) for row in actual] == list(
        zip(reference_token_ids(library, texts), texts)
    )


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(library, texts)
        )
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
