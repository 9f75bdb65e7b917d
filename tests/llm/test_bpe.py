"""Test that BPE encoding and decoding match the ``tokenizers`` library."""

import hashlib
import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec, MergeTable
from ledgerloom.llm.ragged import Ragged
from tests.builders import make_df, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'LL",
    "aaaa",
    "!!",
    " ",
    "\n",
    "7",
    "Σ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=8).map(
    "".join
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_same_as_library(
    codec: BytePairCodec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    decoded = codec.decode_batch(ids.to_binary()).to_pylist()
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[i].tolist() == expected, text
        assert decoded[i] == tokenizer.decode(expected, skip_special_tokens=False), text


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, max_size=5))
def test_encoding_matches_library_for_arbitrary_text(codec, tokenizer, texts):
    assert_same_as_library(codec, tokenizer, texts)


def test_pretokenization_matches_library_for_common_characters(codec, tokenizer):
    code_points = [*range(0x600), *range(0x2000, 0x2070), *range(0x4DF0, 0x9FB0, 7)]
    assert_same_as_library(
        codec, tokenizer, [f"{chr(p)} A{chr(p)}b.{chr(p)}1" for p in code_points]
    )


def test_long_words_are_merged_without_chunking(codec, tokenizer):
    letters = "".join(Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=5000))
    assert_same_as_library(codec, tokenizer, [letters, "ha" * 4001, "!" * 777])


def test_vocabulary_with_decoder_round_trips_text():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec = BytePairCodec(path)
    texts = [(text or "")[:2000] for _, text in EDGE_CASE_ROWS]
    assert_same_as_library(codec, Tokenizer.from_file(str(path)), texts)
    assert (
        codec.decode_batch(codec.encode_batch(pa.array(texts)).to_binary()).to_pylist()
        == texts
    )


def test_merges_apply_lowest_rank_first_then_left_to_right():
    table = MergeTable.of([(1, 2, 3), (0, 1, 4), (0, 0, 5)], gap=6)
    merged = table.apply(Ragged.from_lists([[0, 1, 2], [0, 0, 0], [0], [1]], np.int32))
    assert [merged[i].tolist() for i in range(4)] == [[0, 3], [5, 0], [0], [1]]


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(2, 0, 3), (0, 1, 2)], gap=4)
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="only byte-level"):
        BytePairCodec(tmp_path / "dropout.json")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_digests_match_library_for_edge_cases(spark, tokenizer, tmp_path, rows):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.token_digests(spark, str(tmp_path))
    assert rows_of(result_df) == sort_rows(build_expected_row(*row) for row in rows)


def test_handles_invalid_utf8_and_null_or_unknown_ids(spark, codec, tokenizer):
    encoded_df = spark.range(1).select(codec.encode(lit(b"a\xff").cast("string")))
    assert rows_of(encoded_df) == [(pack_token_ids(tokenizer.encode("a�").ids),)]
    ids_df = make_df(spark, "ids binary", [(None,), (pack_token_ids([0, 10**6, 1]),)])
    assert rows_of(ids_df.select(codec.decode("ids"))) == [("",), ('! "',)]
