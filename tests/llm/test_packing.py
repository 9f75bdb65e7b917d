"""Test that packing preserves all tokens, fills context windows and groups related documents."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.packing import (
    EOS_TOKEN_ID,
    K1,
    SEQUENCES_PER_SHARD,
    B,
    Bm25Statistics,
    InvertedIndex,
    assemble_sequences,
    pack_documents,
)
from ledgerloom.llm.ragged import Ragged
from tests.builders import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents

TOPICS = [
    "river boat fish water bridge sail harbor anchor".split(),
    "piano violin song melody concert choir guitar drum".split(),
    "bread cheese butter oven flour soup pepper onion".split(),
    "planet comet orbit rocket galaxy moon solar lunar".split(),
]


def on_topic(doc_id: int) -> tuple[int, str]:
    return doc_id, " ".join(
        Random(doc_id).choices(["the", "and", *TOPICS[doc_id % 4]], k=30)
    )


def get_validated_sequence_lengths(chunks) -> dict[int, int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return lengths


def test_packs_each_token_exactly_once_into_full_windows(
    spark, archives, corpus, tokenizer
):
    chunks = queries.packed_pieces(spark, archives["medium"]).collect()
    texts = dict(rows_of(corpus.documents(), "doc_id", "text"))
    tokens_by_doc = {
        n: [*tokenizer.encode(text).ids, EOS_TOKEN_ID] for n, text in texts.items()
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
        tokens = tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(tokens, "<u4"))
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert set(sorted(get_validated_sequence_lengths(chunks).values())[1:]) == {4096}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_packed_without_token_loss(spark, codec, tokenizer, rows):
    chunks = pack_documents(
        documents(spark, rows), codec, window=512, shard_tokens=20_000
    ).collect()
    actual = Counter(
        (chunk.doc_id, chunk.start + position, token)
        for chunk in chunks
        for position, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(
            [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
        )
    )
    assert all(
        length <= 512 for length in get_validated_sequence_lengths(chunks).values()
    )


def test_packing_groups_by_topic_regardless_of_input_partitioning(spark, codec):
    docs_df = documents(spark, map(on_topic, range(400)))
    baseline, repartitioned = (
        rows_of(
            pack_documents(df, codec, window=128, shard_tokens=40_000),
            "sequence_id",
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    topics = defaultdict(set)
    for sequence_id, doc_id in baseline:
        topics[sequence_id].add(doc_id % 4)
    assert baseline == repartitioned
    assert len({sequence_id // SEQUENCES_PER_SHARD for sequence_id in topics}) == 3
    assert sum(len(topic_ids) == 1 for topic_ids in topics.values()) >= 0.88 * len(
        topics
    )


@pytest.mark.parametrize(
    "ids", [range(2000), [1] * 2000], ids=["copies", "one repeated row"]
)
def test_large_duplicate_group_is_balanced_across_shards(spark, codec, ids):
    df = documents(spark, [(doc_id, "the same text") for doc_id in ids])
    chunks = rows_of(
        pack_documents(df, codec, window=64, shard_tokens=51_200), "sequence_id"
    )
    shard_sizes = Counter(
        sequence_id // SEQUENCES_PER_SHARD for (sequence_id,) in chunks
    )
    assert (len(chunks), len(shard_sizes)) == (2000, 10) and max(
        shard_sizes.values()
    ) < 300


@pytest.mark.parametrize("terms", [12, 400, 20_000], ids=["common", "mixed", "rare"])
def test_index_scores_match_bm25_over_all_seed_document_terms(terms):
    texts = [Random(seed).choices(range(terms), k=3 + seed) for seed in range(100)]
    bm25 = Bm25Statistics(idf=np.linspace(0.1, 3, terms), mean_length=12.5)

    def score(query: set[int], text: list[int]) -> float:
        length_norm = K1 * (1 - B + B * len(text) / 12.5)
        return math.fsum(
            bm25.idf[t] * text.count(t) * (K1 + 1) / (text.count(t) + length_norm)
            for t in query
        )

    index = InvertedIndex(Ragged.from_lists(texts, np.uint16), bm25)
    for seed in (0, 99):
        assert np.allclose(
            index.scores(seed), [score(set(texts[seed]), text) for text in texts]
        )


@pytest.mark.parametrize(
    "words, tail", [(10, [320, 320, 2, 9, 9, 9, 9, 9]), (11, [320] * 3 + [2])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, codec, words, tail):
    chunks_df = pack_documents(documents(spark, [(5, "a " * words)]), codec, window=8)
    sequences = rows_of(
        assemble_sequences(chunks_df, window=8, pad_id=9),
        "sequence_id",
        "doc_ids",
        "ids",
    )
    actual = [
        (doc_ids, np.frombuffer(ids, "<u4").tolist()) for _, doc_ids, ids in sequences
    ]
    assert actual == [([5], [320] * 8), ([5], tail)]
