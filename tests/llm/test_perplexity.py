"""Test the sharded Kneser-Ney model against a dict-based reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    SUBWORD_BUCKETS,
    train_kneser_ney,
)
from ledgerloom.llm.ngrams import WordSpans
from ledgerloom.llm.perplexity import (
    evaluate_perplexity,
    train_fold_models,
    select_trusted_documents,
)
from tests.builders import make_df, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words

SCHEMA = "doc_id long, text string, lang string"


def skewed_prose(seed: int) -> str:
    """Generate text with a long-tailed word distribution and one very frequent bigram."""
    rng = Random(seed)
    words = [f"W{int(rng.paretovariate(0.45))}" for _ in range(rng.randint(1, 80))]
    return " ".join("of the" if rng.random() < 0.2 else word for word in words)


@cache
def head_and_tail(word: bytes) -> list[tuple]:
    (word_hash,) = WordSpans(pa.array([word])).hashes().values.tolist()
    return [
        ("head", word_hash // SUBWORD_BUCKETS % SUBWORD_BUCKETS),
        ("tail", word_hash % SUBWORD_BUCKETS),
    ]


class ReferenceTrigramModel:
    def __init__(self, texts: list[str], table_words: int):
        counts = Counter(word for text in texts for word in split_words(text))
        min_count = next(
            n
            for n in range(2, 10**6)
            if sum(c >= n for c in counts.values()) <= table_words
        )
        self.known = {word for word, count in counts.items() if count >= min_count}
        ngram_counts = Counter(
            trigram for text in texts for trigram in self.trigrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.totals, self.freed = Counter(), Counter()
        for order in (3, 2, 1):
            for (*context, word), count in ngram_counts.items():
                self.followers[tuple(context)][word] = count
            n = Counter(ngram_counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in range(1, 5)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[order] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[order]
                )
            for ngram, count in ngram_counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[order][min(count, 3)]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text: str) -> list[tuple]:
        tokenized = (
            [word] if word in self.known else head_and_tail(word)
            for word in split_words(text)
        )
        tokens = [token for word in tokenized for token in word]
        padded = ["start", "start", *tokens, "end"] if tokens else []
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        prior = (len(self.known) + 2 * SUBWORD_BUCKETS) ** (
            -2 if ngram[-1] == "end" else -1
        )
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else prior
        context = ngram[:-1]
        if context not in self.followers:
            return backoff_prob
        count = self.followers[context].get(ngram[-1], 0)
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.freed[context] * backoff_prob) / self.totals[context]

    def perplexity(self, text: str | None) -> float | None:
        ngram_counts = Counter(self.trigrams(text))
        log_prob = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return (
            math.exp(-log_prob / (len(split_words(text)) + 1)) if ngram_counts else None
        )


TRUSTED_TEXTS = [*map(skewed_prose, range(300)), "", None]


@pytest.fixture(scope="module")
def plain() -> ReferenceTrigramModel:
    return ReferenceTrigramModel(TRUSTED_TEXTS, table_words=200)


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(
        documents(spark, enumerate(TRUSTED_TEXTS)), table_words=200, shard_words=100
    )


def test_conditional_probabilities_sum_to_one(plain, model):
    subwords = [
        (kind, bucket) for kind in ("head", "tail") for bucket in range(SUBWORD_BUCKETS)
    ]
    for context in [
        (b"of", b"the"),
        ("start", "start"),
        head_and_tail(b"new"),
        (b"the", b"the"),
    ]:
        probs = [
            plain.probability((*context, token))
            for token in (*plain.known, *subwords, "end")
        ]
        assert sum(probs) == pytest.approx(1)
    assert model.smoothing.trigram_discounts == pytest.approx(plain.discounts[3])
    assert not np.allclose(plain.discounts[3], FALLBACK_DISCOUNTS)


def test_hot_shards_split_across_tasks_match_reference(spark, plain, model):
    texts = [*map(skewed_prose, range(280, 340)), "of the " * 300]
    df = documents(spark, enumerate(texts * 3)).withColumn(
        "text_key", col("doc_id") % len(texts)
    )
    actual = dict(rows_of(model.perplexities(df, passes=2, lookups_per_task=40)))
    assert actual == pytest.approx(
        dict(enumerate(map(plain.perplexity, texts))), rel=1e-5
    )


def test_applies_per_language_quantile_threshold_and_handles_edge_cases(
    spark, plain, model
):
    rows = [(n, skewed_prose(n), "en") for n in range(1000, 1020)]
    rows += [
        (n, skewed_prose(n % 3).upper() + " zz", "tied") for n in range(2000, 2009)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    scored_rows = evaluate_perplexity(
        documents(spark, rows, SCHEMA), [model], keep_percent=50
    ).collect()
    for lang, min_kept in {"en": 10, "tied": 6, None: 6}.items():
        lang_rows = [row for row in scored_rows if row.lang == lang]
        expected = sorted(
            filter(
                None,
                (plain.perplexity(t) for _, t, row_lang in rows if row_lang == lang),
            )
        )
        actual = sorted(filter(None, (row.perplexity for row in lang_rows)))
        assert actual == pytest.approx(expected, rel=1e-5)
        (threshold,) = {row.threshold for row in lang_rows}
        assert threshold == pytest.approx(expected[(len(expected) - 1) // 2], rel=1e-5)
        assert all(
            row.kept == (row.perplexity is not None and row.perplexity <= threshold)
            for row in lang_rows
        )
        assert sum(row.kept for row in lang_rows) >= min_kept
    assert len(scored_rows) == len(rows)


def test_distinguishes_fluent_shuffled_and_gibberish_out_of_vocabulary_text(spark):
    words = [f"w{n}" for n in range(60)]
    train_texts = [" ".join(words[start : start + 20]) for start in range(41)]
    model = train_kneser_ney(documents(spark, enumerate(train_texts)), table_words=0)
    texts = [words, Random(1).sample(words, 60), [f"x{word}" for word in words]]
    df = documents(spark, enumerate(map(" ".join, texts)), "text_key long, text string")
    fluent, shuffled, gibberish = dict(
        rows_of(model.perplexities(df, passes=1))
    ).values()
    assert 10 * fluent < shuffled < gibberish / 10


def test_handles_empty_training_data_and_empty_input(spark):
    model = train_kneser_ney(documents(spark, []))
    df = documents(spark, [(1, "one", "en"), (2, "two words", "en")], SCHEMA)
    assert rows_of(evaluate_perplexity(df, [model]), "doc_id", "kept") == [
        (1, True),
        (2, True),
    ]
    assert evaluate_perplexity(documents(spark, [], SCHEMA), [model]).isEmpty()


def test_trusted_documents_have_no_low_quality_or_toxic_labels(spark):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    docs_df = documents(spark, [(n, "text") for n in (*range(1, 7), None)])
    trusted_df = select_trusted_documents(
        docs_df, make_df(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert rows_of(trusted_df, "doc_id") == [(1,), (2,)]


def test_rejects_low_quality_text_without_favoring_training_documents(large_corpus):
    labels_df = large_corpus.labels()
    docs_df = large_corpus.documents().join(labels_df, "doc_id")
    models = train_fold_models(
        select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    scored_df = evaluate_perplexity(docs_df, models).join(labels_df, "doc_id")
    ids, quality, is_kept, scores = np.array(
        rows_of(scored_df, "doc_id", "quality", "kept", "perplexity")
    ).T
    assert is_kept[quality == 1].mean() >= 0.99 and is_kept[quality == 0].mean() <= 0.35
    train_median, held_out_median = (
        np.median(scores[(quality == 1) & (ids % 2 == parity)]) for parity in (0, 1)
    )
    assert train_median == pytest.approx(held_out_median, rel=0.1)
