"""Build packed training sequences: toxicity and language filtering, deduplication, packing.

Each stage consumes the output of the previous one. ``sf_dir`` is the corpus directory, from which
the first stage reads its labels.

Every stage processes full texts and returns an empty result for empty input. The first three
preserve all input columns, regardless of their names. Rows are never dropped for having a null id.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.bpe import BytePairCodec
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.language_id import train_language_model
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.tasks import prepare_session
from ledgerloom.llm.toxicity import is_acceptable_severity, train_toxicity_model
from ledgerloom.storage.scratch import materialize

# Keeps texts that mix two or three known languages, but drops mostly unidentified ones.
MIN_LANGUAGE_FRACTION = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by expected toxicity severity, using a model trained on the corpus labels.

    Null and empty texts are kept, and duplicate rows get the same score. A text exactly at the
    threshold is dropped. All documents are kept unless there are both toxic and non-toxic examples.
    """
    corpus = Corpus(spark, sf_dir)
    model = train_toxicity_model(corpus.documents(), corpus.labels())
    return docs.where(is_acceptable_severity(model.grade()["severity"]))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one known language makes up at least ``MIN_LANGUAGE_FRACTION``.

    The model is trained on rows that have a ``lang``, and all rows are scored on their text alone.
    Null texts and texts without letters are dropped. If no language is learned, all rows are kept.
    """
    prepare_session(spark)
    model = train_language_model(docs)
    return (
        docs.where(model.identify()["score"] >= MIN_LANGUAGE_FRACTION)
        if model.languages
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Identical rows are deduplicated too. Null and empty texts never match, so they are kept.
    """
    prepare_session(spark)
    return JaccardJoin(docs).without_duplicates()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    Every row is packed. Long texts span multiple sequences, and null or empty texts produce only
    the end-of-document token.
    """
    prepare_session(spark)
    return pack_documents(docs, BytePairCodec())


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
