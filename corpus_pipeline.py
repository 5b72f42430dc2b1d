"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the document schema. Between stages the documents are written as Parquet to the
shared checkpoint directory, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, passes extra columns through
unchanged regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.steps import settle


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and keep documents scoring below the toxicity threshold.

    Documents scoring exactly the threshold are dropped. Null and empty texts are kept, and
    duplicate rows get the same result.
    """
    return queries.train_toxicity_model(spark, docs, sf_dir).keep_harmless(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near-duplicates.

    Documents are linked when their 5-word shingle sets have a Jaccard similarity of at least 80%.
    Null and empty texts are kept, as are null IDs and duplicates of a retained row.
    """
    return JaccardJoin(words=5, percent=80).keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a window at least 80% similar to one.

    Null and empty texts are kept, as are null IDs. Rows sharing an ID are dropped together.
    """
    return Decontaminator().keep_clean(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a weighted mix of sources, in which each document appears zero to three times.

    Documents are never split. Null and empty texts contribute no words and are dropped. Duplicate
    rows count as one document, null is treated as its own source, and a fixed seed breaks all ties.
    """
    return queries.plan_weighted_mix(docs).rows(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to token files and return each row's offset, length and checksum.

    The files preserve the shuffled order of the mix, so document IDs do not affect the order and
    need no tie-breaking. Every duplicate is written, and a null or empty text would produce only
    the end-of-text token.
    """
    # Executor heaps have reached their limit by this stage, leaving less memory for the workers.
    return queries.round_trip_token_digests(
        spark, docs, as_given=True, worker_words=400_000
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
