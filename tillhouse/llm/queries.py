"""Predefined queries over a corpus directory, using production settings.

The directory has a ``<table>.parquet`` for each of ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm import chat_format, mixing, token_files, top_k_search, web_archives
from tillhouse.llm.collocations import mine_collocations
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.hard_negatives import NegativeMiner, quantize_labelled_embeddings
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.quality import score_quality
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, classify_urls
from tillhouse.llm.vocabularies import resolve_tokenizer_path
from tillhouse.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
END_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
# If no site rule matches, block gambling, drug and tracking hosts, and paths to executables.
SPAM_RULES = (
    *(
        GlobRule(BLOCK, f"*{word}**")
        for word in ("casino", "-bets.", "-pills.", ".ads-", ".ads.")
    ),
    *(GlobRule(BLOCK, f"*/**.{suffix}") for suffix in ("apk", "exe", "msi")),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labelled ``docs`` outside the holdout set."""
    return train_toxicity(docs, table(spark, data_dir, "labels").where(~is_held_out()))


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix the size of ``docs``, with round-robin source weights and at most three epochs."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), most_epochs=3
    )


def round_trip_token_digests(
    spark: SparkSession, docs: DataFrame, **options
) -> DataFrame:
    """Write ``docs`` to token files in a scratch folder, read them back and return digests."""
    folder = str(create_scratch_folder(spark))
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(docs, folder, tokenizer, END_ID, **options)
    tokens = token_files.read_token_files(spark, folder, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def round_trip_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and return digests of the text, token IDs and mask."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    formatted = chat_format.format_conversations(turns, tokenizer)
    return chat_format.conversation_digests(formatted, tokenizer)


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine the top five positives, with five hard negatives each, for every hundredth vector."""
    miner = NegativeMiner(positives=5, negatives=5, floor_percent=80)
    return miner.mine(
        quantize_labelled_embeddings(embeddings, scale=256), col("vec_id") % 100 == 0
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 512-token context limit."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, labels, col("source"), col("lang")).select(
        "doc_id",
        (col("score") >= 0.5).alias("keep"),
        *("score", "evidence", "host_prior", "path_prior"),
        is_held_out().alias("held_out"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum after a token file round trip."""
    return round_trip_token_digests(spark, table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 90% on 3-word shingles."""
    docs = table(spark, data_dir, "documents")
    return JaccardJoin(words=3, percent=90).components(docs, count_links=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector by quantized inner product."""
    vectors = top_k_search.quantize_embeddings(table(spark, data_dir, "embeddings"))
    return top_k_search.top_k(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = table(spark, data_dir, "pages")
    return classify_urls(pages, SITE_RULES, SPAM_RULES, sites_as_written=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document with source weights 5, 2 and 1."""
    return plan_weighted_mix(table(spark, data_dir, "documents")).report()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matching items."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return Decontaminator().flag(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = table(spark, data_dir, "documents")
    scores = train_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's size, digest and record type after a web archive round trip."""
    folder = str(create_scratch_folder(spark))
    web_archives.write_archives(
        table(spark, data_dir, "pages"), folder, revisit_from=1000
    )
    return web_archives.compute_payload_digests(spark, folder)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    docs = table(spark, data_dir, "documents")
    return mine_collocations(
        docs, most_words=4, min_count=30, fragment_percent=80, limit=2000
    )
