"""Count tokens per document without materializing token ids.

The tokenizer runs once per distinct pre-token in the corpus. A document's token count is the sum
of each pre-token's frequency multiplied by its number of subword pieces.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    when,
    xxhash64,
)

from tillhouse.llm.steps import settle
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches,
    cast_to_long,
    map_batches,
    sanitize_text,
)
from tillhouse.llm.vocabularies import piece_counter, pre_token_splitter

_MAX_PENDING = 400_000
_MAX_COMMON_TOKEN_BYTES = 64
_FREQUENCY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "pre_token": pa.string(),
        "times": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def count_tokens(
    docs: DataFrame, tokenizer: str, *, common: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full ``text``.

    ``tokenizer`` is the path to a tokenizer file. No special tokens are added; any that appear in
    the text are counted as the tokenizer library counts them. Up to ``common`` of the most frequent
    pre-tokens, which would be hot join keys, use a broadcast lookup. Only the rest are shuffled.

    Null text is treated as empty and counts as 0. Rows with the same ``doc_id``, including
    duplicates and null ids, are summed as one document. Other columns are ignored regardless of
    their names. Empty input returns an empty result.
    """
    texts = docs.select(cast_to_long(), sanitize_text())
    vocabulary = settle(compute_pre_token_stats(texts, tokenizer))
    most_common = (
        vocabulary.where(octet_length("pre_token") <= _MAX_COMMON_TOKEN_BYTES)
        .where(col("times") >= _find_frequency_threshold(vocabulary, common))
        .select("pre_token", "pieces")
        .toArrow()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*[column.to_pylist() for column in most_common.columns]))
    )
    frequencies = map_batches(
        texts,
        partial(_count_pre_tokens_per_doc, tokenizer=tokenizer, known=broadcast_lookup),
        "doc_id long, pre_token string, times long, n_bytes long",
    )
    # Each document has a row with a null pre-token. Salt those rows to avoid partition skew.
    salt = when(col("pre_token").isNull(), xxhash64("doc_id")).otherwise(0)
    piece_counts = vocabulary.select(
        "pre_token", "pieces", (col("times") * 0).alias("spread")
    )
    return (
        frequencies.withColumn("spread", salt)
        .join(piece_counts.hint("shuffle_hash"), ["pre_token", "spread"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(col("times") * coalesce("pieces", lit(1))).alias("n_tokens"),
        )
    )


def compute_pre_token_stats(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return the frequency (``times``) and piece count (``pieces``) per distinct ``pre_token``."""
    partial_counts = map_batches(
        docs.select(sanitize_text()),
        partial(_count_pre_tokens, tokenizer=tokenizer),
        "pre_token string, times long",
    )
    return map_batches(
        partial_counts.groupBy("pre_token").agg(F.sum("times").alias("times")),
        partial(_add_piece_counts, tokenizer=tokenizer),
        "pre_token string, times long, pieces int",
    )


def _find_frequency_threshold(vocabulary: DataFrame, common: int) -> int:
    """Find a frequency cutoff that at most ``common`` pre-tokens reach.

    Collects a log-scale histogram with fewer than 400 bins.
    """
    bucket = floor(log2("times") * 6)
    histogram = vocabulary.groupBy(bucket).agg(
        F.max("times").alias("top"), count("*").alias("n")
    )
    for row in sorted(histogram.collect(), key=lambda row: -row.top):
        common -= row.n
        if common < 0:
            return row.top + 1
    return 1


def _count_pre_tokens(batches: Batches, tokenizer: str) -> Batches:
    def flush() -> pa.RecordBatch:
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["pre_token", "times"])

    counts, pending_bytes = Counter(), 0
    for batch in split_batches(batches):
        pre_tokenize = pre_token_splitter(tokenizer)
        for text in batch["text"].to_pylist():
            counts.update(pre_tokenize(text))
        pending_bytes += batch.nbytes
        if len(counts) > _MAX_PENDING or pending_bytes > 100 * _MAX_PENDING:
            pending_bytes = 0
            yield flush()
    yield flush()


def _add_piece_counts(batches: Batches, tokenizer: str) -> Batches:
    for batch in batches:
        piece_counts = piece_counter(tokenizer)(batch["pre_token"].to_pylist())
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))


def _count_pre_tokens_per_doc(
    batches: Batches, tokenizer: str, known: Broadcast
) -> Batches:
    """For each document, emit a row per rare pre-token and a token subtotal for the common ones."""
    for batch in split_batches(batches):
        pre_tokenize = pre_token_splitter(tokenizer)
        get_piece_count = known.value.get
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            n_tokens = 0
            for pre_token, frequency in Counter(pre_tokenize(text)).items():
                if (n_pieces := get_piece_count(pre_token)) is None:
                    rows.append((doc_id, pre_token, frequency, 0))
                else:
                    n_tokens += n_pieces * frequency
            rows.append((doc_id, None, n_tokens, len(text.encode())))
        yield rows_to_batch(rows, _FREQUENCY_SCHEMA)
