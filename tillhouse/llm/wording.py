"""Naive Bayes log-odds features over hashed unigrams and bigrams.

Texts are split into two folds by hash, and each is scored using counts from the other fold. This
prevents label leakage from a text or its exact duplicates, so a downstream classifier learns how
well the features generalize to unseen texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    split_words,
    hash_words,
)

NGRAM_FEATURES = ("word_odds", "pair_odds")

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_SLOT_BITS = 17
# Axes: fold, n-gram order, hash slot.
_COUNTS_SHAPE = (2, len(NGRAM_FEATURES), 1 << _SLOT_BITS)
# Additive smoothing: the pseudocount of documents added to each slot.
_SMOOTHING = 8.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_ngram_log_odds(examples: DataFrame) -> np.ndarray:
    """Fit each hash slot's log odds of ``label`` 1 from the ``text`` column. The result is 2 MB."""
    counts = (
        map_batches(
            examples.select("text", "label"),
            _count_doc_frequencies,
            "cell int, label int, texts long",
        )
        .groupBy("cell", "label")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros((2, np.prod(_COUNTS_SHAPE)))
    doc_freqs[counts["label"].to_numpy(), counts["cell"].to_numpy()] = counts[
        "texts"
    ].to_numpy()
    doc_freqs = doc_freqs.reshape(2, *_COUNTS_SHAPE)
    totals = doc_freqs.sum(-1, keepdims=True) + 1
    negative, positive = doc_freqs * (totals.sum(0) / totals) + _SMOOTHING
    return np.log(positive / negative).astype(np.float32)


def compute_ngram_features(texts: pa.Array, log_odds: np.ndarray) -> list[np.ndarray]:
    """Return each text's mean log odds for distinct unigrams and for bigrams, or 0 if none."""
    out_of_fold_log_odds = log_odds[::-1].ravel()
    return [
        np.bincount(doc_ids, out_of_fold_log_odds[cells], len(texts))
        / np.maximum(np.bincount(doc_ids, minlength=len(texts)), 1)
        for doc_ids, cells in _extract_hashed_terms(texts)
    ]


def _extract_hashed_terms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return distinct (text index, count table cell) pairs for unigrams, then for bigrams."""
    tokens = split_words(texts, _NORMALIZATION_TABLE)
    folds = (hash_words(texts) & np.uint64(1)).astype(np.int64)
    unigrams = hash_words(tokens.vocabulary)[tokens.codes]
    token_doc_ids = np.repeat(np.arange(len(texts)), tokens.counts)
    same_doc = token_doc_ids[1:] == token_doc_ids[:-1]
    bigrams = ((unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]) * _HASH_MULTIPLIER)[
        same_doc
    ]
    terms = []
    for feature_index, (doc_ids, hashes) in enumerate(
        [(token_doc_ids, unigrams), (token_doc_ids[1:][same_doc], bigrams)]
    ):
        packed = np.sort(
            doc_ids << _SLOT_BITS
            | (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        )
        doc_ids, slots = np.divmod(
            packed[np.diff(packed, prepend=-1) > 0], 1 << _SLOT_BITS
        )
        terms.append(
            (
                doc_ids,
                (folds[doc_ids] * len(NGRAM_FEATURES) + feature_index) << _SLOT_BITS
                | slots,
            )
        )
    return terms


def _count_doc_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros((2, np.prod(_COUNTS_SHAPE)), np.int64)
    for batch in split_batches(batches):
        for doc_ids, cells in _extract_hashed_terms(batch["text"]):
            np.add.at(doc_freqs, (batch["label"].to_numpy()[doc_ids], cells), 1)
    labels, cells = (axis.astype(np.int32) for axis in np.nonzero(doc_freqs))
    yield pa.record_batch(
        {"cell": cells, "label": labels, "texts": doc_freqs[labels, cells]}
    )
