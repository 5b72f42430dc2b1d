"""Toxicity scoring with a bidirectional RNN over word and character n-gram embeddings.

Each text is split into overlapping windows, and its score is the maximum over all of them, so a
single abusive passage is detected regardless of document length. Labels are document-level, so
each epoch reselects the highest-scoring window of every document and trains on that.

Each word has two inputs: a whole-word embedding and the sum of its character n-gram embeddings,
which generalises to spellings and forms not seen in training. A few words among hundreds make a
text toxic, so the gradient is too weak to learn embeddings from scratch. They are therefore
pretrained with a shallow model and then fine-tuned with the full network. During training, each
text uses out-of-fold pretrained embeddings, so that the network learns how reliable they are on
unseen texts.
"""

from __future__ import annotations

import copy
import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, octet_length, xxhash64

from tillhouse.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from tillhouse.llm.steps import only, settle
from tillhouse.llm.tasks import (
    Batches,
    cast_to_long,
    map_batches,
    positions_within_runs,
    prepare_workers,
    release_memory,
    split_words,
    iter_text_slices,
    sanitize_text,
)

WINDOW_WORDS, WINDOW_STRIDE = 64, 56

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_NGRAM_SIZES = range(3, 9)
# Words and n-grams are hashed to slots; only the most informative slots get an embedding row.
_SLOT_BITS, _ROWS, _EMBEDDING = 22, 1 << 16, 2
_VOCABULARY_BYTES = 1 << 20
# The warm-start iteration that initialises each embedding channel: one broad and one selective.
_WARM_START_UPDATES = (6, 14)
_BASELINE_RISK = 0.05
# Scales the inputs of a typical toxic word to about 2.
_INPUT_SCALE = 4
_NUM_FOLDS = 5
_CHAR_FEATURE_MASK = np.repeat(np.float32([0, 1]), _EMBEDDING)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1024


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


class _WindowedTexts:
    """Texts represented as overlapping windows of dictionary-encoded words."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, self.codes, self.counts = split_words(
            texts, _NORMALIZATION_TABLE
        )
        self.begins = np.cumsum(self.counts) - self.counts
        max_offsets = np.maximum(self.counts - WINDOW_WORDS, 0)
        window_counts = (-(-max_offsets // WINDOW_STRIDE) + 1) * (self.counts > 0)
        self.owners = np.repeat(np.arange(len(texts)), window_counts)
        # Align the last window with the end of the text so that it is as full as the others.
        offsets = np.minimum(
            positions_within_runs(window_counts) * WINDOW_STRIDE,
            max_offsets[self.owners],
        )
        self.starts = self.begins[self.owners] + offsets

    def words_in(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word codes, shaped (step, window), and a mask excluding padding."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self.counts[self.owners[windows]]
        return self.codes[(self.starts[windows] + steps) * mask], mask

    def logits(self, network: Weights, features: np.ndarray) -> np.ndarray:
        """Compute the logit of every window from the features of each distinct word."""
        logits = np.empty(len(self.starts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            windows = np.arange(start, min(start + _WINDOW_BATCH_SIZE, len(logits)))
            codes, mask = self.words_in(windows)
            logits[windows] = ForwardPass(
                network, _gather_inputs(features, codes), mask
            ).logits
        return logits

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two parallel arrays."""
        vocab_size = len(self.vocabulary)
        pairs = (
            np.repeat(np.arange(len(self.counts)) * vocab_size, self.counts)
            + self.codes
        )
        pairs.sort()
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        order = np.lexsort((-scores, self.owners))
        return order[np.r_[True, np.diff(self.owners) > 0]]


def _gather_inputs(features: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(features.take(codes, axis=0).mT)


@dataclass
class _Lexicon:
    """Hash slots or embedding rows of distinct ``words`` and of the byte n-grams at each position.

    ``lengths`` holds each word's byte length, including a boundary marker at either end. Index 0
    means no entry.
    """

    words: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def in_rows(cls, vocabulary: pa.Array, slot_to_row: np.ndarray) -> _Lexicon:
        chunks = (
            cls.in_slots(vocabulary[s])
            for s in iter_text_slices(vocabulary, _VOCABULARY_BYTES)
        )
        mapped = [
            (slot_to_row.take(c.words), slot_to_row.take(c.grams), c.lengths)
            for c in chunks
        ]
        return cls(*map(np.hstack, zip(*mapped)))

    @classmethod
    def in_slots(cls, vocabulary: pa.Array) -> _Lexicon:
        words = pc.utf8_lower(vocabulary).cast(pa.large_binary()).to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        buffer = np.frombuffer(
            b"<" + b"><".join(words) + b">" + bytes(_NGRAM_SIZES[-1]), np.uint8
        )
        remaining = np.repeat(lengths, lengths) - positions_within_runs(lengths)
        hashes = np.zeros(len(remaining), np.uint64)
        ngrams = []
        for size in range(1, _NGRAM_SIZES[-1] + 1):
            hashes = (
                hashes + buffer[size - 1 : size - 1 + len(remaining)]
            ) * _HASH_MULTIPLIER
            if size in _NGRAM_SIZES:
                ngrams.append(_hashes_to_slots(hashes) * (remaining >= size))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return cls(_hashes_to_slots(word_hashes), np.stack(ngrams), lengths)

    def some(self, words: np.ndarray) -> _Lexicon:
        lengths = self.lengths[words]
        positions = np.repeat(self._begins[words], lengths) + positions_within_runs(
            lengths
        )
        return _Lexicon(self.words[words], self.grams.take(positions, axis=1), lengths)

    @cached_property
    def _begins(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def features(self, embeddings: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        position_sums = sum(embeddings.take(slots, axis=0) for slots in self.grams)
        char_features = np.add.reduceat(position_sums, self._begins)
        return np.hstack([embeddings.take(self.words, axis=0), char_features])

    def descend(self, embeddings: np.ndarray, updates: np.ndarray) -> None:
        """Apply a gradient step in place, spreading character updates evenly over the n-grams."""
        word_updates, char_updates = np.split(updates, 2, axis=1)
        ngram_updates = char_updates / (self.lengths[:, None] * len(self.grams))
        rows, word_ids = self.pieces()
        row_updates = np.r_[word_updates, ngram_updates[word_ids[len(word_updates) :]]]
        for channel, weights in enumerate(embeddings.T):
            weights -= np.bincount(rows, row_updates[:, channel], _ROWS)
        embeddings[0] = 0

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots or rows of all words, then all n-grams, and the word index of each."""
        word_ids = np.arange(len(self.words), dtype=np.int32)
        ngram_word_ids = np.broadcast_to(
            np.repeat(word_ids, self.lengths), self.grams.shape
        )
        return (
            np.r_[self.words, self.grams[self.grams > 0]],
            np.r_[word_ids, ngram_word_ids[self.grams > 0]],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Falls back to ``base_rate`` if either class had no examples."""

    base_rate: float
    network: Weights | None = None
    embeddings: np.ndarray | None = None
    rows: np.ndarray | None = None

    def features(self, words: pa.Array) -> np.ndarray:
        """Return the network's input features for each word."""
        return _Lexicon.in_rows(words, self.rows).features(self.embeddings)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. Texts without words score 0."""
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts):
            windowed = _WindowedTexts(texts[rows])
            if self.network is None or not len(windowed.codes):
                scores[rows] = self.base_rate * (windowed.counts > 0)
                continue
            features = self.features(windowed.vocabulary)
            window_scores = sigmoid(
                windowed.logits(self.network, features).astype(float)
            )
            np.maximum.at(scores[rows], windowed.owners, window_scores)
        return scores

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column scoring ``text``, with null as empty. Broadcasts a fixed 9 MB model."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(broadcast_model.value.scores(texts))
            release_memory()

        return arrow_udf(score, "double")(sanitize_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids.

        Requires no shuffle and never truncates text. Other columns are ignored, regardless of name.
        """
        return docs.select(
            cast_to_long(), self.score_column(docs.sparkSession).alias("score")
        )

    def keep_harmless(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        return docs.where(self.score_column(docs.sparkSession) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 2000,
    sample_bytes: int = 6 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training runs in a single task on a deterministic sample of whole documents, limited to
    ``sample_docs`` and ``sample_bytes`` per class. Texts larger than an eighth of the byte budget
    are sampled after all shorter ones, and texts that exceed the budget are skipped. The base rate
    is computed from all labelled documents. Null labels and ids are ignored, conflicting labels
    resolve to toxic, and other columns of either table are not read. Empty tables produce a model
    that scores everything 0.
    """
    valid_labels = settle(
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy(cast_to_long())
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select(cast_to_long()), "doc_id", "semi")
    )
    base_rate = valid_labels.agg(avg("toxic")).first()[0] or 0.0
    sample_key = xxhash64(lit(seed), "doc_id")
    clean, toxic = (
        valid_labels.where(f"toxic = {k}").orderBy(sample_key).limit(sample_docs)
        for k in (0, 1)
    )
    sampled_labels = settle(clean.union(toxic))
    texts = (
        only(docs.select(cast_to_long(), sanitize_text()), sampled_labels)
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    text_bytes = octet_length("text").cast("long")
    class_window = Window.partitionBy("toxic").orderBy(
        8 * text_bytes > sample_bytes, sample_key, "doc_id"
    )
    sample = (
        texts.toDF("doc_id", "text")
        .where(text_bytes <= sample_bytes)
        .join(sampled_labels, "doc_id")
        .withColumn("fits", F.sum(text_bytes).over(class_window) <= sample_bytes)
        .where("fits")
    )

    def train_partition(batches: Batches) -> Batches:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(non_empty).sort_by("doc_id")
            class_texts = (
                table.filter(pc.field("toxic") == k)["text"].combine_chunks()
                for k in (0, 1)
            )
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(*class_texts, base_rate, seed=seed))]}
            )

    model_rows = map_batches(
        sample.repartition(1), train_partition, "model binary"
    ).collect()
    return pickle.loads(model_rows[0].model) if model_rows else ToxicityModel(base_rate)


def fit(
    clean: pa.Array,
    toxic: pa.Array,
    base_rate: float,
    *,
    hidden_size: int = 8,
    epochs: int = 6,
    steps_per_epoch: int = 50,
    batch_size: int = 48,
    seed: int = 0,
) -> ToxicityModel:
    """Train on clean and toxic texts, weighting the classes to a toxic prior of ``base_rate``."""
    corpora = [_WindowedTexts(clean), _WindowedTexts(toxic)]
    if not all(len(corpus.codes) for corpus in corpora):
        return ToxicityModel(base_rate)
    rng = np.random.default_rng(seed)
    network = init_weights(2 * _EMBEDDING, hidden_size, rng)
    slot_to_row, (*fold_embeddings, pretrained) = _warm_start(*corpora)
    samples = [
        _TrainingSample(corpus, slot_to_row, fold_embeddings) for corpus in corpora
    ]
    deltas = np.zeros_like(pretrained)
    optimizer = Adam(network, decay=0.02)
    labels = np.repeat([0, 1], batch_size)
    loss_weights = np.where(labels, base_rate, 1 - base_rate) / batch_size

    for epoch in range(epochs):
        top_windows = [
            sample.worst_windows(network if epoch else None, deltas)
            for sample in samples
        ]
        lr = 0.03 * (1 - epoch / epochs)
        for _ in range(steps_per_epoch):
            batches = [
                sample.draw(rng.choice(w, batch_size))
                for sample, w in zip(samples, top_windows)
            ]
            lexicons, initial_inputs, masks = zip(*batches)
            input_deltas = [
                lexicon.features(deltas).reshape(WINDOW_WORDS, batch_size, -1)
                for lexicon in lexicons
            ]
            inputs = np.hstack(initial_inputs) + np.hstack(input_deltas)
            # Use only character features in half of the windows to simulate unseen words.
            feature_mask = np.where(
                rng.random((2 * batch_size, 1)) < 0.5, _CHAR_FEATURE_MASK, np.float32(1)
            )
            mask = _crop_windows(np.hstack(masks), inputs, rng)
            forward = ForwardPass(network, (inputs * feature_mask).mT, mask, learn=True)
            logit_grads = loss_weights * (sigmoid(forward.logits) - labels)
            weight_grads, input_grads = forward.gradients(
                logit_grads.astype(np.float32)
            )
            optimizer.step(weight_grads, lr)
            # Use small, plain SGD steps so that an embedding moves only when many documents agree.
            for lexicon, updates in zip(
                lexicons, np.split(lr * input_grads.mT * feature_mask, 2, axis=1)
            ):
                lexicon.descend(deltas, updates.reshape(WINDOW_WORDS * batch_size, -1))
    return ToxicityModel(base_rate, network, pretrained + deltas, slot_to_row)


def _crop_windows(
    mask: np.ndarray, inputs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly crop windows to start or end at their most toxic word, as real texts may."""
    peak_steps = np.where(mask, inputs.sum(-1), -np.inf).argmax(0)
    crop_start, crop_end = rng.random((2, len(peak_steps))) < 0.2
    steps = np.arange(len(mask))[:, None]
    return (
        mask & ~(crop_start & (steps < peak_steps)) & ~(crop_end & (steps > peak_steps))
    )


class _TrainingSample:
    """Training texts of one class. Each word has a separate code and initial features per fold."""

    def __init__(
        self,
        texts: _WindowedTexts,
        slot_to_row: np.ndarray,
        fold_embeddings: list[np.ndarray],
    ):
        self._texts = copy.copy(texts)
        self._lexicon = lexicon = _Lexicon.in_rows(texts.vocabulary, slot_to_row)
        self._starts = np.concatenate(
            [lexicon.features(embeddings) for embeddings in fold_embeddings]
        )
        folds = np.repeat(np.arange(len(texts.counts)) % _NUM_FOLDS, texts.counts)
        self._texts.codes = texts.codes + folds * len(lexicon.words)

    def worst_windows(self, network: Weights | None, deltas: np.ndarray) -> np.ndarray:
        """Return each text's top window by logit, or by largest input if ``network`` is None."""
        texts = self._texts
        if network is None:
            word_scores = self._starts.sum(1)[texts.codes]
            return texts.worst_windows(np.maximum.reduceat(word_scores, texts.starts))
        features = self._starts + np.tile(
            self._lexicon.features(deltas), (_NUM_FOLDS, 1)
        )
        return texts.worst_windows(texts.logits(network, features))

    def draw(self, windows: np.ndarray) -> tuple[_Lexicon, np.ndarray, np.ndarray]:
        """Return the lexicon, initial input features and mask for the given windows."""
        codes, mask = self._texts.words_in(windows)
        lexicon = self._lexicon.some(codes.ravel() % len(self._lexicon.words))
        return lexicon, self._starts[codes], mask


def _iter_slot_chunks(texts: _WindowedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash slots and their word indices, one bounded vocabulary chunk at a time."""
    for chunk in iter_text_slices(texts.vocabulary, _VOCABULARY_BYTES):
        slots, word_ids = _Lexicon.in_slots(texts.vocabulary[chunk]).pieces()
        yield slots, word_ids + chunk.start


def _warm_start(
    clean: _WindowedTexts, toxic: _WindowedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot-to-row mapping and embeddings fitted per held-out fold, then on all data.

    The shallow model is a noisy-OR: each word and n-gram contributes a small, independent risk that
    its text is toxic. Multiplicative gradient updates increase the likelihood. All risks start near
    zero, and those of features found in many toxic texts and few clean ones grow fastest.
    """
    toxic_texts, toxic_words = toxic.distinct_words()
    slot_counts = np.zeros(1 << _SLOT_BITS, np.int32)
    doc_freqs = np.bincount(toxic_words).astype(np.int32)
    for slots, word_ids in _iter_slot_chunks(toxic):
        np.add.at(slot_counts, slots, doc_freqs[word_ids])
    recurring_slots = np.flatnonzero(slot_counts > 1)
    slot_to_feature = np.zeros_like(slot_counts)
    num_features = len(recurring_slots) + 1
    slot_to_feature[recurring_slots] = np.arange(1, num_features)

    def reindex_slots(corpus: _WindowedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
        reindexed = (
            (slot_to_feature[slots], word_ids)
            for slots, word_ids in _iter_slot_chunks(corpus)
        )
        return [
            (slots[slots > 0], word_ids[slots > 0]) for slots, word_ids in reindexed
        ]

    def sum_by_slot(chunks: list, word_weights: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(slots, word_weights.take(word_ids), num_features)
            for slots, word_ids in chunks
        )

    (clean_texts, clean_words), clean_chunks = clean.distinct_words(), reindex_slots(
        clean
    )
    toxic_chunks = reindex_slots(toxic)
    fitted = np.zeros((_NUM_FOLDS + 1, num_features, _EMBEDDING), np.float32)
    for fold, embeddings in enumerate(fitted):
        train_mask, risks = toxic_texts % _NUM_FOLDS != fold, np.full(
            num_features, 1e-7
        )
        exposure = sum_by_slot(
            clean_chunks, np.bincount(clean_words, clean_texts % _NUM_FOLDS != fold)
        )
        exposure = (
            exposure
            + sum_by_slot(toxic_chunks, np.bincount(toxic_words, train_mask))
            + 1
        )
        for iteration in range(1, max(_WARM_START_UPDATES) + 1):
            word_risks = sum(
                np.bincount(ids, risks.take(slots), len(doc_freqs))
                for slots, ids in toxic_chunks
            )
            toxic_probs = -np.expm1(
                -_BASELINE_RISK - np.bincount(toxic_texts, word_risks[toxic_words])
            )
            risks *= (
                sum_by_slot(
                    toxic_chunks,
                    np.bincount(toxic_words, train_mask / toxic_probs[toxic_texts]),
                )
                / exposure
            )
            if iteration in _WARM_START_UPDATES:
                embeddings[:, _WARM_START_UPDATES.index(iteration)] = (
                    _INPUT_SCALE * risks
                )

    top_features = np.argsort(-fitted[:, 1:].sum((0, 2)), kind="stable")[: _ROWS - 1]
    slot_to_row = np.zeros(1 << _SLOT_BITS, np.uint16)
    slot_to_row[recurring_slots[top_features]] = np.arange(1, len(top_features) + 1)
    return slot_to_row, np.pad(
        fitted[:, top_features + 1],
        ((0, 0), (1, _ROWS - 1 - len(top_features)), (0, 0)),
    )
