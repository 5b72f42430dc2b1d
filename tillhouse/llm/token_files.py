"""Store token ids in compressed binary files with random access to individual documents.

Folder layout:

- ``<sha256>.dict``: a zstandard dictionary, trained on serialized id arrays and named by its hash.
- ``data/*.bin``: one zstandard frame per document, by default in ascending ``doc_id`` order. A
  frame holds little-endian unsigned ids and is compressed with the dictionary, so even short
  documents compress well.
- ``index``: Parquet with one row per document: ``file``, byte ``offset`` and ``length``,
  ``n_tokens``, and its token offset within the file (``tokens_before``).
- ``files``: Parquet with one row per file: its ``doc_id`` range and its token offset within the
  corpus (``file_start``).
- ``format.json``: the dictionary hash and the token id width. It is written last.

Each task attempt writes to unique file names, and only the attempt that Spark commits is indexed.
Orphaned files from lost executors are therefore never read.
"""

from __future__ import annotations

import hashlib
import json
import string
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, pmod, xxhash64

from tillhouse.llm.steps import freeing_shuffles
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches,
    kept_while_used,
    build_list_array,
    cast_to_long,
    map_batches,
    resolve_filesystem,
    release_memory,
    iter_rows,
    split_words,
    sanitize_text,
    hash_words,
)
from tillhouse.llm.vocabularies import (
    WordEncoder,
    encode_texts,
    family,
    get_max_token_id,
    load_tokenizer,
    parting_marks,
)
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.sources.folders import SharedPath

_INDEX_SCHEMA = "doc_id long, file string, offset long, length long, n_tokens long, tokens_before long"
_INDEX_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "file": pa.string()}
    | dict.fromkeys(("offset", "length", "n_tokens", "tokens_before"), pa.int64())
)
_FILES_SCHEMA = "file string, first_doc_id long, last_doc_id long, file_start long"
_SAMPLE_CHARACTERS = 2048
_MAX_CACHED_WORD_LENGTH = 32
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenFileFormat:
    dictionary_sha256: str
    id_bytes: int
    end_id: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    *,
    as_given: bool = False,
    dictionary_bytes: int = 1 << 16,
    sample_docs: int = 2048,
    level: int = 3,
    worker_words: int = 1_000_000,
) -> TokenFileFormat:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids to a new ``folder``.

    ``tokenizer`` is the path to a ``.json`` file. The dictionary is trained on prefixes of at most
    ``sample_docs`` documents and only affects the compression ratio. ``folder`` may be on any file
    system accessible to both Spark and PyArrow. Each ``doc_id`` range partition becomes one file,
    so Spark's shuffle partition settings determine the file size. ``as_given`` skips the shuffle
    and writes one file per input partition, preserving row order as a pre-shuffled data mix
    requires. Each worker caches token ids for ``worker_words`` words and reads twice that many
    bytes at a time; lower values use less memory but run slower.

    Null or empty text is encoded as just ``end_id``. Every row is written, including duplicates;
    null ids sort first, and ties on ``doc_id`` are ordered by text. Other columns are ignored
    regardless of their names. Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if any(target.names()):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(cast_to_long(), sanitize_text())
    id_bytes = 2 if max(get_max_token_id(tokenizer), end_id) < 1 << 16 else 4
    encode = partial(
        _encode_to_bytes,
        tokenizer=tokenizer,
        id_bytes=id_bytes,
        end_id=end_id,
        most_words=worker_words,
    )
    dictionary = _train_dictionary(texts, encode, dictionary_bytes, sample_docs)
    release_memory()
    metadata = TokenFileFormat(hashlib.sha256(dictionary).hexdigest(), id_bytes, end_id)
    (target / "data").make_folder()
    (target / f"{metadata.dictionary_sha256}.dict").write_bytes(dictionary)

    write_partition = partial(
        _write_file,
        folder=(target / "data").uri(),
        encode=encode,
        dictionary=dictionary,
        level=level,
        id_bytes=id_bytes,
        slice_bytes=2 * worker_words,
    )
    # Range boundary samples are collected to the driver, so use a prefix instead of the full text.
    partitioned = texts.repartitionByRange("doc_id", left("text", lit(16)))
    ordered = texts if as_given else partitioned.sortWithinPartitions("doc_id", "text")
    with freeing_shuffles(spark):
        map_batches(ordered, write_partition, _INDEX_SCHEMA).write.parquet(
            str(target / "index")
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(str(target / "index"))
    _compute_file_offsets(index).write.parquet(str(target / "files"))
    (target / "format.json").write_text(json.dumps(asdict(metadata)))
    return metadata


def read_token_files(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (token offset within the corpus), ``n_tokens`` and ``ids``.

    ``where`` is a predicate on ``doc_id``; only the frames of matching documents are fetched.
    ``ids`` is an array, or binary little-endian uint32 values if ``packed`` is set.
    Raises ``ValueError`` if the dictionary does not match the hash recorded at write time.
    """
    source = SharedPath(spark, folder)
    metadata = TokenFileFormat(**json.loads((source / "format.json").read_text()))
    dictionary = (source / f"{metadata.dictionary_sha256}.dict").read_bytes()
    if hashlib.sha256(dictionary).hexdigest() != metadata.dictionary_sha256:
        raise ValueError(f"the dictionary in {folder} does not match its hash")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(str(source / "index"))
    files = (
        spark.read.schema(_FILES_SCHEMA)
        .parquet(str(source / "files"))
        .select("file", "file_start")
    )
    entries = enrich(
        index if where is None else index.where(where), Lookup(files, ("file",))
    )
    start = (col("file_start") + col("tokens_before")).alias("start")
    # Index rows are far smaller than their frames, so size-based partitioning gives too few tasks.
    sorted_entries = entries.repartition(
        max(1, files.count()), "file"
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_frames,
        folder=(source / "data").uri(),
        dictionary=dictionary,
        id_bytes=metadata.id_bytes,
        packed=packed,
    )
    return map_batches(
        sorted_entries.select("file", "doc_id", start, "offset", "length"),
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


class _WordIdCache:
    """Per-worker cache mapping words to serialized token ids, using about 40 bytes per word."""

    def __init__(self, tokenizer: str, id_bytes: int, most_words: int):
        self._encoder = WordEncoder(tokenizer)
        self._id_bytes = id_bytes
        self._most_words = most_words
        self.words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        # Word hashes in ascending order, and the corresponding indices into self.words.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def ids_of(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.cast(pa.binary())
        hashes = hash_words(vocabulary)
        hash_order = np.argsort(hashes)
        words = words.take(hash_order)
        hashes = hashes[hash_order]
        slots = np.searchsorted(self._hashes, hashes)
        indices = np.append(self._places, np.int32(0))[slots]
        is_miss = np.ones(len(words), bool)
        if len(self.words):
            is_miss = pc.not_equal(self.words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        new_words = words.filter(is_miss)
        new_ids = self._encode(new_words)
        all_ids = pa.concat_arrays([self._ids.take(indices[~is_miss]), new_ids])
        self._remember(new_words, new_ids, hashes[is_miss], slots[is_miss])
        inverse_order = np.empty_like(hash_order)
        inverse_order[np.r_[hash_order[~is_miss], hash_order[is_miss]]] = np.arange(
            len(all_ids)
        )
        return all_ids.take(inverse_order)

    def _encode(self, words: pa.Array) -> pa.Array:
        encoded = self._encoder.encode(words.cast(pa.string()))
        ids = encoded.flatten().to_numpy().astype(f"<u{self._id_bytes}")
        end_offsets = np.cumsum(encoded.value_lengths().to_numpy()) * self._id_bytes
        return _build_binary_array(ids, end_offsets).cast(pa.binary())

    def _remember(
        self, words: pa.Array, ids: pa.Array, hashes: np.ndarray, slots: np.ndarray
    ):
        """Cache short words. When full, evict the newest, as frequent words tend to occur early."""
        cacheable = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        indices = len(self.words) + np.arange(cacheable.sum())
        self._hashes = np.insert(self._hashes, slots[cacheable], hashes[cacheable])
        self._places = np.insert(self._places, slots[cacheable], indices)
        self.words = pa.concat_arrays([self.words, words.filter(cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(cacheable)])
        if len(self.words) > self._most_words:
            size = self._most_words * 7 // 8
            keep_mask = self._places < size
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
            self.words, self._ids = self.words[:size], self._ids[:size]


_get_word_id_cache = kept_while_used(_WordIdCache)


def _pack(ids: list[int], id_bytes: int) -> bytes:
    return array("H" if id_bytes == 2 else "I", ids).tobytes()


def _build_binary_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting the bytes of ``data`` at ``end_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.r_[0, end_offsets].astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)


def _separate_punctuation(texts: pa.Array, punctuation: bytes) -> pa.Array:
    """Insert spaces between letters and punctuation so ``so,`` and ``(so)`` share a cache entry."""
    letters = string.ascii_letters.encode()
    class_table = bytes(
        (byte in letters) + 2 * (byte in punctuation) for byte in range(256)
    )
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[:-1] + byte_classes[1:] == 3) + 1
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    spaced = np.insert(np.frombuffer(data, np.uint8), boundaries, ord(" "))
    return _build_binary_array(
        spaced, end_offsets + np.searchsorted(boundaries, end_offsets)
    )


def _encode_to_bytes(
    texts: pa.Array, tokenizer: str, id_bytes: int, end_id: int, most_words: int
) -> list[bytes]:
    """Return serialized token ids per text, tokenizing each distinct word once where possible."""
    end_token = _pack([end_id], id_bytes)
    if family(tokenizer) != "words":
        encoded = encode_texts(load_tokenizer(tokenizer), texts.to_pylist())
        return [_pack(ids, id_bytes) + end_token for ids in encoded]
    words = split_words(_separate_punctuation(texts, parting_marks(tokenizer)), None)
    word_ids = (
        _get_word_id_cache(tokenizer, id_bytes, most_words)
        .ids_of(words.vocabulary)
        .take(words.codes)
    )
    joined = pc.binary_join(build_list_array(word_ids, words.counts), b"")
    return [ids + end_token for ids in joined.to_pylist()]


def _train_dictionary(texts: DataFrame, encode, size: int, sample_docs: int) -> bytes:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"ids": pa.array(encode(batch["text"]), pa.binary())})

    doc_hash = xxhash64("doc_id")
    n_buckets = max(1, texts.count() // (2 * sample_docs))
    sample_df = (
        texts.where(pmod(doc_hash, n_buckets) == 0)
        .select(
            doc_hash.alias("lot"), left("text", lit(_SAMPLE_CHARACTERS)).alias("text")
        )
        .orderBy("lot", "text")
        .limit(sample_docs)
    )
    samples = map_batches(sample_df, encode_batches, "ids binary").collect()
    samples = [bytes(row.ids) for row in samples]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can be any bytes.
        return (bytes(8) + b"".join(samples))[:size]


def _write_file(
    batches: Batches,
    folder: str,
    encode,
    dictionary: bytes,
    level: int,
    id_bytes: int,
    slice_bytes: int,
) -> Batches:
    slices = split_batches(batches, slice_bytes)
    if (first_batch := next(slices, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filesystem, path = resolve_filesystem(folder)
    filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    offset = token_offset = 0
    with filesystem.open_output_stream(
        f"{path}/{filename}", None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_batch], slices):
            entries = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                length, n_tokens = (
                    file.write(compressor.compress(ids)),
                    len(ids) // id_bytes,
                )
                entries.append(
                    (doc_id, filename, offset, length, n_tokens, token_offset)
                )
                offset, token_offset = offset + length, token_offset + n_tokens
            yield rows_to_batch(entries, _INDEX_ARROW_SCHEMA)


def _compute_file_offsets(index: DataFrame) -> DataFrame:
    """Compute each file's ``doc_id`` range and token offset within the corpus.

    File names start with the partition id, so sorting by name preserves document order.
    """
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("tokens"),
    )
    running_total = F.sum("tokens").over(Window.orderBy("file"))
    return files.withColumn("file_start", running_total - col("tokens")).drop("tokens")


def _read_frames(
    batches: Batches, folder: str, dictionary: bytes, id_bytes: int, packed: bool
) -> Batches:
    def iter_documents() -> Iterator[tuple[int, int, np.ndarray]]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        filesystem, path = resolve_filesystem(folder)
        for filename, entries in groupby(
            iter_rows(batches), key=lambda entry: entry[0]
        ):
            with filesystem.open_input_file(f"{path}/{filename}") as file:
                for run in _group_contiguous_entries(entries):
                    base = run[0][3]
                    frames = memoryview(
                        file.read_at(run[-1][3] + run[-1][4] - base, base)
                    )
                    for _, doc_id, start, offset, length in run:
                        ids = decompressor.decompress(frames[offset - base :][:length])
                        yield doc_id, start, np.frombuffer(ids, f"<u{id_bytes}").astype(
                            "<u4"
                        )

    pending, pending_tokens = [], 0
    for document in iter_documents():
        pending.append(document)
        pending_tokens += len(document[2]) + 64
        if pending_tokens > _READ_BATCH_TOKENS:
            yield _build_token_batch(pending, packed)
            pending, pending_tokens = [], 0
    if pending:
        yield _build_token_batch(pending, packed)


def _group_contiguous_entries(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Group index entries with contiguous frames so that each group needs only one range read."""
    run: list[tuple] = []
    for entry in entries:
        if run and (
            entry[3] != run[-1][3] + run[-1][4] or entry[3] - run[0][3] > 1 << 20
        ):
            yield run
            run = []
        run.append(entry)
    yield run


def _build_token_batch(documents: list[tuple], packed: bool) -> pa.RecordBatch:
    doc_ids, starts, token_arrays = zip(*documents)
    lengths = np.array([len(token_ids) for token_ids in token_arrays], np.int64)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "n_tokens": lengths,
            "ids": (
                pa.array(
                    [token_ids.tobytes() for token_ids in token_arrays], pa.binary()
                )
                if packed
                else build_list_array(
                    np.concatenate(token_arrays).view(np.int32), lengths
                )
            ),
        }
    )
