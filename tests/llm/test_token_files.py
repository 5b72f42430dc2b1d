"""Tests that IDs read from token files match running the tokenizer library on each full text."""

from __future__ import annotations

import cProfile
import hashlib
import json
import pstats
import random
import string
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from corpora import EDGE_CASE_TEXTS, documents, generate_text
from pyspark.sql.functions import col
from support import settings_of, collect_sorted_tuples
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

from tillhouse.llm import queries, token_files
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.vocabularies import resolve_tokenizer_path

WORDS = resolve_tokenizer_path("word_bpe_49k.json")
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(
    tokenizer: str, texts: list, end_id: int = 2
) -> list[list[int]]:
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    return [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(("tokenizer", "end_id"), [(WORDS, 2), (BYTES, 70_000)])
def test_round_trip_across_multiple_files(spark, tmp_path, tokenizer, end_id):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 30) for _ in range(300)),
    ]
    rows = [(3 * n - 20, text) for n, text in enumerate(texts)]
    rng.shuffle(rows)
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(documents(spark, rows), str(tmp_path), tokenizer, end_id)
    assert len(list(tmp_path.glob("data/*.bin"))) > 1
    token_ids = reference_token_ids(tokenizer, texts, end_id)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (3 * n - 20, offset, len(ids), ids)
        for n, (offset, ids) in enumerate(zip(offsets, token_ids))
    ]
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected
    filtered_df = read_token_files(
        spark, str(tmp_path), col("doc_id").isin(-20, 100, 103, 700)
    )
    assert collect_sorted_tuples(filtered_df) == [
        row for row in expected if row[0] in (-20, 100, 103, 700)
    ]


def test_document_decodes_from_only_its_frame_and_the_dictionary(spark, tmp_path):
    rng = random.Random(3)
    texts = [generate_text(rng, 25, vocabulary=200) for _ in range(1500)]
    metadata = write_token_files(
        documents(spark, enumerate(texts)), str(tmp_path), WORDS, 2
    )
    dictionary = (tmp_path / f"{metadata.dictionary_sha256}.dict").read_bytes()
    assert hashlib.sha256(dictionary).hexdigest() == metadata.dictionary_sha256
    index = pq.read_table(tmp_path / "index").sort_by("doc_id").to_pylist()
    frame = (tmp_path / "data" / index[77]["file"]).read_bytes()[index[77]["offset"] :]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame[: index[77]["length"]])
    token_ids = reference_token_ids(WORDS, texts)
    assert np.frombuffer(decompressed, "<u2").tolist() == token_ids[77]
    size_without_dict = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for ids in token_ids
    )
    assert sum(entry["length"] for entry in index) < 0.8 * size_without_dict

    # Simulate an orphan file from a failed task attempt, then a corrupted dictionary.
    (tmp_path / "data" / "00000000-lost.bin").write_bytes(b"half a frame")
    assert read_token_files(spark, str(tmp_path)).count() == len(texts)
    (tmp_path / f"{metadata.dictionary_sha256}.dict").write_bytes(
        dictionary[:-1] + b"?"
    )
    with pytest.raises(Exception, match="hash|Checksum"):
        read_token_files(spark, str(tmp_path))


def test_sorts_null_ids_first_and_preserves_duplicates(spark):
    rows = [(5, "b"), (5, "a b"), (None, "c"), (5, "b"), (1, None)]
    token_ids = reference_token_ids(WORDS, ["c", None, "a b", "b", "b"])
    digests = collect_sorted_tuples(
        queries.round_trip_token_digests(spark, documents(spark, rows))
    )
    assert sorted(digests, key=lambda row: row[1]) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, offset, ids in zip((None, 1, 5, 5, 5), (0, 2, 3, 6, 8), token_ids)
    ]


def test_word_cache_eviction_does_not_change_token_ids():
    rng = random.Random(4)
    for _ in range(5):
        texts = [generate_text(rng, 60), "y" * 100]
        encoded = token_files._encode_to_bytes(
            pa.array(texts), WORDS, 2, 2, most_words=16
        )
        assert [
            np.frombuffer(ids, "<u2").tolist() for ids in encoded
        ] == reference_token_ids(WORDS, texts)
        assert len(token_files._get_word_id_cache(WORDS, 2, 16).words) <= 16


def test_uncached_words_are_encoded_without_per_word_python_calls():
    texts = [
        " ".join(f"Word{n}," for n in range(start, start + 500))
        for start in range(0, 20_000, 500)
    ]
    token_files._encode_to_bytes(pa.array(["loaded"]), WORDS, 2, 2, most_words=50_000)
    with cProfile.Profile() as profile:
        encoded = token_files._encode_to_bytes(
            pa.array(texts), WORDS, 2, 2, most_words=50_000
        )
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded
    ] == reference_token_ids(WORDS, texts)
    assert pstats.Stats(profile).total_calls < 20_000 // 4


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_preserves_order_of_cached_uncached_and_zero_token_words(id_bytes):
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    for texts in (
        [""],
        ["\u00a0"],
        edge_cases,
        edge_cases[::-1],
        ["\u2003 one \u00a0\u00a0 fresh \x85"],
    ):
        encoded = token_files._encode_to_bytes(
            pa.array(texts), WORDS, id_bytes, 2, most_words=1000
        )
        token_ids = [np.frombuffer(ids, f"<u{id_bytes}").tolist() for ids in encoded]
        assert token_ids == reference_token_ids(WORDS, texts)


def test_punctuation_is_cached_separately_from_words():
    texts = ['so so, so. (so) "so" so-so']
    encoded = token_files._encode_to_bytes(pa.array(texts), WORDS, 2, 2, most_words=64)
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded
    ] == reference_token_ids(WORDS, texts)
    cached_words = token_files._get_word_id_cache(WORDS, 2, 64).words.to_pylist()
    assert sorted(cached_words) == [b'"', b"(", b")", b",", b"-", b".", b"so"]


@pytest.mark.parametrize(
    "change", [None, "Whitespace", "WhitespaceSplit", "NFD", "added"]
)
def test_splits_texts_only_at_tokenizer_boundaries(tmp_path, change):
    hf_tokenizer = Tokenizer.from_file(WORDS)
    path = str(tmp_path / "tokenizer.json")
    if change in ("Whitespace", "WhitespaceSplit"):
        hf_tokenizer.pre_tokenizer = getattr(pre_tokenizers, change)()
    if change == "NFD":
        hf_tokenizer.normalizer = normalizers.NFD()
    if change == "added":
        hf_tokenizer.add_special_tokens(["[end]"])
        hf_tokenizer.add_tokens(["a\u037e", "sd", AddedToken("tt", single_word=True)])
    hf_tokenizer.save(path)
    fragments = [
        *string.punctuation,
        *"astdJ7 \n\x1c\xa0éÿßİ漢\u0301\u030c\u0338\u037e" * 3,
    ]
    fragments += ["'s", "'RE", "'ll", "[end]", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    encoded = token_files._encode_to_bytes(
        pa.array(["skipped", *texts])[1:], path, 2, 2, most_words=1000
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded
    ] == reference_token_ids(path, texts)


def test_vocabulary_with_non_contiguous_ids(tmp_path):
    hf_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    hf_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    config = json.loads(hf_tokenizer.to_str())
    path = tmp_path / "gaps.json"
    config["model"]["vocab"] = {"?": 0, "a": 3, "b": 4, "c": 5}
    path.write_text(json.dumps(config))
    encoded = token_files._encode_to_bytes(
        pa.array(["a b,c", "b d"]), str(path), 2, 2, most_words=16
    )
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        [3, 4, 0, 5, 2],
        [4, 0, 2],
    ]


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORDS, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), WORDS, 2)
