"""Load public tokenizer files in Spark tasks and split text at pre-token boundaries.

A tokenizer encodes each pre-token independently. If a text is split only between pre-tokens, the
pieces encode to the same ids as the full text, and repeated pieces need to be encoded only once.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.tasks import kept_while_used, build_list_array

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of lower-casing BPE tokenizers with end-of-word suffixes. Discards whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# ASCII letters and accented Latin-1 letters.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# The symbol SentencePiece uses for a space, in both its output and its input.
_SENTENCEPIECE_SPACE = "\u2581"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return a path in ``folder`` (default ``$TOKENIZER_DIR``). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


@kept_while_used
def load_tokenizer(path: str, markers: tuple[str, ...] = ()) -> Tokenizer:
    """Load a tokenizer without truncation or padding, adding ``markers`` as special tokens."""
    # Spark gives each task one core, but the library would start one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(markers))
    return tokenizer


def get_max_token_id(path: str) -> int:
    """Return the maximum token id of a ``.json`` tokenizer.

    Bypasses the cache to avoid holding 50 MB in a process that does no encoding.
    """
    return Tokenizer.from_file(path).get_vocab_size() - 1


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    """Return the token ids of each text, without adding special tokens."""
    ids = []
    for start in range(0, len(texts), 1024):
        encoded = tokenizer.encode_batch_fast(
            texts[start : start + 1024], add_special_tokens=False
        )
        ids.extend(encoding.ids for encoding in encoded)
    return ids


class WordEncoder:
    """Batch-encodes words with a tokenizer that drops whitespace.

    Call overhead dominates for short texts, so many words are concatenated into one text. Offsets
    are expensive to track, so word boundaries are recovered from the ids: Latin-letter words end in
    an end-of-word token, and all other words are delimited by a special newline token.
    """

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path, ("\n",))
        self._word_ends = _word_ends(self._tokenizer)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        is_latin = pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+$")
        use_word_ends = is_latin.to_numpy(zero_copy_only=False) & (
            len(self._word_ends) > 0
        )
        word_array = words.to_numpy(zero_copy_only=False)
        encoded = [
            self._by_word_ends(word_array[use_word_ends]),
            self._by_breaks(word_array[~use_word_ends]),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~use_word_ends, kind="stable"))
        )

    def _by_word_ends(self, words: np.ndarray) -> pa.ListArray:
        ids = self._in_a_row(words, " ")
        end_positions = np.flatnonzero(np.isin(ids, self._word_ends))
        # Every word ends in an end-of-word token, so equal counts mean exactly one per word.
        if len(end_positions) != len(words):
            return self._by_breaks(words)
        return build_list_array(ids, np.diff(end_positions, prepend=-1))

    def _by_breaks(self, words: np.ndarray) -> pa.ListArray:
        ids = self._in_a_row(words, "\n")
        is_newline = ids == self._tokenizer.token_to_id("\n")
        # If vocabulary ids are not contiguous, the newline's id may collide with another token's.
        if is_newline.sum() != len(words):
            return pa.array(
                encode_texts(self._tokenizer, list(words)), pa.list_(pa.uint32())
            )
        return build_list_array(
            ids[~is_newline], np.diff(np.flatnonzero(is_newline), prepend=-1) - 1
        )

    def _in_a_row(self, words: np.ndarray, delimiter: str) -> np.ndarray:
        texts = (
            delimiter.join(words[i : i + 256]) + delimiter
            for i in range(0, len(words), 256)
        )
        encoded = (encode_texts(self._tokenizer, [text])[0] for text in texts)
        return np.fromiter(chain.from_iterable(encoded), np.uint32)


def _word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Return end-of-word token ids, or an empty array if Latin-letter words may not end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab() if suffix else {}
    end_ids = {
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    }
    probes = encode_texts(
        tokenizer, [letter * n for letter in _LATIN_LETTERS for n in (1, 2)]
    )
    is_reliable = all(ids and ids[-1] in end_ids for ids in probes) and all(
        any(char.isascii() and not char.isalpha() for char in special_token)
        for special_token in get_special_tokens(tokenizer)
    )
    return np.array(list(end_ids) if is_reliable else [], np.uint32)


def _get_pipeline_stages(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


@lru_cache(maxsize=4)
def family(path: str) -> str:
    """Return ``bytes`` (plain byte-level BPE), ``words`` (drops whitespace) or ``other``."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    normalizers = _get_pipeline_stages(config["normalizer"], "normalizers")
    first, *rest = _get_pipeline_stages(config["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    if any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(f"[{_WHITESPACE_CHARS}]", token["content"])
        for token in config["added_tokens"]
    ):
        return "other"
    if first.get("type") == "ByteLevel" and first.get("use_regex", True):
        return "other" if normalizers or rest or first["add_prefix_space"] else "bytes"
    drops_whitespace = first.get("type") in ("Whitespace", "WhitespaceSplit") or (
        (first.get("pattern"), first.get("behavior"), first.get("invert"))
        == ({"Regex": _WORD_PATTERN}, "Removed", True)
    )
    is_wordwise = all(stage in _WORDWISE_NORMALIZERS for stage in normalizers)
    is_wordwise &= all(stage["type"] == "ByteLevel" for stage in rest)
    return "words" if drops_whitespace and is_wordwise else "other"


@lru_cache(maxsize=4)
def parting_marks(path: str) -> bytes:
    """Return the punctuation a ``words`` tokenizer never merges with an adjacent ASCII letter."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if (
        _get_pipeline_stages(config["pre_tokenizer"], "pretokenizers")[0]["type"]
        == "WhitespaceSplit"
    ):
        return b""
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    mergeable_chars = "'_" + unicodedata.normalize("NFD", added_token_chars)
    return "".join(
        char for char in string.punctuation if char not in mergeable_chars
    ).encode()


def _build_byte_level_splitter(
    special_tokens: Sequence[str],
) -> Callable[[str], list[str]]:
    """Build a function that splits text into byte-level BPE pre-tokens.

    Regex engines disagree on recently added characters, so the library's pattern is applied only to
    those whose category has not changed since Unicode 3.2. Text containing any other character or a
    special token is split just before whitespace, which is always a pre-token boundary.
    """
    stable_chars = defaultdict(list)
    for char in map(chr, range(0x10000)):
        category = unicodedata.ucd_3_2_0.category(char)
        if (
            category not in ("Cn", "Cs")
            and category[0] == unicodedata.category(char)[0]
        ):
            stable_chars[category[0]].append(re.escape(char))
    letter = "".join(stable_chars["L"])
    number = "".join(stable_chars["N"])
    space = _WHITESPACE_CHARS
    exact_pattern = re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
    fallback_pattern = re.compile(f"[{space}]*+[^{space}]+|[{space}]+")
    stable_pattern = re.compile(f"[{''.join(map(''.join, stable_chars.values()))}]*")

    def split(text: str) -> list[str]:
        use_exact = stable_pattern.fullmatch(text) and not any(
            token in text for token in special_tokens
        )
        return (exact_pattern if use_exact else fallback_pattern).findall(text)

    return split


@lru_cache(maxsize=4)
def _supports_per_word_encoding(path: str) -> bool:
    """Check whether a SentencePiece model can encode each word separately, with its leading spaces.

    This holds for BPE models, whose scores are ranks, if normalisation only prepends a space and no
    piece spans a word and the following space.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = list(range(len(model)))
    probe = " A\u030a  \ufb01\t\n\xa0 "
    return (
        model.normalize(probe) == f" {probe}".replace(" ", _SENTENCEPIECE_SPACE)
        and all(score.is_integer() for score in model.get_score(ids))
        and not re.search(
            f"[^ {_SENTENCEPIECE_SPACE}]{_SENTENCEPIECE_SPACE}",
            " ".join(model.id_to_piece(ids)),
        )
    )


@lru_cache(maxsize=4)
def pre_token_splitter(path: str) -> Callable[[str], list[str]]:
    """Return a function that splits a text into pieces while preserving its total token count.

    For unrecognised tokenizers, the whole text is returned as a single piece.
    """
    if path.endswith(".json") and family(path) == "bytes":
        return _build_byte_level_splitter(get_special_tokens(load_tokenizer(path)))
    if path.endswith(".json") and family(path) == "words":
        return re.compile("[^\t-\r ]+").findall
    if path.endswith(".model") and _supports_per_word_encoding(path):
        word_pattern = re.compile(
            f"[ {_SENTENCEPIECE_SPACE}]+[^ {_SENTENCEPIECE_SPACE}]*"
        )
        return lambda text: word_pattern.findall(f" {text}") if text else []
    return lambda text: [text] if text else []


@lru_cache(maxsize=4)
def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Return a function that counts the tokens in each pre-token.

    Uses ``sentencepiece`` for ``.model`` files and ``tokenizers`` otherwise.
    """
    if path.endswith(".model"):
        encode = partial(SentencePieceProcessor(model_file=path).encode, num_threads=1)
        if _supports_per_word_encoding(path):
            # The model restores the leading space unless the input is empty; count that case as 1.
            return lambda words: [
                len(ids) or 1 for ids in encode([word[1:] for word in words])
            ]
        return lambda texts: list(map(len, encode(texts)))
    tokenizer = load_tokenizer(path)
    return lambda texts: list(map(len, encode_texts(tokenizer, texts)))
