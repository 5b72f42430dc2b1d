"""Tokenize conversations and build a loss mask over the assistant turns.

Each conversation is rendered in full and encoded once, keeping each token's character offsets.
The spans of the turns to train on are then located in those offsets by binary search. Template
markers are special tokens, so no token crosses the boundary of a turn's text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, isnull, length, when
from tokenizers import Tokenizer

from tillhouse.llm.steps import broadcast_or_shuffle, settle
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches,
    cast_to_long,
    map_batches,
    iter_rows,
    sanitize_text,
)
from tillhouse.llm.vocabularies import load_tokenizer, get_special_tokens

Turn = tuple[str, str]

_BATCH_CHARACTERS = 1 << 20
# Approximate number of characters that the template markers add to each turn.
_TURN_OVERHEAD_CHARACTERS = 16
_PIECE_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "piece": pa.int64(),
    "n_turns": pa.int64(),
}
_PIECE_DDL = "conv_id long, part long, piece long, n_turns long"
_FORMATTED_SCHEMA = pa.schema(
    _PIECE_FIELDS
    | {
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_SCHEMA = pa.schema(
    _PIECE_FIELDS
    | {
        "transcript": pa.string(),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Template:
    """Chat template: each turn is ``opening``, role, ``separator``, text, ``closing``, newline.

    Roles and texts are escaped by doubling backslashes and inserting ``\\!`` after the first
    character of each control string. This is reversible and prevents text from being interpreted
    as a marker or special token.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        if len(set(self.markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self.markers
        ):
            raise ValueError(
                "markers must differ, and each be a name in angle brackets"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing

    def render(
        self, turns: Iterable[Turn], special_tokens: Sequence[str] = ()
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the character span of each turn's text."""
        control_pattern = "|".join(map(re.escape, (*self.markers, *special_tokens)))
        control_regex = re.compile(f"(?={control_pattern}).", re.DOTALL)

        def escape(text: str) -> str:
            return control_regex.sub(r"\g<0>\\!", text.replace("\\", "\\\\"))

        rendered, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{escape(role)}{self.separator}"
            body = escape(text)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered.append(f"{header}{body}{self.closing}\n")
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text produced by ``render`` back into the original turns."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in rendered.split(f"{self.closing}\n")
        )
        parts = (turn.partition(self.separator) for turn in turns if turn)
        return [(unescape(role), unescape(text)) for role, _, text in parts]


def unescape(text: str) -> str:
    return re.sub(r"\\(?:(\\)|!)", r"\1", text)


def loss_mask(
    token_spans: np.ndarray, loss_spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Flag tokens overlapping a loss span. Both inputs are sorted (start, end) character offsets."""
    starts, ends = (
        np.array([s for s in loss_spans if s[0] < s[1]], np.int64).reshape(-1, 2).T
    )
    deltas = np.zeros(len(token_spans) + 1, np.int32)
    np.add.at(deltas, np.searchsorted(token_spans[:, 1], starts, "right"), 1)
    np.add.at(deltas, np.searchsorted(token_spans[:, 0], ends, "left"), -1)
    return np.cumsum(deltas[:-1]) > 0


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    template: Template = Template(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
    piece_characters: int = 1 << 19,
) -> DataFrame:
    """Apply the chat template, tokenize each conversation and build its loss mask.

    Returns ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text``, ``input_ids`` and
    ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokenizer`` is the path to a
    ``.json`` file. A conversation of up to ``piece_characters`` produces one row, regardless of its
    turn numbers. Longer ones are distributed across tasks in parts of ``part_turns`` turn numbers,
    with a new piece starting after ``piece_characters`` characters. Concatenating the rows by
    ``part`` (nulls last) and ``piece`` reproduces the unsplit result.

    Null roles and texts are treated as empty. Null turn numbers sort last, with ties broken by role
    and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. A turn's text is never split or truncated. Other columns are ignored. Empty input
    produces an empty result.
    """
    turns = turns.select(
        cast_to_long("conv_id"), "turn", sanitize_text("role"), sanitize_text()
    )
    size = F.sum(
        length("role").cast("long") + length("text") + _TURN_OVERHEAD_CHARACTERS
    )
    sizes = turns.groupBy(col("conv_id").alias("huge_id")).agg(size.alias("size"))
    oversized = settle(sizes.where(col("size") > piece_characters))
    join_condition = col("conv_id").eqNullSafe(col("huge_id"))
    part = when(isnull("size"), 0).otherwise(floor(col("turn") / part_turns))
    sorted_turns = (
        turns.join(
            broadcast_or_shuffle(oversized, 96 * oversized.count()),
            join_condition,
            "left",
        )
        .select("conv_id", part.alias("part"), "turn", "role", "text")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", asc_nulls_last("turn"), "role", "text")
        .drop("turn")
    )

    def format_batches(batches: Batches) -> Batches:
        buffer, buffered_characters = [], 0
        for piece_key, piece_turns in _split_into_pieces(
            iter_rows(batches), piece_characters
        ):
            encoder = load_tokenizer(tokenizer, template.markers)
            text, spans = template.render(piece_turns, get_special_tokens(encoder))
            loss_spans = [
                span for span, turn in zip(spans, piece_turns) if turn[0] in loss_roles
            ]
            buffer.append(
                (
                    *piece_key,
                    len(piece_turns),
                    text,
                    *_encode(encoder, text, loss_spans),
                )
            )
            buffered_characters += len(text)
            if buffered_characters > _BATCH_CHARACTERS:
                yield rows_to_batch(buffer, _FORMATTED_SCHEMA)
                buffer, buffered_characters = [], 0
        yield rows_to_batch(buffer, _FORMATTED_SCHEMA)

    schema = (
        f"{_PIECE_DDL}, text string, input_ids array<int>, loss_mask array<boolean>"
    )
    return map_batches(sorted_turns, format_batches, schema)


def conversation_digests(
    formatted: DataFrame, tokenizer: str, template: Template = Template()
) -> DataFrame:
    """Decode formatted conversations and compute checksums for validation against the source.

    Returns one row per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over role, newline, text,
    newline for each turn) as parsed from the text; ``loss_chars`` and ``loss_sha256`` of the
    decoded, unescaped tokens selected by the loss mask; and ``formatted_chars``. Digests are
    updated incrementally, one piece at a time, in constant memory.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BATCH_CHARACTERS):
            decode = load_tokenizer(tokenizer, template.markers).decode
            rows = []
            text_rows = iter_rows([batch.select(["conv_id", "part", "piece", "text"])])
            for (*piece_key, text), ids, mask in zip(
                text_rows, batch["input_ids"], batch["loss_mask"]
            ):
                turns = template.parse(text)
                transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
                loss_ids = ids.values.filter(mask.values).to_numpy().tolist()
                loss_text = unescape(decode(loss_ids, skip_special_tokens=False))
                rows.append((*piece_key, len(turns), transcript, loss_text, len(text)))
            yield rows_to_batch(rows, _DECODED_SCHEMA)

    pieces = map_batches(
        formatted.select(*_FORMATTED_SCHEMA.names),
        decode_batches,
        f"{_PIECE_DDL}, transcript string, loss_text string, formatted_chars long",
    )
    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "piece"
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return map_batches(sorted_pieces, _compute_digests, schema)


def _split_into_pieces(
    rows: Iterator[tuple], max_characters: int
) -> Iterator[tuple[tuple, list[Turn]]]:
    for (conv_id, part), part_rows in groupby(rows, key=lambda row: row[:2]):
        piece, turns, num_characters = 0, [], 0
        for _, _, role, text in part_rows:
            if num_characters >= max_characters:
                yield (conv_id, part, piece), turns
                piece, turns, num_characters = piece + 1, [], 0
            turns.append((role, text))
            num_characters += len(role) + len(text) + _TURN_OVERHEAD_CHARACTERS
        yield (conv_id, part, piece), turns


def _encode(
    tokenizer: Tokenizer, text: str, loss_spans: list
) -> tuple[np.ndarray, np.ndarray]:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(
        -1, 2
    )
    return np.array(encoding.ids, np.int32), loss_mask(offsets, loss_spans)


def _compute_digests(batches: Batches) -> Batches:
    buffer = []
    for conv_id, pieces in groupby(iter_rows(batches), key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(3, np.int64)
        for *_, n_turns, transcript, loss_text, formatted_chars in pieces:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            totals += n_turns, len(loss_text), formatted_chars
        n_turns, loss_chars, formatted_chars = totals.tolist()
        buffer.append(
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
        )
        if len(buffer) == 4096:
            yield rows_to_batch(buffer, _DIGEST_SCHEMA)
            buffer = []
    yield rows_to_batch(buffer, _DIGEST_SCHEMA)
