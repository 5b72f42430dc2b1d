"""URL allowlists and blocklists, matched in a single pass by a bit-parallel automaton.

Every rule is a glob over the canonical URL: a dot, the host and the path, normalised so that
equivalent URLs are identical. Each character of each glob is one bit of a long state vector.
Each input character shifts the vector by one and masks it (Shift-And; Baeza-Yates and Gonnet,
1992), and a star wildcard keeps its bit set. The cost per URL is its length times the number of
64-bit words in the vector, with no backtracking.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from tillhouse.llm.tasks import (
    Batches,
    cast_to_long,
    map_batches,
    iter_text_slices,
    sanitize_text,
)

ALLOW, BLOCK = "allow", "block"

_URL = "://([^/?#]*)([^?#]*)"
# Matches every URL that canonicalize_url would change, with few false positives.
_NON_CANONICAL_PATTERN = r"[%@:]|[^\x00-\x7f]|/[/.]|\./|^\.[^/]+$"
# Characters that are equivalent with and without percent-encoding (RFC 3986).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_STATE_WORDS = 1 << 18
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        escaped = re.sub(
            r"[*?\\]", r"\\\g<0>", f".{self.host.lower()}{self.path or '/'}"
        )
        return f"*{escaped}**"


@dataclass(frozen=True)
class GlobRule:
    """A verdict for the canonical URLs, such as ``.www.example.com/en/1``, that a glob matches.

    ``?`` is one character and ``*`` any number, other than ``/``. ``**`` is any text at all, and
    a backslash makes the next character plain.
    """

    verdict: str
    glob: str


class ShiftAndMatcher:
    """Finds the first of many globs that fully matches a text."""

    def __init__(self, globs: Sequence[str]):
        # Each state's incoming transition: a character, "" for "?", or None for a start state.
        transitions: list[str | None] = []
        self_loops: dict[int, str] = {}
        start_states, accept_states = [], []
        for glob in globs:
            start_states.append(len(transitions))
            transitions.append(None)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token in ("*", "**"):
                    self_loops[len(transitions) - 1] = max(
                        token, self_loops.get(len(transitions) - 1, "")
                    )
                else:
                    transitions.append("" if token == "?" else token[-1])
            accept_states.append(len(transitions) - 1)

        self.words = len(transitions) // 64 + 1
        self.ends = np.array(accept_states, np.int64)
        alphabet = sorted({"/", *filter(None, transitions)})
        self.alphabet = np.array([ord(char) for char in alphabet], np.uint32)
        self.start = self._mask(start_states)
        # One row per alphabet character, plus a final row for all other characters.
        states_by_char: dict[str | None, list[int]] = {
            char: [] for char in [*alphabet, "", None]
        }
        for state, char in enumerate(transitions):
            states_by_char[char].append(state)
        self.enter = np.stack(
            [self._mask(states_by_char[char]) for char in [*alphabet, ""]]
        )
        self.enter |= self._mask(states_by_char[""])
        self.stay = np.tile(self._mask(list(self_loops)), (len(alphabet) + 1, 1))
        slash_idx = alphabet.index("/")
        self.enter[slash_idx] = self._mask(states_by_char["/"])
        self.stay[slash_idx] = self._mask(
            [state for state, wildcard in self_loops.items() if wildcard == "**"]
        )

    def _mask(self, states: Sequence[int]) -> np.ndarray:
        bits = np.zeros(64 * self.words, bool)
        bits[list(states)] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        batch_size = max(1, _STATE_WORDS // max(self.words, len(self.ends)))
        results = [
            self._run(texts[i : i + batch_size])
            for i in range(0, len(texts), batch_size)
        ]
        return np.concatenate(results or [np.zeros(0, np.int64)])

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        candidates = np.minimum(
            np.searchsorted(self.alphabet, code_points), len(self.alphabet) - 1
        )
        chars = np.where(
            self.alphabet[candidates] == code_points, candidates, len(self.alphabet)
        )
        lengths = np.array([len(text) for text in texts])
        # Sort longest first so that the texts with input remaining always form a leading slice.
        order = np.argsort(-lengths)
        offsets = (np.cumsum(lengths) - lengths)[order]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        states = np.tile(self.start, (len(texts), 1))
        for position, count in enumerate(active_counts.tolist()):
            char = chars[offsets[:count] + position]
            state = states[:count]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP_BIT
            states[:count] = (shifted & self.enter[char]) | (state & self.stay[char])
        accepted = (
            states[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)
        ) & _ONE
        matches = np.empty(len(texts), np.int64)
        matches[order] = np.c_[accepted.astype(bool), np.ones(len(texts), bool)].argmax(
            1
        )
        return matches


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing ASCII."""
    host = regexp_extract(url, _URL, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(url, _URL, 2)


def canonicalize_url(raw_url: str) -> str:
    """Normalise ``.host/path`` so that equivalent forms of a URL cannot bypass a rule.

    The host is lower-cased and stripped of user info, port and trailing dots. Unreserved characters
    are percent-decoded; empty, ``.`` and ``..`` segments are resolved; an empty path becomes ``/``.
    """

    def normalize_escape(match: re.Match) -> str:
        char = chr(int(match[1], 16))
        return char if char in _UNRESERVED else match[0].upper()

    authority, *segments = re.sub(
        "%([0-9A-Fa-f]{2})", normalize_escape, raw_url[1:]
    ).split("/")
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2]).rstrip(".").lower()
    basename = segments.pop() if segments and segments[-1] not in (".", "..") else ""
    directories: list[str] = []
    for segment in segments:
        if segment == "..":
            del directories[-1:]
        elif segment not in ("", "."):
            directories.append(segment)
    return "/".join([f".{host}", *directories, basename])


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = (),
    default: str = ALLOW,
    *,
    sites_as_written: bool = False,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` per ``url``.

    The longest matching site rule applies and is reported in ``rule``; block rules win ties. If no
    site rule matches, the first matching glob applies and is reported in ``pattern``. If nothing
    matches, the verdict is ``default``. No shuffle is required.

    ``host`` and ``path`` are returned as extracted, while rules match the ``canonicalize_url``
    output. With ``sites_as_written``, site rules are first tried on the raw host and path. A site
    rule that matches only the canonical URL then still applies, but is reported as a glob.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Every
    input row produces one output row, including duplicates and null ids. Other columns are ignored,
    regardless of name. Empty input produces an empty result.
    """
    site_rules = sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rules = [*site_rules, *glob_rules]
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
    matcher = ShiftAndMatcher([rule.glob for rule in rules])
    # Lookup table order: site rules by name, then all rules as globs, then the no-match default.
    outcomes = {
        "rule": [rule.name for rule in site_rules] + [None] * (len(rules) + 1),
        "verdict": [rule.verdict for rule in (*site_rules, *rules)] + [default],
        "pattern": [None] * len(site_rules) + [rule.glob for rule in rules] + [None],
    }

    def get_outcome_indices(raw_urls: pa.Array) -> np.ndarray:
        urls = raw_urls.to_pylist()
        is_non_canonical = pc.match_substring_regex(raw_urls, _NON_CANONICAL_PATTERN)
        non_canonical_rows = pc.indices_nonzero(is_non_canonical).to_pylist()
        for i in non_canonical_rows:
            urls[i] = canonicalize_url(urls[i])
        matches = matcher.first_matches(urls)
        indices = np.where(
            matches < len(site_rules), matches, len(site_rules) + matches
        )
        if sites_as_written:
            raw_matches = matcher.first_matches(
                raw_urls.filter(is_non_canonical).to_pylist()
            )
            glob_indices = len(site_rules) + matches[non_canonical_rows]
            indices[non_canonical_rows] = np.where(
                raw_matches < len(site_rules), raw_matches, glob_indices
            )
        return indices

    def classify_batches(batches: Batches) -> Batches:
        columns = {
            name: pa.array(values, pa.string()) for name, values in outcomes.items()
        }
        for batch in batches:
            host, path = (batch[name].cast(pa.string()) for name in ("host", "path"))
            raw_urls = pc.binary_join_element_wise(".", host, path, "")
            for rows in iter_text_slices(raw_urls):
                indices = get_outcome_indices(raw_urls[rows])
                results = {
                    name: column.take(indices) for name, column in columns.items()
                }
                yield pa.record_batch(
                    dict(zip(batch.schema.names, batch[rows].columns)) | results
                )

    url = col("url")
    url_parts = pages.select(cast_to_long("page_id"), sanitize_text("url")).select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    schema = "page_id long, host string, path string, rule string, verdict string, pattern string"
    return map_batches(url_parts, classify_batches, schema)
