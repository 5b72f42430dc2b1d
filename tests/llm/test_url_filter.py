"""URL filter tests. The Shift-And matcher is checked against per-glob regexes. URLs are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from corpora import table, with_conflicting_columns
from hypothesis import given, settings
from hypothesis import strategies as st
from support import collect_sorted_tuples

from tillhouse.llm.queries import SITE_RULES, SPAM_RULES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    ShiftAndMatcher,
    SiteRule,
    canonicalize_url,
    classify_urls,
)

PAGE_TYPES = {"page_id": pa.int64(), "url": pa.string()}
GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]", "\\*": r"\*"}
GLOB_STRATEGY = st.lists(st.sampled_from([*"ab/é", *GLOB_TO_REGEX]), max_size=6).map(
    "".join
)


def matches(glob: str, text: str) -> bool:
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return bool(
        re.fullmatch(
            "".join(GLOB_TO_REGEX.get(token, token) for token in tokens),
            text,
            re.DOTALL,
        )
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 130),
    st.lists(GLOB_STRATEGY, max_size=25),
    st.lists(st.text("ab/é*😀", max_size=7)),
)
def test_first_match_agrees_with_regex_at_any_state_bit_offset(padding, globs, texts):
    globs = ["z" * padding + "z", *globs]
    expected = [
        [*(matches(glob, text) for glob in globs), True].index(True) for text in texts
    ]
    assert ShiftAndMatcher(globs).first_matches(texts).tolist() == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "s://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, BLOCK),
        "http://example.com/./en/": ("example.com", "/./en/", "com/", ALLOW),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", BLOCK),
        "http://É.org/a.net/fr/://b": ("É.org", "/a.net/fr/://b", None, ALLOW),
        "http://casino.org": ("casino.org", "", None, BLOCK),
        "http://casino.com/": ("casino.com", "/", "com/", ALLOW),
        f"http://a.org/{'b' * 20_000}.exe": (
            "a.org",
            f"/{'b' * 20_000}.exe",
            None,
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(table(spark, PAGE_TYPES, enumerate(cases)))
    classified_df = classify_urls(
        pages, SITE_RULES, SPAM_RULES, sites_as_written=True
    ).drop("pattern")
    assert collect_sorted_tuples(classified_df) == [
        (page_id, *row) for page_id, row in enumerate(cases.values())
    ]


@pytest.mark.parametrize(
    ("written", "canonical"),
    [
        (".user:pw@É.org.:8080", ".é.org/"),
        (".[::1]:80/a:1/b@c", ".[::1]/a:1/b@c"),
        (".%41.org/%7e%2f%zz%2525", ".a.org/~%2F%zz%2525"),
        (".a.org/../b//c/./d/%2E%2e/.e", ".a.org/b/c/.e"),
        (".a.org/b/c/..", ".a.org/b/"),
    ],
)
def test_canonicalizes_urls(written, canonical):
    assert canonicalize_url(written) == canonicalize_url(canonical) == canonical


def test_non_canonical_urls_cannot_bypass_rules(spark):
    hosts = (
        "example.com",
        "Example.com.",
        "www.example.com@example.com:443",
        "%65xample.com",
    )
    paths = ("/en/", "//en/a", "/./en/", "/de/../en/", "/%65n/", "/en/a/..")
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    pages = table(
        spark,
        PAGE_TYPES,
        enumerate([*urls, "a://b.org/c.%65xe", "a://example.com/en/../"]),
    )
    assert collect_sorted_tuples(
        classify_urls(pages, SITE_RULES, SPAM_RULES), "page_id", "rule", "verdict"
    ) == [
        *[(page_id, "example.com/en/", BLOCK) for page_id in range(len(urls))],
        *[(len(urls), None, BLOCK), (len(urls) + 1, "com/", ALLOW)],
    ]


def test_ties_resolve_to_block_and_duplicate_rows_are_preserved(spark):
    pages = table(spark, PAGE_TYPES, [(None, "a://x/*/")] * 2 + [(1, "a://x/y/")])
    rules = [SiteRule(ALLOW, "x", "/*/"), SiteRule(BLOCK, "x", "/*/")]
    assert collect_sorted_tuples(classify_urls(pages, rules), "page_id", "verdict") == [
        (1, ALLOW),
        (None, BLOCK),
        (None, BLOCK),
    ]


def test_empty_input_and_empty_rules(spark):
    assert classify_urls(table(spark, PAGE_TYPES, []), SITE_RULES).count() == 0
    classified_df = classify_urls(
        table(spark, PAGE_TYPES, [(1, "a://b/")]), [], default=BLOCK
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, BLOCK)]
