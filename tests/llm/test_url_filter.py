"""Tests for URL rules and block propagation across aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise
from urllib.parse import urlsplit

from snapweave.llm import jobs
from snapweave.llm.url_filter import extract_aliases, classify_urls
from tests.compare import collect_sorted
from tests.llm import corpus
from tests.tables import make_df

RULES = [(rule["host"], rule["path"], rule["action"]) for rule in jobs.URL_RULES]


def _judged(spark, urls, aliases=(), rules=RULES) -> list[dict]:
    pages_df = make_df(spark, "page_id int, url string", list(enumerate(urls)))
    verdicts_df = classify_urls(
        corpus.with_conflicting_columns(pages_df, "host", "rule", "node"),
        make_df(spark, "host string, path string, action string", rules),
        make_df(spark, "url string, target string", list(aliases)),
    )
    return corpus.collect_records(verdicts_df.orderBy("page_id"))


def test_rules_handle_edge_case_urls(either_spark):
    long_host = "a." * 20_000 + "com"
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x#://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        (f"http://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*RULES, *RULES, ("tie.test", None, "block"), ("TIE.test", "", "allow")]
    verdicts = _judged(
        either_spark, [case[0] for case in cases], rules=[*rules, (None, "", "block")]
    )
    columns = ["url", "host", "path", "rule", "verdict"]
    assert [tuple(row[name] for name in columns) for row in verdicts] == cases


def test_blocks_propagate_along_chains_unless_an_alias_is_allowed(strained_spark):
    blocked = "http://a.com/de/"
    also_blocked = "http://b.com/de/"
    allowed = "http://b.com/fr/"
    chain = [f"http://hop.test/{i}" for i in range(40)]
    aliases = [*pairwise([*chain, "HTTP://A.com/de/#top"]), (chain[5], chain[0])]
    aliases += [(f"http://spoke.test/{i}", chain[9]) for i in range(40)]
    aliases += [
        (also_blocked, "http://between.test/"),
        ("http://between.test/", allowed),
    ]
    aliases += [
        ("http://free.test/", "http://free.test/x"),
        (None, blocked),
        (blocked, "nowhere"),
    ]
    expected = {
        f"{chain[0]}#part": ("block", blocked),
        "http://spoke.test/3": ("block", blocked),
        f"{chain[0]}?other": ("allow", None),
        also_blocked: ("block", None),
        allowed: ("allow", None),
        "http://between.test/": ("allow", None),
        "http://free.test/": ("allow", None),
        "nowhere": ("allow", None),
        None: ("allow", None),
    }
    verdicts = _judged(strained_spark, expected, aliases)
    assert {
        row["url"]: (row["verdict"], row["blocked_by"]) for row in verdicts
    } == expected


def test_block_propagation_on_random_graph_matches_reference_implementation(spark):
    rng = random.Random(0)
    prefixes = rng.choices(["de", "fr", "xx"], [3, 1, 16], k=400)
    urls = [f"http://site{i}.com/{prefix}/" for i, prefix in enumerate(prefixes)]
    actions = dict(zip(urls, map({"de": "block", "fr": "allow"}.get, prefixes)))
    aliases = [tuple(rng.sample(urls, 2)) for _ in range(180)]
    components = {url: {url} for url in urls}
    for url, target in aliases:
        merged = components[url] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = {url: (actions[url] or "allow", None) for url in urls}
    for url in urls:
        if not actions[url] and {actions[alias] for alias in components[url]} == {
            None,
            "block",
        }:
            expected[url] = "block", min(filter(actions.get, components[url]))
    assert sum(blocked_by is not None for _, blocked_by in expected.values()) > 20
    verdicts = _judged(spark, urls, aliases)
    assert {
        row["url"]: (row["verdict"], row["blocked_by"]) for row in verdicts
    } == expected


def test_extracts_aliases_from_html(spark):
    url = "http://site.test/dir/page"
    pages = [
        '<link rel="canonical" href="../a?x=1&amp;y=2"><link rel="stylesheet" href="canonical">',
        "<LINK href=//other.test/b REL='alternate Canonical'>",
        """<meta content="0; URL='c'" http-equiv="Refresh"><meta http-equiv=refresh content=30>""",
        '<!-- <link rel=canonical href=no> --><script>"<link rel=canonical href=no>"</script>',
        '<link rel="canonical"><link rel="canonical" href="http://[broken">',
        "<!--" + "<link " * 50_000,
        "",
        None,
    ]
    rows = [(url, page) for page in pages] + [(None, pages[0])]
    assert collect_sorted(
        extract_aliases(make_df(spark, "url string, html string", rows))
    ) == [
        (url, "http://other.test/b"),
        (url, "http://site.test/a?x=1&y=2"),
        (url, "http://site.test/dir/c"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert _judged(spark, []) == []
    assert _judged(spark, ["http://a.com/de/"], rules=[])[0]["verdict"] == "allow"


def test_sample_verdicts_use_longest_matching_rule(spark, sample_dir):
    expected = []
    for page in corpus.read_sample_table(sample_dir, "pages"):
        parts = urlsplit(page["url"])
        matching_rules = [
            (host + path, action)
            for host, path, action in RULES
            if f".{parts.hostname}".endswith(f".{host}") and parts.path.startswith(path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], parts.hostname, parts.path, *rule, None))
    assert collect_sorted(jobs.url_verdicts(spark, sample_dir)) == sorted(expected)
