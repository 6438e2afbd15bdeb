"""Tests for URL filtering and link extraction. All hosts and pages are synthetic."""

from cardwatch.llm.url_filter import filter_urls, extract_page_links
from tests.llm.corpus import create_df, with_colliding_columns
from tests.support import to_multiset

RULES = [
    ("test", "/", "allow"),
    ("bad.test", "/", "block"),
    ("bad.test", "/", "block"),
    ("bad.test", "/ok/", "allow"),
    ("TIE.example", None, "block"),
    ("tie.example", "", "allow"),
    (None, "/", "block"),
    ("example", "/", None),
]


def run_url_filter(spark, urls, links=(), rules=RULES):
    return filter_urls(
        with_colliding_columns(create_df(spark, urls, "page_id long, url string")),
        with_colliding_columns(
            create_df(spark, rules, "host string, path string, verdict string")
        ),
        with_colliding_columns(create_df(spark, links, "source string, target string")),
    )


def test_longest_matching_rule_takes_precedence(spark, no_broadcast):
    cases = [
        (
            1,
            "https://A.b.BAD.test/Page?q=/x#y",
            "a.b.bad.test",
            "/Page",
            "bad.test/",
            "block",
        ),
        (
            1,
            "https://A.b.BAD.test/Page?q=/x#y",
            "a.b.bad.test",
            "/Page",
            "bad.test/",
            "block",
        ),
        (2, "http://bad.test/ok/1", "bad.test", "/ok/1", "bad.test/ok/", "allow"),
        (3, "http://bad.test/OK/1", "bad.test", "/OK/1", "bad.test/", "block"),
        (4, "http://notbad.test/", "notbad.test", "/", "test/", "allow"),
        (5, "http://bad.test?next=http://x/", "bad.test", "", None, "allow"),
        (6, "http://bad.test.example/", "bad.test.example", "/", None, "allow"),
        (7, "ftp://tie.example", "tie.example", "", "tie.example", "allow"),
        (8, "bad.test/page", "", "", None, "allow"),
        (
            9,
            "http://É.example/" + "a" * 100_000,
            "É.example",
            "/" + "a" * 100_000,
            None,
            "allow",
        ),
        (None, None, "", "", None, "allow"),
    ]
    actual_df = run_url_filter(spark, [case[:2] for case in cases])
    assert to_multiset(actual_df) == to_multiset(
        (page_id, *expected, None) for page_id, _, *expected in cases
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, no_broadcast):
    links = [
        (f"http://hop{i}.example/", f"https://HOP{i + 1}.example/#top")
        for i in range(30)
    ]
    links += [
        ("http://hop30.example/", "http://bad.test/never-crawled"),
        ("http://fine.test/", "http://hop3.example/"),
    ]
    links += [
        (f"http://mirror.example/{i}", "http://hop0.example/") for i in range(300)
    ]
    links += [
        ("http://a.example/", "http://b.example/"),
        ("http://b.example/", "http://a.example/"),
    ]
    links += [
        (None, "http://bad.test/"),
        ("no url", "http://bad.test/"),
        ("http://a.example/", None),
    ]
    blocked_urls = [
        "http://hop0.example/",
        "http://hop17.example/",
        "http://mirror.example/299",
    ]
    allowed_urls = [
        "http://fine.test/",
        "http://a.example/",
        "http://hop0.example/?other",
        "no url",
        None,
    ]
    actual_df = (
        run_url_filter(spark, enumerate(blocked_urls + allowed_urls), links)
        .orderBy("page_id")
        .select("verdict", "blocked_alias")
    )
    assert (
        list(map(tuple, actual_df.collect()))
        == [("block", "bad.test/never-crawled")] * 3 + [("allow", None)] * 5
    )


def test_handles_empty_input_tables(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, [(1, "http://bad.test/")], rules=[]).first().verdict
        == "allow"
    )


def test_extracts_links_from_html_head_only(spark):
    url = "https://site.example/a/b"
    tag = '<link rel="canonical" href="/hidden">'
    pages = [
        '<LINK href="../c?x=1&amp;y=2" REL=canonical>',
        "<meta content='0; URL=//other.example/' http-equiv='Refresh'><link rel='canonical' href='d'/>",
        f'<!-- {tag} --><script>"{tag}"</script><link rel="stylesheet" href="s.css"><body>{tag}',
        '<link rel="canonical" href="http://[broken">',
        "<link " * 50_000,
        "",
        None,
    ]
    rows = [*[(url, page) for page in pages], (None, tag)]
    links_df = extract_page_links(
        with_colliding_columns(create_df(spark, rows, "url string, html string"))
    )
    expected_targets = [
        "https://site.example/c?x=1&y=2",
        "https://other.example/",
        "https://site.example/a/d",
    ]
    assert to_multiset(links_df) == to_multiset(
        (url, target) for target in expected_targets
    )
