"""Tests for URL filtering. All URLs are synthetic."""

import re
from collections import Counter

import pytest

from overbank.llm import jobs
from overbank.llm.bloom import BlockedBloomFilter
from overbank.llm.url_filter import apply_url_rules
from tests.llm.support import row_multiset, lower_ascii, with_clashing_columns
from tests.support import create_df, read_input_rows

URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/A?b#c",
    "https://a.www.example.com/en/",
    "https://blog.example.com/en/x",
    "https://blog.example.com/EN/x",
    "https://notexample.com/en/x",
    "https://example.com:80/en/",
    "https://É.net/es/\n#/fr/",
    "x?to=ftp://net/fr/://org/",
    "http://" + "a." * 20_000 + "net/fr/" + "b" * 50_000,
    *(f"http://site{number}.org/page{number % 30}" for number in range(300)),
]


def judged(url, rules):
    _, _, rest = (url or "").partition("://")
    address = re.split("[?#]", rest)[0]
    host, slash, tail = address.partition("/")
    host, path = lower_ascii(host), slash + tail
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def tables(spark, pages, rules):
    dfs = create_df(spark, "page_id bigint, url string", pages), create_df(
        spark, "host string, path string, verdict string", rules
    )
    return map(with_clashing_columns, dfs)


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 64])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    spark, many_partitions, max_filter_bytes
):
    rules = [
        *jobs.URL_RULES,
        *((f"site{number}.org", "/page1", "block") for number in range(0, 3000, 2)),
    ]
    edge_case_rules = [
        ("SITE3.org", None, "allow"),
        ("site3.org", "", "block"),
        (None, "", "block"),
        ("org", "/", None),
    ]
    pages = [*enumerate(URLS), (None, URLS[7]), (7, URLS[7])]
    result = apply_url_rules(
        *tables(spark, pages, rules + edge_case_rules),
        max_filter_bytes=max_filter_bytes,
    )
    expected = [
        (page_id, url, *judged(url, [*rules, ("site3.org", "", "block")]))
        for page_id, url in pages
    ]
    assert row_multiset(result) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(
        spark.range(20_000), "id", bits_per_key=16, max_bytes=1 << 20
    )
    candidates_df = bloom.possible_hits(spark.range(220_000), "id")
    assert candidates_df.where("id < 20000").count() == 20_000
    assert 0 < candidates_df.where("id >= 20000").count() < 200_000 * 0.003


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(*tables(spark, [], jobs.URL_RULES)).isEmpty()
    result = apply_url_rules(
        *tables(spark, [(1, "http://a.com/")], []), unlisted="block"
    )
    assert row_multiset(result, "rule", "verdict") == {(None, "block"): 1}


def test_job_reports_verdict_for_every_page(spark, corpus_dir):
    expected = [
        (row["page_id"], *judged(row["url"], jobs.URL_RULES))
        for row in read_input_rows(corpus_dir, "pages")
    ]
    assert len({rule for *_, rule, _ in expected}) >= 4
    assert row_multiset(jobs.report_url_filtering(spark, corpus_dir)) == Counter(
        expected
    )
