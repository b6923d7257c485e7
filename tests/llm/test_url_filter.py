import os
import re

from pyspark.sql import functions as F

from eventide.llm import url_filter


def expected(url):
    """Host, path and rule by plain string handling."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in url_filter.RULES:
        rule_host, rule_path = rule.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else None


ODD = [
    None, "", "no scheme", "http://", "http://ORG", "http://a.ORG/x?q=1://b", "https://myorg/", "https://example.org/es/1#f",
    "https://example.org/es", "https://sub.Example.org/en/12", "https://x.com/fr/?a=1&b=2", "https://x.com/de/", "x://com/de/",
    "https://ÉX.com/FR/", "https://a.net/" + "d/" * 5000, "https://a.net/a://com/fr/", "https://example.org?/es/",
]


def test_rules_match_string_handling(spark):
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(ODD * 2)], "page_id int, url string, host string")
    rows = url_filter.judge_urls(df).collect()
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        host, path, found = expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, found and found[0]), r.url
        assert r.verdict == found[1] if found else r.verdict in ("allow", "block")


def test_pages(spark, sf_small):
    urls = {r.page_id: r.url for r in spark.read.parquet(os.path.join(sf_small, "pages.parquet")).collect()}
    rows = url_filter.page_verdicts(spark, sf_small).collect()
    assert {r.page_id for r in rows} == set(urls)
    assert all((r.host, r.path, r.rule) == (*(e := expected(urls[r.page_id]))[:2], e[2] and e[2][0]) for r in rows)


def test_trees_learn_from_rule_labels(spark):
    """Made-up URLs: those with many digits are blocked by rule on one host and judged by the trees on another."""
    urls = [(f"http://{h}/{'9' * 12 if i % 2 else 'news'}{'ab' * (i % 5)}/p", i % 2, h) for h in ("known.com", "new.com") for i in range(200)]
    df = spark.createDataFrame(urls, "url string, bad int, h string")
    judged = url_filter.judge_urls(df, rules=[("known.com/9", "block"), ("known.com/n", "allow")])
    right = judged.where("h = 'new.com'").select(F.avg(((F.col("verdict") == "block") == (F.col("bad") == 1)).cast("int"))).first()[0]
    assert right >= 0.95


def test_no_labels_and_empty_table(spark):
    df = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(df).collect()] == ["allow"]
    assert url_filter.judge_urls(df.limit(0)).count() == 0
