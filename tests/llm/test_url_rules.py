"""The interval sweep against checking every rule on every address."""

import random
import re

from dialbook.llm.url_rules import judge_urls


def split(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (m[1].lower(), m[2]) if m else ("", "")


def plain_verdict(url, rules):
    host, path = split(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_fitting_rule_wins_for_nested_hosts_and_paths(spark):
    draw = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "net", "x.net", "com.net", "c.b.a.com"]
    paths = ["/", "/e", "/en/", "/en/x", "/é", ""]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts[:6] for p in paths if draw.random() < 0.5]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/en/', '#top', '1'])}" for _ in range(300)]
    urls += [None, "", "no address", "HTTP://A.COM/EN/", "http://", "x://a.com", urls[0], "http://..com/", "://com/a://net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, buckets=3).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_without_rules_everything_gets_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, none, default="block").collect()[0].verdict == "block"
