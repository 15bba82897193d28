"""Rules for hosts and paths against a check of every rule for every page."""

from __future__ import annotations

import random
import re

from rentlake.llm.url_rules import Rule, url_verdicts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(pages, rules):
    out = []
    for i, url in pages:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.translate(LOWER)
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: (len(r.host + r.path), r), default=None)
        out.append((i, host, path, best and best.host + best.path, best.verdict if best else "allow"))
    return sorted(out, key=str)


def test_same_as_every_rule(spark):
    rng = random.Random(3)
    hosts = ["example.org", "a.example.org", "www.EXAMPLE.org", "ample.org", "org", "b.com", "é.com", "a-b.com", "a.b.com",
             "example.org.", "x:80", ""]
    rules = [Rule(rng.choice(["allow", "block"]), h.lower(), p) for h in ["org", "com", "example.org", "b.com", "a.b.com"]
             for p in ["/", "/en/", "/en/1", "/fr"]]
    pages = [(0, None), (1, ""), (2, "example.org/x"), (3, "://"), (4, "http://org?x=/"), (5, "a://b://c"), (None, "x://org/")]
    pages += [(i, "http://" + (rng.choice(hosts) if i % 3 else "hot.example.org")
               + rng.choice(["", "/", "/en/12", "/en/2?q=/fr", "/fr#a", "/EN/1", "/a\nb"])) for i in range(6, 900)]
    pages += pages[:9]
    table = spark.createDataFrame([(i, u, "h") for i, u in pages], "page_id long, url string, rule string")
    assert sorted(map(tuple, url_verdicts(table, rules).collect()), key=str) == brute_force(pages, rules)
    assert sorted(map(tuple, url_verdicts(table, []).collect()), key=str) == brute_force(pages, [])


def test_empty_table(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string")).count() == 0
