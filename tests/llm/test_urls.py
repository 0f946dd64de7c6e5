import os

from postsift.llm import urls

SCHEMA = "page_id bigint, url string, host string, rule int, _x string"


def test_parts_rules_and_odd_addresses(spark):
    cases = [
        (None, "", "", None), ("no-scheme.net/x", "", "", None), ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/"),
        ("http://a.example.net/EN/1", "a.example.net", "/EN/1", "net/"), ("https://net?u=://b.org/fr/", "net", "", None), ("x://É.ORG/fr/#top", "É.org", "/fr/", "org/fr/"),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/"), ("http://myexample.com/de/1", "myexample.com", "/de/1", None),
        ("http://internet/", "internet", "/", None), ("://" + "a" * 50_000, "a" * 50_000, "", None),
    ]
    rows = [(i, c[0], "h", 1, None) for i, c in enumerate(cases)]
    got = {r.page_id: r._judged for r in urls.judge(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(cases))] == [c[1:] for c in cases]
    assert all(j.verdict == urls.RULES[j.rule] for j in got.values() if j.rule)
    assert urls.judge(spark.createDataFrame([], SCHEMA)).collect() == []


def test_classifier_on_addresses_it_has_not_seen(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    hosts = {r.host: r.verdict for r in urls.page_verdicts(spark, root).where("rule IS NULL").select("host", "verdict").distinct().collect()}
    unwanted = {h: v for h, v in hosts.items() if "-" in h}
    assert len(unwanted) >= 5 and set(unwanted.values()) == {"block"}
    assert sum(v == "block" for h, v in hosts.items() if "-" not in h) <= 0.05 * len(hosts)
