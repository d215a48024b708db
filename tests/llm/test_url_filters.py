from datetime import datetime

from deedline.llm.url_filters import filter_urls


def day(n):
    return datetime(2024, 1, n)


def test_captures_meet_the_entries_in_force(spark):
    entries = [
        ("spam", "bad.example", day(5), True),
        ("spam", "bad.example", day(10), False),
        ("spam", "bad.example", day(7), True),
        ("spam", "Bad.example", day(20), True),
        ("adult", "shop.bad.example", day(6), True),
        ("adult", "other.example", day(3), True),
        ("adult", "other.example", day(3), False),
        (None, "x.example", day(1), True),
    ]
    entries = spark.createDataFrame(entries, "list string, domain string, dated timestamp, listed boolean")
    cases = [
        ("http://bad.example/a", day(4), []),
        ("http://bad.example/a", day(5), ["spam"]),
        ("https://user:pw@SHOP.bad.example:8080?x", day(8), ["adult", "spam"]),
        ("https://shop.bad.example.", day(12), ["adult"]),
        ("http://bad.example", day(25), ["spam"]),
        ("http://notbad.example", day(8), []),
        ("http://other.example", day(9), []),
        ("no url", day(8), []),
        (None, day(8), []),
        ("http://bad.example", None, []),
    ]
    rows = [(i, url, time, "old", "kept") for i, (url, time, _) in enumerate([*cases, cases[1]])]
    captures = spark.createDataFrame(rows, "id long, url string, fetched_at timestamp, lists string, domain string")
    out = {r["id"]: r for r in filter_urls(captures, entries).collect()}
    assert len(out) == len(cases) + 1
    for i, (_, _, lists) in enumerate(cases):
        assert (out[i]["lists"], out[i]["blocked"], out[i]["domain"]) == (lists, bool(lists), "kept")
    assert filter_urls(captures.limit(0), entries).collect() == []
    assert not any(r["blocked"] for r in filter_urls(captures, entries.limit(0)).collect())


def test_busy_hosts_are_spread_without_a_change_of_results(spark):
    made = [(f"http://{'busy' if i % 3 else f'h{i}'}.example/{i}", i) for i in range(300)]
    captures = spark.createDataFrame([*made, made[1], (None, 5)], "url string, fetched_at long")
    entries = spark.createDataFrame([("ads", "busy.example", 50, True), ("ads", "busy.example", 200, False), ("spam", "example", 100, True)], "list string, domain string, dated long, listed boolean")
    found = filter_urls(captures, entries).collect()
    assert len(found) == 302
    for r in found:
        ads = "busy" in (r["url"] or "") and 50 <= r["fetched_at"] < 200
        assert r["lists"] == ["ads"] * ads + ["spam"] * (r["url"] is not None and r["fetched_at"] >= 100)
