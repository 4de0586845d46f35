import numpy as np

from martkit.llm import url_filter

URLS = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://WWW.Example.NET/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://m.spam-farm.example.org/en/3": ("m.spam-farm.example.org", "/en/3", None, "block"),
    "http://m.spam-farm.example.org/fr/3": ("m.spam-farm.example.org", "/fr/3", "org/fr/", "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://a.org#/fr/": ("a.org", "", None, "allow"),
    "a.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "://net/": ("net", "/", "net/", "block"),
}


def test_verdicts_of_odd_urls(spark):
    rows = [(i, u, "old") for i, u in enumerate([*URLS, None])]
    got = sorted(url_filter.judge_urls(spark.createDataFrame(rows, "id long, url string, host string")).collect())
    assert [tuple(r)[1:] for r in got] == [*URLS.values(), ("", "", None, "allow")]
    assert url_filter.judge_urls(spark.createDataFrame([], "url string, id long")).count() == 0


def test_equal_digests_are_told_apart_by_the_stored_site(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "_digest", lambda site: len(site))
    url_filter.write_sites([("a.x/", "block"), ("b.x/", "allow"), ("c.x/", "block")], str(tmp_path / "s"))
    sites = url_filter.SiteArray(str(tmp_path / "s"))
    assert sites.verdicts([("b.x", "/1"), ("d.x", "/1")]) == [("b.x/", "allow"), None]


def test_long_list_equals_plain_search(tmp_path):
    rng = np.random.default_rng(1)
    names = [f"{a}.{b}" for a in "abcdefgh" for b in ("x", "y", "z.x")]
    listed = {f"{names[k]}/{'p' * n}": "block" for k, n in zip(rng.integers(0, 24, 40), rng.integers(0, 4, 40))}
    url_filter.write_sites(listed.items(), str(tmp_path / "s"))
    urls = [(f"w.{names[k]}", "/" + "p" * n) for k, n in zip(rng.integers(0, 24, 300), rng.integers(0, 5, 300))]
    for (host, path), found in zip(urls, url_filter.SiteArray(str(tmp_path / "s")).verdicts(urls)):
        fits = [s for s in listed if ("." + host).endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/") :])]
        assert (found and found[0]) == max(fits, key=len, default=None)


def test_only_as_many_labels_are_tried_as_sites_have(tmp_path):
    url_filter.write_sites([("net/", "block"), ("a.b.net/x", "allow")], str(tmp_path / "s"))
    sites = url_filter.SiteArray(str(tmp_path / "s"))
    host = "a." * 500_000 + "b.net"  # each of its endings in full would take terabytes
    assert sites.verdicts([(host, "/x"), (host, "/")]) == [("a.b.net/x", "allow"), ("net/", "block")]
