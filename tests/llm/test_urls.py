import re

from marquee.llm import urls

PAGE = "page_id bigint, url string, html string"


def brute(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda x: x[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


ODD = [None, "", "://", "nothing", "http://", "http://Com", "http://com/", "HTTP://WWW.Example.COM/en/a?x=http://b.net/es/", "a://b://c/d",
       "http://example.com/en/1#/", "http://xexample.com/en/", "http://a.net/es/x", "http://a.net/es", "http://net/fr/?q", "http://ÄÖ.net/fr/ü", "http://a.org//x//y/z/1/2/3/4/5\n6"]


def test_hosts_paths_and_rules(spark):
    rows = urls.url_verdicts(spark.createDataFrame([(i, u, None) for i, u in enumerate(ODD + ODD)], PAGE)).collect()
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        host, path, rule, verdict = brute((ODD + ODD)[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_templates_learn_from_the_rules(spark):
    listed = [f"http://shop.net/{kind}/{i}" for i in range(40) for kind in ("es", "fr", "de")]
    listed += [f"http://other.org/{kind}/{i}" for i in range(10) for kind in ("es", "de")]
    rules = (("shop.net", "/es/", "block"), ("shop.net", "/fr/", "block"), ("shop.net", "/de/", "allow"))
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(listed)], PAGE).selectExpr("*", "1 as n", "2 as template")
    found = {(r.host, r.path.split("/")[1]): (r.template, r.verdict) for r in urls.url_verdicts(pages, rules).collect()}
    assert found["shop.net", "es"] == ("/es/*", "block")
    assert found["shop.net", "de"] == ("/de/*", "allow")
    assert found["other.org", "es"] == ("/es/*", "allow")
    assert found["other.org", "de"] == ("/de/*", "allow")


def test_other_hosts_alone_block_nothing(spark):
    listed = [f"http://{host}/en/{i}" for i in range(60) for host in ("example.com", "clean.org", "clean.net")]
    listed += [f"http://shop.net/{kind}/{i}{end}" for i in range(40) for kind, end in (("a", "/x"), ("b", "/x"), ("a", "/y"))]
    rules = (("example.com", "/en/", "block"), *(("shop.net", f"/{k}/{i}/x", "block") for k in "ab" for i in range(20)))
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(listed)], PAGE)
    rows = urls.url_verdicts(pages, rules).collect()
    assert {(r.host, r.verdict) for r in rows if "/en/" in r.path} == {
        ("example.com", "block"), ("clean.org", "allow"), ("clean.net", "allow")
    }
    unruled = {r.path.rsplit("/", 1)[1]: r.verdict for r in rows if r.host == "shop.net" and r.rule is None}
    assert unruled == {"x": "block", "y": "allow"}


def test_many_rare_siblings_become_a_wildcard(spark):
    listed = [f"http://a.org/user/{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(100)]
    rows = urls.url_verdicts(spark.createDataFrame([(i, u, None) for i, u in enumerate(listed)], PAGE)).collect()
    assert {r.template for r in rows} == {"/user/*"}


def test_poor_pages_block_their_branch_on_a_host_without_rules(spark):
    clean = "<p>" + " ".join(f"word{i}" for i in range(60)) + "</p>"
    poor = ("<p>" + "buy " * 200 + "</p>", "<p>soon</p>")
    listed = [(f"http://a.org/tags/{i}", poor[i % 2]) for i in range(30)]
    listed += [(f"http://a.org/{kind}/{i}", clean) for kind in ("news", "help") for i in range(30)]
    listed += [(f"http://b.org/tags/{i}", clean) for i in range(30)]
    deep = "http://c.org/1/b/c/d/e"
    listed += [(f"{deep}/{kind}/{i}", page) for kind, page in (("old", poor[0]), ("new", clean)) for i in range(30)]
    pages = spark.createDataFrame([(i, *p) for i, p in enumerate(listed)], PAGE)
    found = {(r.host, r.path.rsplit("/", 2)[1], r.verdict) for r in urls.url_verdicts(pages).collect()}
    assert found == {
        ("a.org", "tags", "block"), ("a.org", "news", "allow"), ("a.org", "help", "allow"),
        ("b.org", "tags", "allow"), ("c.org", "old", "block"), ("c.org", "new", "allow"),
    }


def test_long_paths_take_no_further_rounds(spark):
    long = "/".join(["a", "123", "b"] * 700)
    pages = spark.createDataFrame([(1, f"http://a.org/{long}", None), (2, "http://a.org/c/d", None)], PAGE)
    templates = {r.page_id: r.template for r in urls.url_verdicts(pages).collect()}
    assert templates == {1: "/" + "/".join(["a", "*", "b"] * 700), 2: "/c/d"}


def test_empty_table(spark):
    assert urls.url_verdicts(spark.createDataFrame([], PAGE)).count() == 0
