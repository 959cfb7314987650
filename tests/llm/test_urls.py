"""URL rules against regular expressions, on URLs that the tests make up."""

import random
import re

import numpy as np
import pytest

from apportion.llm import urls

COLUMNS = "page_id long, url string, host string, rule string, verdict string"


def frame(spark, found):
    return spark.createDataFrame([(i, url, "x", "y", None) for i, url in enumerate(found)], COLUMNS)


def parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*)(?s:.*)", rest).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def pattern(glob):
    return "".join({"*": "(?s:.*)", "?": "(?s:.)"}.get(c, re.escape(c)) for c in glob)


def expected(url, rules, otherwise):
    host, path = parts(url)
    fitting = []
    for place, (verdict, rule) in enumerate(rules):
        rule_host, slash, rule_path = rule.partition("/")
        if re.fullmatch(r"(?s:.*\.)?" + pattern(rule_host), host) and re.match(pattern(slash + rule_path), path):
            fitting.append((-len(rule), place, rule, verdict))
    return (host, path, *(min(fitting)[2:] if fitting else (None, otherwise)))


ODD = [
    None,
    "",
    "no scheme.net/x",
    "http://",
    "http://net",
    "http://net/",
    "HTTPS://WWW.Example.NET/en/1?q=http://a.org/fr/",
    "https://example.net/EN/",
    "https://example.network/en/",
    "https://badexample.net/en/",
    "https://example.com/x.net/",
    "https://\u00c4.org/fr/\u00e9t\u00e9#top",
    "file:///fr/x",
    "http://a.org:80/fr/",
    "a://b://c.net/",
    "http://x.org/fr/" + "long/" * 50_000,
    "http://" + "sub." * 20_000 + "example.com/de/",
    "http://line\nbreak.net/de/\n",
]


def judged(spark, found, rules, otherwise="allow"):
    rows = urls.judge_urls(frame(spark, found).repartition(3), rules, otherwise).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_default_rules(spark):
    found = judged(spark, ODD, urls.RULES)
    assert found == {i: expected(url, urls.RULES, "allow") for i, url in enumerate(ODD)}
    assert found[6] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[7][2:] == ("net/", "block")


@pytest.mark.parametrize("seed", range(3))
def test_many_glob_rules_at_once(spark, seed):
    """Short alphabets and over 64 bits of patterns, so that rules overlap and
    cross the automaton's words."""
    draw = random.Random(seed)

    def text(alphabet, most):
        return "".join(draw.choices(alphabet, k=draw.randint(0, most)))

    rules = [(draw.choice(["allow", "block"]), text("ab.\u00e9*?", 5) + "/" + text("ab/*?", 4)) for _ in range(40)]
    rules = list({rule: (verdict, rule) for verdict, rule in rules}.values())
    found = ["http://" + text("ab.\u00e9\U0001f600", 7) + "/" + text("ab/\u00e9", 6) for _ in range(400)]
    assert judged(spark, found, rules, "none") == {i: expected(url, rules, "none") for i, url in enumerate(found)}


def test_no_pages_and_no_rules(spark):
    assert judged(spark, [], urls.RULES) == {}
    assert judged(spark, ["http://a.net/"], ()) == {0: ("a.net", "/", None, "allow")}


def test_the_end_of_a_decided_url_is_not_read():
    data = np.frombuffer(b".a.net\xff/" + b"x" * 100, np.uint8)
    automaton = urls.compile_rules(["net/"])
    broken = automaton._replace(stay=np.where(np.arange(256)[:, None] == ord("x"), 0, automaton.stay).astype(np.uint64))
    assert urls.matched_rules(broken, data, np.array([0, len(data)])).all()
