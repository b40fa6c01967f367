import math
import statistics
import zlib

import pytest

from quoteflow.llm.queries import URL_RULES
from quoteflow.llm.url_filter import judge_urls


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host = "".join(c.lower() if c.isascii() else c for c in rest[: ends[0]])
    path = rest[ends[0]:].split("?")[0].split("#")[0]
    best = None
    for verdict, rule in URL_RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, best


def test_rules_hosts_and_paths(spark):
    urls = ["http://Example.COM/en/1", "https://www.example.com/en/", "http://a.www.example.com/en/x?y#z", "https://x.net/es/#a?b",
            "http://notexample.com/en/", "http://com", "http://com/", "ftp://a.net?x=/es/", "http://a.net/fr", None, "", "no scheme/com/",
            "http://É.com/ß\nx?q", "a://b://c.com/", "http://a.org/" + "x" * 20000, "http://a.org/1", "http://a.org/1"]
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), URL_RULES).collect()}
    assert len(found) == len(rows)
    for i, url, _ in rows:
        host, path, best = _expected(url)
        assert (found[i].host, found[i].path) == (host, path)
        assert found[i].rule == (best[0] if best else None)
        assert found[i].verdict == best[1] if best else found[i].verdict in ("allow", "block")


def test_undecided_urls_follow_the_models(spark):
    rows = [(i, f"http://good{i}.com/recipes/{i}") for i in range(60)] + [(100 + i, f"http://spam{i}.net/es/casino/{i}") for i in range(60)]
    rows += [(300, "http://good7.org/recipes/77"), (301, "http://spam8.org/es/casino/3")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    assert found[300] == "allow" and found[301] == "block"


def _brute_force(urls, verdicts):
    """Scores of the held-back and undecided URLs by counting, and the threshold."""
    padded = ["\x02" * 3 + u.lower() + "\x03" for u in urls]
    grams = [[u[i: i + 4] for i in range(len(u) - 3)] for u in padded]
    held = [zlib.crc32(u.encode()) % 5 == 0 for u in urls]
    symbols = len({g[-1] for own in grams for g in own}) + 1

    def chance(side, gram):
        p = 1 / symbols
        for order in range(4):
            context = gram[3 - order: 3]
            after = [g for own, v, h in zip(grams, verdicts, held) if v == side and not h for g in own if g[3 - order: 3] == context]
            # Followers are told apart with all characters before them.
            kinds = len(set(after))
            p = (sum(g[3 - order:] == gram[3 - order:] for g in after) + (kinds + 1) * p) / (len(after) + kinds + 1)
        return p

    ratio = {g: math.log(chance("allow", g)) - math.log(chance("block", g)) for g in {g for own in grams for g in own}}
    scores = [sum(ratio[g] for g in own) / len(own) for own in grams]
    mean = lambda side: statistics.mean(s for s, v, h in zip(scores, verdicts, held) if h and v == side)
    return scores, (mean("allow") + mean("block")) / 2


def test_scores_equal_a_plain_count(spark):
    urls = [f"http://{'ab'[i % 2]}{i}.{'com' if i % 3 else 'net/es'}/{i * 7}" for i in range(40)] + ["http://b1.org/7", "http://a2.org/es/É", "x"]
    rows = list(enumerate(urls))
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    best = [_expected(u)[2] for u in urls]
    scores, middle = _brute_force(urls, [b and b[1] for b in best])
    for i, score in enumerate(scores):
        if best[i] is None:
            assert found[i].score == pytest.approx(score, abs=1e-9)
            assert found[i].verdict == ("allow" if score >= middle else "block")


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
