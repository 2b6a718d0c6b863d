"""What the tree of path templates learns, on URLs made up here."""

from __future__ import annotations

from locusforge.llm import url_filter

RULES = (("h.org/a/b/c/bad", "block"), ("h.org/a/b/c/good", "allow"), ("wide.org/s7", "block"), ("wide.org/t", "allow"))


def _judge(spark, urls):
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert len(rows) == len(urls)
    return {urls[r.page_id]: r for r in rows}


def test_deep_branches_keep_verdicts_of_their_own(spark):
    ruled = [f"http://h.org/a/b/c/{kind}{sub}/x{k}" for kind in ("bad", "good") for sub in ("/p", "s/q") for k in range(30)]
    # The rules of "bad" and "good" also fit "bads" and "goods"; other names under c have no rule.
    got = _judge(spark, [*ruled, "http://h.org/a/b/c/other/x1", "http://h.org/", "http://h.org", None, "no host"])
    assert all(got[u].verdict == ("block" if "/bad" in u else "allow") for u in ruled)
    assert got[ruled[0]].block_share > 0.8 and got[ruled[-1]].block_share < 0.2
    assert got[ruled[0]].template == "h.org/a/b/c/bad/p/*" and got["http://h.org/a/b/c/other/x1"].template == "h.org/a/b/c/*/*"
    assert got[None].verdict == "allow" and got[None].host == ""


def test_a_labelled_name_keeps_its_branch_among_any_number_of_siblings(spark):
    for siblings in (10, 300):
        urls = [f"http://wide.org/tea/{k}" for k in range(40)] + [f"http://wide.org/{chr(97 + k % 17)}{chr(97 + k // 17)}x/y" for k in range(siblings)]
        got = _judge(spark, urls)
        assert got[urls[0]].template == "wide.org/tea/*"


def test_like_siblings_count_together_and_unlike_ones_apart(spark):
    nodes = [("h", "/a", "/a/1", 100, 90), ("h", "/a", "/a/2", 50, 44), ("h", "/a", "/a/3", 80, 4), ("h", "/a", "/a/4", 80, 4),
             ("h", "/a", "/a/5", 0, 0), ("h", "/b", "/b/1", 10, 0)]
    got = url_filter.merge_siblings(spark.createDataFrame(nodes, "host string, above string, node string, labelled long, blocked long"))
    assert {r.node: (r.labelled, r.blocked) for r in got.collect()} == {
        "/a/1": (150, 134), "/a/2": (150, 134), "/a/3": (160, 8), "/a/4": (160, 8), "/a/5": (0, 0), "/b/1": (10, 0)}


def test_no_urls(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).collect() == []
