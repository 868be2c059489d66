import random
import re

from pyspark.sql import functions as F

from segmentum.llm import url_filters

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}


def judged(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_filters.judge_urls(pages, rules, **options).collect()}


def test_parts_and_longest_rule(spark):
    cases = [("http://A.example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("https://www.example.com/en/2", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
             ("https://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("https://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
             ("https://example.com", "example.com", "", None, "allow"),
             ("https://example.com?u=http://b.com/en/", "example.com", "", None, "allow"),
             ("ftp://ÄB.org/a#b?c", "Äb.org", "/a", None, "allow"),
             ("no scheme/com/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
             ("x\n://h.com/a\nb", "h.com", "/a\nb", "com/", "allow")]
    got = judged(spark, [c[0] for c in cases])
    for i, case in enumerate(cases):
        assert tuple(got[i][1:5]) == case[1:], case


def test_templates_with_bad_pages_only_are_rejected(spark):
    """Made-up labels: all labelled pages under /ads are bad, and half of those under /news."""
    urls = ([f"http://h.org/ads/{i}" for i in range(40)] + [f"http://h.org/news/{i}" for i in range(40)]
            + ["http://other.org/ads/1", "http://h.org/shop/1"])
    number = F.col("page_id")
    bad = F.when(number < 30, True).when((number >= 40) & (number < 70), number % 2 == 0)
    got = judged(spark, urls, {}, bad=bad)
    assert {got[i].verdict for i in range(40)} == {"block"} and got[39].template == "/ads/*"
    assert {got[i].verdict for i in range(40, 82)} == {"allow"}


def test_alike_branches_merge_and_so_lend_their_labels(spark):
    """Made-up labels: pages of all five sections are bad, so one wildcard stands for the sections."""
    urls = [f"http://h.org/{'abcde'[i % 5]}/{i}" for i in range(60)]
    got = judged(spark, urls, {}, bad=F.when(F.col("page_id") < 50, True))
    assert {r.template for r in got.values()} == {"/*/*"} and {r.verdict for r in got.values()} == {"block"}


def test_many_words_in_one_place_are_variable(spark):
    words = [a + b for a in "abcdef" for b in "uvwxyz"]
    got = judged(spark, [f"http://h.org/{w}/x" for w in words], {})
    assert {r.template for r in got.values()} == {"/*/x"}


def test_pages_without_labels_do_not_inherit_a_verdict(spark):
    words = [a + b for a in "abcdef" for b in "uvwxyz"]
    blocked = [f"http://h.net/{lang}/{i}" for lang in ("es", "fr") for i in range(8)]
    clean = [f"http://h.net/{w}/12" for w in words] + ["http://h.net/2024/12"]
    got = judged(spark, blocked + clean, {"net/es/": "block", "net/fr/": "block"})
    assert [got[i].verdict for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(clean)


def plain_templates(pages):
    """Template and verdict of every (host, path, bad), level by level with dictionaries."""
    templates = [""] * len(pages)
    for level in range(url_filters.DEPTH):
        steps = []
        for _, path, _ in pages:
            parts = path.removeprefix("/").split("/")
            step = (parts[level] if level < url_filters.DEPTH - 1 else "/".join(parts[level:])) if level < len(parts) else None
            steps.append("*" if step and re.search("[0-9]", step) else step)
        joints = [(host, template) for (host, _, _), template in zip(pages, templates)]
        renamed = {}
        for joint, step in set(zip(joints, steps)):
            inside = [page[2] for page, j in zip(pages, joints) if j == joint and page[2] is not None]
            own = [page[2] for page, j, s in zip(pages, joints, steps) if (j, s) == (joint, step) and page[2] is not None]
            rest, odds = len(inside) - len(own), sum(inside) / max(1, len(inside))
            alike = not inside and len({s for j, s in zip(joints, steps) if j == joint} - {None}) > 1
            if min(len(own), rest) >= url_filters.LEAST_LABELS:
                error = (odds * (1 - odds) * (1 / len(own) + 1 / rest)) ** 0.5
                gap = abs(sum(own) / len(own) - (sum(inside) - sum(own)) / rest)
                alike = gap <= url_filters.STANDARD_ERRORS * error
            renamed[joint, step] = "*" if alike else "#" if step == "*" and rest else step
        templates = [template if step is None else f"{template}/{renamed[joint, step]}"
                     for template, joint, step in zip(templates, joints, steps)]
    found = []
    for (host, _, _), template in zip(pages, templates):
        labels = [bad for (h, _, bad), t in zip(pages, templates) if (h, t) == (host, template) and bad is not None]
        share = (sum(labels) + url_filters.PRIOR_PAGES / 2) / (len(labels) + url_filters.PRIOR_PAGES)
        found.append((template, "block" if share >= url_filters.REJECT_SHARE else "allow"))
    return found


def test_tree_matches_a_plain_version(spark):
    """Made-up pages: some sections of a host are mostly bad, others mixed, clean or without labels."""
    rng, pages = random.Random(11), []
    for _ in range(900):
        parts = [rng.choice(["ads", "news", "shop", "2024", "x1"]), *(rng.choice("ab7") for _ in range(rng.choice([0, 0, 1, 2, 5])))]
        odds = {"ads": 1, "news": 0.5, "shop": 0}.get(parts[0])
        pages.append((rng.choice(["h.org", "k.org"]), "/" + "/".join(parts),
                      None if odds is None or rng.random() < 0.3 else rng.random() < odds))
    rows = [(i, f"http://{host}{path}", bad) for i, (host, path, bad) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, is_bad boolean")
    got = {r.page_id: (r.template, r.verdict) for r in url_filters.judge_urls(frame, {}, bad=F.col("is_bad")).collect()}
    want = plain_templates(pages)
    assert [got[i] for i in range(len(pages))] == want
    assert {verdict for _, verdict in want} == {"allow", "block"}


def test_words_in_the_content_label_a_page(spark):
    """Made-up pages."""
    pages = spark.createDataFrame([("<p>Best CASINO_</p>",), ("<p>Sussex, alphabet</p>",), ("",), (None,)], "html string")
    assert [r[0] for r in pages.select(url_filters.suspect_content(F.col("html"))).collect()] == [True, False, False, None]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, host string")
    assert url_filters.judge_urls(pages, RULES).count() == 0
