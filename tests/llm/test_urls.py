import random
import re
from fnmatch import fnmatchcase

import pytest

from shopstrata.llm.urls import index_rules, apply_url_rules
from tests.llm.samples import lower_ascii, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_CONFIG,
    make_df,
    sort_rows,
    collect_sorted_rows,
    settings,
)

PAGES = "page_id long, url string"
RULES = "pattern string, verdict string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = []
    for pattern, verdict in rules:
        rule_host, slash, rule_path = pattern.partition("/")
        host_matches = any(
            fnmatchcase(host, prefix + lower_ascii(rule_host)) for prefix in ("", "*.")
        )
        if host_matches and fnmatchcase(path, f"{slash}{rule_path}*"):
            matching_rules.append((-len(pattern), verdict != "block", pattern, verdict))
    return host, path, *min(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_url_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_address(*extra_labels: str) -> str:
        labels = ["a", "ab", "B", "net", "x-y", "é", "a+", *extra_labels]
        host = ".".join(rng.choices(labels, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices(labels, k=rng.randrange(4))])

    rules = [
        (generate_address("*", "a*", "*b"), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    rules += [("net/", "block"), ("net/", "allow"), ("*/*-*", "block")]
    urls = [
        f"https://{generate_address('')}{rng.choice(['', '/', '?q=a.net/', '#/ab'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "net/",
        "://",
        "x://a.net:80/",
        "x://NET?/",
        "x://b://net/",
        "x://net/\n",
        "x://a.net\n/",
    ]
    pages = [
        *enumerate([*urls, "x://net/" + "a/" * 50_000]),
        (None, "x://net/"),
        *2 * [(1, "x://net/")],
    ]

    with settings(spark, NO_BROADCAST_CONFIG):
        pages_df = with_conflicting_columns(
            make_df(spark, PAGES, pages), "host", "Rule", "verdict", "token"
        )
        result_df = apply_url_rules(
            pages_df,
            make_df(
                spark, RULES, [*rules, (None, "block"), ("", "block"), ("a", None)]
            ),
        )
        actual = collect_sorted_rows(result_df.select(RESULT_COLUMNS))
    assert actual == sort_rows(
        (page_id, *reference_verdict(url, rules)) for page_id, url in pages
    )
    assert {"url", "token", "row"} < set(result_df.columns)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        (pattern, "block")
        for pattern in (
            "shop.com/",
            "shop.com/ads/",
            "shop.com/ads",
            "rare*.com",
            "*/x*",
        )
    ]
    tokens_df = make_df(
        spark, "token string", 9 * [("com",)] + 3 * [("shop",)] + [("/ads",)]
    )
    assert dict(
        collect_sorted_rows(
            index_rules(make_df(spark, RULES, rules), tokens_df).select("rule", "token")
        )
    ) == {
        "shop.com/": "shop",
        "shop.com/ads/": "/ads",
        "shop.com/ads": "shop",
        "rare*.com": "com",
        "*/x*": "*",
    }


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = make_df(spark, PAGES, [(1, "x://a.net/")])
    unmatched_df = apply_url_rules(pages_df, make_df(spark, RULES, []), default="block")
    assert collect_sorted_rows(unmatched_df.select(RESULT_COLUMNS)) == [
        (1, "a.net", "/", None, "block")
    ]
    assert (
        apply_url_rules(
            make_df(spark, PAGES, []), make_df(spark, RULES, [("net/", "block")])
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="Unknown verdict: deny"):
        apply_url_rules(pages_df, make_df(spark, RULES, [("net/", "deny")]))
