"""Tests for search responses and catalog matching. All responses are synthetic; some are deliberately malformed."""

import json
import random
import urllib.error
import urllib.request
from datetime import UTC, datetime
from fractions import Fraction
from io import BytesIO
from itertools import product
from urllib.parse import parse_qs, urlsplit

import pytest

from shopstrata.jobs.lookups import ingest_search_responses
from shopstrata.operators.enrichment import (
    ENRICHMENT_COLUMNS,
    enriched_products,
    flatten_responses,
    find_pending_lookups,
)
from shopstrata.operators.matching import (
    find_best_matches,
    generate_candidate_pairs,
    sort_tokens_by_frequency,
    find_similar_entries,
)
from shopstrata.sources.product_search import ProductSearch
from shopstrata.sources.shop import Export
from shopstrata.tables import EXTERNAL_CATALOG, LOOKUP_RESPONSES
from tests.support import (
    NO_BROADCAST_CONFIG,
    track_shuffle_bytes,
    make_df,
    collect_rows,
    collect_sorted_rows,
    settings,
    stopping_at_commit,
)

FAILED_RESULT = (True, None, None, 0)
VALID_BODY = (
    '{"count": 7, "products": [{"nutriscore_grade": "a", "ecoscore_grade": "b"}]}'
)
RESPONSE_CASES = [
    (200, VALID_BODY, (False, "a", "b", 7)),
    (302, VALID_BODY, (False, "a", "b", 7)),
    (404, VALID_BODY, FAILED_RESULT),
    (None, VALID_BODY, FAILED_RESULT),
    (200, VALID_BODY[:-1], FAILED_RESULT),
    (200, VALID_BODY + "]", FAILED_RESULT),
    (200, VALID_BODY + VALID_BODY, FAILED_RESULT),
    (200, VALID_BODY + ', {"count": 1}] and more', FAILED_RESULT),
    (200, f"[{VALID_BODY}]", FAILED_RESULT),
    (200, '""', FAILED_RESULT),
    (200, None, FAILED_RESULT),
    (
        200,
        '{"count": 2, "products": [{}, {"nutriscore_grade": "a"}]}',
        (False, None, None, 2),
    ),
    (200, '{"count": 3, "products": []}', (False, None, None, 3)),
    (200, '{"products": [{"nutriscore_grade": "", "count": 5}]}', (False, "", None, 0)),
    (
        200,
        '{"products": [{"nutriscore_grade": ["a"], "ecoscore_grade": "\\u00e9"}]}',
        (False, None, "é", 0),
    ),
    (
        200,
        json.dumps({"products": ['{"nutriscore_grade": "a"}']}),
        (False, None, None, 0),
    ),
    (200, '{"count": {"a": 1, "a": 2}}', (False, None, None, None)),
    (
        200,
        '{"products": [{"nutriscore_grade": "a"}, {"a": 1, "a": 2}]}',
        (False, "a", None, 0),
    ),
    (200, '{"count": null}', (False, None, None, None)),
    (200, '{"count": "7"}', (False, None, None, None)),
    (200, json.dumps({"padding": "x" * 200_000, "count": 1}), (False, None, None, 1)),
]


def test_flattens_valid_and_malformed_responses(spark):
    fetched_at = datetime(2030, 1, 1, tzinfo=UTC)
    responses = [
        (response_id, "term", fetched_at, status, body)
        for response_id, (status, body, _) in enumerate(RESPONSE_CASES)
    ]
    flattened = flatten_responses(make_df(spark, LOOKUP_RESPONSES, responses)).orderBy(
        "response_id"
    )
    assert collect_rows(flattened.select("failed", *ENRICHMENT_COLUMNS)) == [
        expected for _, _, expected in RESPONSE_CASES
    ]


@pytest.fixture(scope="module")
def word_sets():
    """Generate terms and entries of varying length from a small vocabulary to produce many near matches."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(14)]
    terms = {frozenset(rng.sample(vocabulary, rng.randint(1, 13))) for _ in range(150)}
    entries = [
        frozenset(rng.sample([*vocabulary, "x", "y"], rng.randint(0, 15)))
        for _ in range(400)
    ]
    return terms, entries


def make_terms_and_catalog_dfs(spark, terms, entries):
    catalog_rows = [
        (entry_id, " ".join(entry), entry_id % 3, None, None)
        for entry_id, entry in enumerate(entries)
    ]
    term_rows = [(" ".join(sorted(term)),) for term in terms]
    return make_df(spark, "search_term string", term_rows), make_df(
        spark, EXTERNAL_CATALOG, catalog_rows + catalog_rows[:9]
    )


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 10), Fraction(1, 2), Fraction(7, 10), Fraction(1)],
    ids=str,
)
def test_similar_entries_equal_brute_force_jaccard(spark, word_sets, threshold):
    terms, entries = word_sets
    expected = sorted(
        (" ".join(sorted(term)), entry_id, len(term & entry) / len(term | entry))
        for term in terms
        for entry_id, entry in enumerate(entries)
        if Fraction(len(term & entry), len(term | entry)) >= threshold
    )
    assert (
        collect_sorted_rows(
            find_similar_entries(
                *make_terms_and_catalog_dfs(spark, terms, entries), threshold
            )
        )
        == expected
    )


def test_similarity_join_does_not_shuffle_text_per_token_subset(spark):
    rng = random.Random(4)
    entries = [[rng.randbytes(100).hex() for _ in range(6)] for _ in range(1000)]
    terms = [entry[:5] for entry in entries[:10]]
    shuffle_config = {**NO_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": "16"}
    with settings(spark, shuffle_config), track_shuffle_bytes(spark) as shuffle_bytes:
        matches = collect_sorted_rows(
            find_similar_entries(*make_terms_and_catalog_dfs(spark, terms, entries))
        )

    assert matches == sorted(
        (" ".join(sorted(term)), entry_id, 5 / 6) for entry_id, term in enumerate(terms)
    )
    assert sum(shuffle_bytes) < 4 * sum(
        len(word) for entry in entries for word in entry
    )


def test_best_matches_equal_brute_force_search(spark, word_sets):
    terms, entries = word_sets
    expected = []
    for term in terms:
        matching_ids = [
            entry_id for entry_id, entry in enumerate(entries) if term <= entry
        ]
        best_id = min(
            matching_ids, key=lambda entry_id: (-(entry_id % 3), entry_id), default=None
        )
        expected.append((" ".join(sorted(term)), best_id, len(matching_ids)))

    matches = find_best_matches(*make_terms_and_catalog_dfs(spark, terms, entries))
    assert collect_sorted_rows(
        matches.select("search_term", "entry_id", "match_count")
    ) == sorted(expected)


def test_frequent_tokens_do_not_inflate_candidate_pairs(spark):
    names = [
        {f"brand{a}", f"scent{b}", f"kind{c}"}
        for a, b, c in product(range(10), repeat=3)
    ]
    terms, catalog = make_terms_and_catalog_dfs(spark, names, names)
    assert (
        generate_candidate_pairs(
            *sort_tokens_by_frequency(
                terms.selectExpr("split(search_term, ' ') tokens"), catalog
            )
        ).count()
        == 1000
    )


def test_finds_match_at_end_of_long_text(spark):
    long_text = [*(f"filler{i}" for i in range(50_000)), "fig", "soap"]
    matches = find_best_matches(
        *make_terms_and_catalog_dfs(spark, [{"fig", "soap"}], [long_text])
    )
    assert collect_rows(matches.select("entry_id", "match_count")) == [(0, 1)]


def test_search_request_sets_page_size_and_timeout_then_sleeps(monkeypatch):
    requests, sleep_calls = [], []

    def raise_rate_limit_error(request, data, timeout):
        requests.append((parse_qs(urlsplit(request.full_url).query), timeout))
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", None, BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    monkeypatch.setattr("shopstrata.sources.product_search.sleep", sleep_calls.append)
    response = ProductSearch("https://search.invalid/").ask("crème & co")

    ((parameters, timeout),) = requests
    assert (parameters["search_terms"], parameters["page_size"], timeout) == (
        ["crème & co"],
        ["1"],
        5,
    )
    assert (response["http_status"], response["body"], sleep_calls) == (
        429,
        "slow down",
        [0.2],
    )


def test_retries_only_terms_without_successful_response(example, warehouse):
    def flaky_get(url, timeout):
        if "oil" in url:
            raise TimeoutError
        return 200, '{"count": 1}'

    def run_ingestion(get):
        client = ProductSearch(
            "https://search.invalid/", pause=0, connections=2, get=get
        )
        return collect_sorted_rows(
            ingest_search_responses(example, warehouse, client).select(
                "search_term", "http_status"
            )
        )

    assert run_ingestion(flaky_get) == [
        ("Acme oil", None),
        ("Acme soap", 200),
        ("soap", 200),
    ]
    assert run_ingestion(lambda url, timeout: (200, '{"count": 2}')) == [
        ("Acme oil", 200)
    ]
    enriched = enriched_products(example.products, warehouse.lookup_responses)
    assert collect_sorted_rows(enriched.select("product_id", "match_count")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_interrupted_ingestion_keeps_committed_responses_and_resumes_pending_terms(
    spark, small_export, warehouse
):
    shop = Export(spark, small_export)
    client = ProductSearch(
        "https://search.invalid/",
        pause=0.001,
        connections=1,
        get=lambda url, timeout: (200, "{}"),
    )
    with stopping_at_commit(warehouse.root, committed=True):
        ingest_search_responses(shop, warehouse, client, seconds_per_commit=0.005)
    committed_count = warehouse.lookup_responses.count()
    resumed_count = ingest_search_responses(
        shop, warehouse, client, seconds_per_commit=0.005
    ).count()

    assert committed_count > 0
    assert resumed_count > 0
    terms = find_pending_lookups(shop.products, shop.lookup_responses).select(
        "search_term"
    )
    assert collect_sorted_rows(
        warehouse.lookup_responses.select("search_term")
    ) == collect_sorted_rows(terms)
