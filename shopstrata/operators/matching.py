"""Match search terms against a bulk catalogue by their tokens.

Both matchers are exact. Product names draw on a small vocabulary, so a plain join on tokens would
pair each term with a fixed fraction of the whole catalogue. The joins here use selective keys that
few non-matching pairs share.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.text import tokens
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.session import materialise, run_concurrently

# Token sets up to this size have few enough subsets to enumerate.
_MAX_SUBSET_JOIN_TOKENS = 8
# An entry that contains this many of a term's rarest tokens is compared with the whole term.
_MAX_PREFIX_DEPTH = 3
_TOKENS_BY_FREQUENCY_SQL = "sort_array(collect_set(struct(count, token))).token ordered"


def _explode_tokens(df: DataFrame, *keep_cols: str) -> DataFrame:
    # explode_outer stops Spark from inferring a non-empty filter that would tokenise a second time.
    return df.select(*keep_cols, F.explode_outer("tokens").alias("token"))


def find_best_matches(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best matching entry and the match count for each distinct ``search_term``.

    An entry matches if it contains all of the term's tokens. The best match is the most popular, with
    ties broken by the smallest id. See :func:`generate_candidate_pairs` for how pairs are pruned
    before the full comparison.
    """
    terms = materialise(
        terms.select("search_term", tokens("search_term").alias("tokens")), "terms"
    )
    token_sets, entries = sort_tokens_by_frequency(
        terms.select("tokens").distinct(), catalog
    )
    candidates = generate_candidate_pairs(token_sets, entries).join(entries, "entry_id")
    matches = candidates.filter("size(array_except(tokens, ordered)) = 0")

    # Nulls sort first, and the bitwise complement of the id makes max() prefer the smallest id.
    best_match = F.expr(
        "max(struct(popularity, ~entry_id, entry_id, nutri_grade, eco_grade)) best"
    )
    match_stats = matches.groupBy("tokens").agg(
        best_match, F.count("*").alias("matches")
    )
    return lookup_join(
        terms, match_stats, "tokens", "left", spread_by="search_term"
    ).selectExpr(
        "search_term",
        "best.entry_id",
        "best.nutri_grade",
        "best.eco_grade",
        "zeroifnull(matches) match_count",
    )


def sort_tokens_by_frequency(
    token_sets: DataFrame, catalog: DataFrame
) -> list[DataFrame]:
    """Return the token sets and deduplicated entries, with their tokens sorted rarest first in ``ordered``.

    Tokens that appear in no token set are dropped.
    """
    vocabulary = materialise(
        _explode_tokens(token_sets).groupBy("token").count(), "vocabulary"
    )

    def sort_tokens(df: DataFrame, *keys: str) -> DataFrame:
        postings = lookup_join(
            _explode_tokens(df, *keys), vocabulary, "token", spread_by=keys[0]
        )
        return materialise(
            postings.repartition(keys[0])
            .groupBy(*keys)
            .agg(F.expr(_TOKENS_BY_FREQUENCY_SQL)),
            "ordered",
        )

    entries = catalog.withColumn("tokens", tokens("text"))
    return run_concurrently(
        catalog.sparkSession,
        partial(sort_tokens, token_sets, "tokens"),
        partial(
            sort_tokens, entries, "entry_id", "popularity", "nutri_grade", "eco_grade"
        ),
    )


def generate_candidate_pairs(token_sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate (``entry_id``, ``tokens``) pairs that include every true match exactly once.

    The token sets form a prefix tree, rarest token first, and each entry traverses the prefixes it
    contains. At each node it takes the cheaper option: pair with every set in the subtree if they do
    not outnumber its remaining tokens, or else extend the prefix with each of those tokens. This
    avoids a join explosion on tokens that many terms share.
    """
    depth_expr = (
        f"explode(sequence(1, least(size(ordered), {_MAX_PREFIX_DEPTH}))) depth"
    )
    set_prefixes = token_sets.selectExpr("*", depth_expr).selectExpr(
        "array_join(slice(ordered, 1, depth), ' ') prefix",
        "depth = size(ordered) ends_here",
        "tokens",
    )
    prefix_counts = materialise(
        set_prefixes.groupBy("prefix").agg(F.count("*").alias("sets")), "prefixes"
    )

    levels = []
    frontier = entries.selectExpr(
        "entry_id", "posexplode(reverse(ordered)) AS (later, prefix)"
    )
    for depth in range(1, _MAX_PREFIX_DEPTH + 1):
        should_stop = F.expr("sets <= later") | F.lit(depth == _MAX_PREFIX_DEPTH)
        visited = lookup_join(
            frontier, prefix_counts, "prefix", spread_by="entry_id"
        ).withColumn("stops", should_stop)
        levels.append(visited := materialise(visited, "walk"))
        frontier = (
            visited.filter("NOT stops")
            .join(entries, "entry_id")
            .selectExpr(
                "entry_id",
                "prefix",
                "posexplode(slice(reverse(ordered), 1, later)) AS (later, token)",
            )
            .selectExpr("entry_id", "later", "concat(prefix, ' ', token) prefix")
        )
    # An entry that descends further must still be paired with the sets that end at the current prefix.
    prefix_index = set_prefixes.selectExpr(
        "prefix",
        "explode(if(ends_here, array(true, false), array(true))) stops",
        "tokens",
    )
    candidates = lookup_join(
        union_all(levels), prefix_index, ["prefix", "stops"], spread_by="entry_id"
    )
    return candidates.select("entry_id", "tokens")


def find_similar_entries(
    terms: DataFrame, catalog: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return all pairs of distinct ``search_term`` and entry whose ``similarity`` is at least the threshold.

    Uses Jaccard similarity: the size of the token intersection divided by the size of the union.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = catalog.select("entry_id", "text").distinct()
    terms, entries = run_concurrently(
        catalog.sparkSession,
        partial(
            materialise,
            terms.select("search_term", tokens("search_term").alias("tokens")),
            "terms",
        ),
        partial(
            materialise,
            texts.select("entry_id", tokens("text").alias("tokens")),
            "entries",
        ),
    )

    max_short_length = math.ceil((_MAX_SUBSET_JOIN_TOKENS + 1) * threshold) - 1
    is_short = F.size("tokens") <= max_short_length
    pairs = _match_by_prefix(terms.filter(~is_short), entries, threshold)
    if max_short_length:
        pairs = pairs.unionByName(
            _match_by_subset(
                terms.filter(is_short), entries, max_short_length, threshold
            )
        )
    return pairs.selectExpr("search_term", "entry_id", "shared / in_either similarity")


def _match_by_subset(
    terms: DataFrame, entries: DataFrame, max_term_length: int, threshold: Fraction
) -> DataFrame:
    """Find similar pairs for short terms by joining on shared token subsets.

    Both sides enumerate the token subsets that could be the intersection of a similar pair. The join
    key also includes the term's number of extra tokens, so pairs with equal keys meet the threshold.
    A text has many subsets, so only their hashes are shuffled. The candidate pairs are then verified
    against their actual tokens.
    """
    overlaps = [
        (shared, term_extra, entry_extra)
        for shared in range(1, max_term_length + 1)
        for term_extra in range(max_term_length - shared + 1)
        for entry_extra in range(_MAX_SUBSET_JOIN_TOKENS - shared + 1)
        if Fraction(shared, shared + term_extra + entry_extra) >= threshold
    ]
    # Wrap the id in a struct to make the join null-safe.
    entries = entries.select(F.struct("entry_id").alias("entry"), "tokens")
    term_keys = _explode_subset_keys(
        terms,
        {
            (shared + term_extra, shared, term_extra)
            for shared, term_extra, _ in overlaps
        },
    )
    entry_keys = _explode_subset_keys(
        entries,
        {
            (shared + extra, shared, term_extra)
            for shared, term_extra, extra in overlaps
        },
    )
    key_matches = lookup_join(
        entry_keys, materialise(term_keys, "subsets"), "key", spread_by="entry"
    )
    pairs = materialise(key_matches.select("search_term", "entry").distinct(), "pairs")
    candidates = lookup_join(
        pairs,
        terms.withColumnRenamed("tokens", "term_tokens"),
        "search_term",
        spread_by="entry",
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        lookup_join(
            candidates, entries, "entry", spread_by="search_term", profile=pairs
        )
        .withColumn("shared", F.size(F.array_intersect("tokens", "term_tokens")))
        .selectExpr(
            "search_term",
            "entry.entry_id",
            "shared",
            "size(tokens) + size(term_tokens) - shared in_either",
        )
        .filter(f"shared * {denominator} >= in_either * {numerator}")
    )


def _explode_subset_keys(
    df: DataFrame, subset_specs: set[tuple[int, int, int]]
) -> DataFrame:
    """For each (size, subset size, term_extra) spec, emit a hashed ``key`` per token subset of rows of that size."""
    structs_by_size = {size: [] for size, _, _ in sorted(subset_specs)}
    for size, subset_size, term_extra in sorted(subset_specs):
        masks = (
            sum(1 << index for index in indices)
            for indices in combinations(range(size), subset_size)
        )
        structs_by_size[size] += [
            f"struct({mask} AS mask, {term_extra} AS term_extra)" for mask in masks
        ]
    branches = " ".join(
        f"WHEN {size} THEN array({', '.join(structs)})"
        for size, structs in structs_by_size.items()
    )
    return (
        df.selectExpr("*", f"inline(CASE size(tokens) {branches} END)")
        .selectExpr(
            "*",
            "xxhash64(filter(tokens, (token, index) -> getbit(mask, index) = 1), term_extra) key",
        )
        .drop("tokens", "mask", "term_extra")
    )


def _match_by_prefix(
    terms: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find similar pairs for long terms using two-token prefix filtering (Wang, Li and Feng, 2012).

    With tokens in a global order, rarest among the terms first, the first two tokens that similar sets
    share fall within a short prefix of both. The join key is such a token pair plus the term's length.
    Entries that are too long or contain too few of the terms' tokens are pruned early.
    """
    numerator, denominator = threshold.as_integer_ratio()
    frequencies = _explode_tokens(terms).groupBy("token").count()
    term_lengths = F.lit(
        sorted(terms.select(F.collect_set(F.size("tokens"))).first()[0])
    ).cast("array<int>")

    def sort_tokens(df: DataFrame, *keys: str) -> DataFrame:
        postings = _explode_tokens(
            df.withColumn("length", F.size("tokens")), *keys, "length"
        )
        known_tokens = lookup_join(postings, frequencies, "token", spread_by=keys[0])
        return known_tokens.groupBy(*keys, "length").agg(
            F.expr(_TOKENS_BY_FREQUENCY_SQL)
        )

    def generate_signatures(df: DataFrame, min_overlap: str) -> DataFrame:
        # Append an empty sentinel token so that sets which only need an overlap of one still form a pair.
        prefix_expr = f"slice(array_append(ordered, ''), 1, int(greatest(size(ordered) - ({min_overlap}) + 2, 0))) front"
        first_tokens = df.selectExpr("*", prefix_expr).selectExpr(
            "*", "posexplode(front) AS (place, one)"
        )
        return first_tokens.selectExpr(
            "* EXCEPT (front, place)",
            "explode(slice(front, place + 2, size(front))) other",
        )

    term_keys = generate_signatures(
        sort_tokens(terms, "search_term"),
        f"(length * {numerator} + {denominator - 1}) div {denominator}",
    )
    term_keys = term_keys.withColumnsRenamed(
        {"length": "term_length", "ordered": "term_ordered"}
    )
    size = F.size("tokens")
    valid_lengths = F.filter(
        term_lengths,
        lambda length: F.least(length, size) * denominator
        >= F.greatest(length, size) * numerator,
    )
    entries = sort_tokens(
        entries.withColumn("fitting", valid_lengths).filter("size(fitting) > 0"),
        "entry_id",
        "fitting",
    )
    entry_keys = generate_signatures(
        materialise(entries, "entries").selectExpr(
            "* EXCEPT (fitting)", "explode(fitting) term_length"
        ),
        f"((length + term_length) * {numerator} + {numerator + denominator - 1}) div {numerator + denominator}",
    )
    return (
        lookup_join(
            entry_keys, term_keys, ["one", "other", "term_length"], spread_by="entry_id"
        )
        .withColumn("common", F.array_intersect("ordered", "term_ordered"))
        .filter("get(common, 0) = one AND nvl(get(common, 1), '') = other")
        .selectExpr(
            "search_term",
            "entry_id",
            "size(common) shared",
            "length + term_length - size(common) in_either",
        )
        .filter(f"shared * {denominator} >= in_either * {numerator}")
    )
