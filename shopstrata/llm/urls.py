"""Classify URLs against allow and block patterns, scaling to millions of patterns.

A pattern is a host followed by a path prefix, such as ``example.com/de/``. It matches that host and
all its subdomains, and ``*`` matches any characters within the host or the path.

A token is a maximal run of ASCII letters and digits. A URL can match a pattern only if it contains all
the pattern's literal tokens, so each pattern is indexed by the token found in the fewest URLs. Joining
on the token gives each URL its candidate rules, and only their regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise

VERDICTS = ("allow", "block")

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude runs adjacent to a wildcard, which may be only part of a token in the URL.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Catch-all token added to every URL. It is the join key for patterns with no literal token.
_WILDCARD = "*"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    ``pages`` has ``page_id`` and ``url``, and ``rules`` has ``pattern`` and ``verdict``. Ties on length are
    broken in favour of block rules, then the lexicographically smaller pattern. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lower-cased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. All rows are
    preserved, including duplicates and long URLs, and the four output columns overwrite any existing
    columns with the same names. Rules with a null or empty pattern or a null verdict are ignored, an
    unknown verdict raises an error, and either DataFrame may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": host, "path": path}
    )

    distinct_urls = materialise(
        parsed_pages.select("host", "path").distinct(), "addresses"
    )
    tokens = distinct_urls.select(
        "*",
        F.explode(
            F.array_append(_extract_tokens(_TOKEN, "host", "path"), _WILDCARD)
        ).alias("token"),
    )
    rule_index = materialise(index_rules(rules, tokens), "rules")
    tokens = tokens.withColumn("address", F.concat("host", "path"))
    candidates = lookup_join(tokens, rule_index, "token", spread_by="address")
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != "block", "rule", "verdict"
    )
    best_matches = (
        candidates.filter("address RLIKE regex")
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("best"))
    )
    verdicts = materialise(
        best_matches.select("host", "path", "best.rule", "best.verdict"), "verdicts"
    )

    # Force a sort-merge join: both sides grow with the pages, but compress so well that Spark underestimates them.
    classified_pages = lookup_join(
        parsed_pages,
        verdicts.hint("merge"),
        ["host", "path"],
        "left",
        spread_by="page_id",
    )
    return classified_pages.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, its ``regex`` and its literal ``token`` found in the fewest URLs."""
    valid_verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
    verdict = valid_verdict.otherwise(
        F.raise_error(F.concat(F.lit("Unknown verdict: "), "verdict"))
    ).alias("verdict")
    rules = rules.filter("pattern <> '' AND verdict IS NOT NULL").select(
        F.col("pattern").alias("rule"), verdict
    )
    host = F.translate(
        F.substring_index("rule", "/", 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    path = F.substr("rule", F.length(host) + 1)

    literals = _extract_tokens(_LITERAL_TOKEN, host, F.concat(path, F.lit("*")))
    rule_tokens = rules.select("*", F.explode_outer(literals).alias("token")).fillna(
        {"token": _WILDCARD}
    )
    token_counts = lookup_join(
        rule_tokens,
        url_tokens.groupBy("token").count(),
        "token",
        "left",
        spread_by="rule",
    )
    rarest_token = F.min_by(
        "token", F.struct(F.coalesce("count", F.lit(0)), "token")
    ).alias("token")

    # Atomic groups match each literal part of the path at its first occurrence, so wildcards never backtrack.
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, wildcard="[^/]*"),
        F.lit(r"(?=/|\z)(?>"),
        _glob_to_regex(path, wildcard=")(?>.*?"),
        F.lit(")"),
    )
    return (
        token_counts.groupBy("rule", "verdict")
        .agg(rarest_token)
        .withColumn("regex", regex)
    )


def _extract_tokens(token_regex: str, host: Column | str, path: Column | str) -> Column:
    """Extract the distinct tokens of a host and a path, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_regex), 0) for part in (host, path)
    )
    return F.array_union(
        host_tokens, F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    )


def _glob_to_regex(pattern: Column, wildcard: str) -> Column:
    return F.replace(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard),
    )
