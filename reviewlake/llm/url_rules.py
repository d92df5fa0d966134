"""Allow and block rules for URLs, indexed by their rarest literal token. Built-in functions only.

A rule list may have millions of entries, too many to test against each URL. Each rule is therefore
indexed by one token that any matching URL must contain. Joining on a URL's tokens yields a few
candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.documents import as_lookup_table
from reviewlake.operators.joins import null_safe_join
from reviewlake.runtime import pin

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, as they may be only part of the URL's token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL, as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short (verdict, host, path) list. Read long lists from storage."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_target() -> Column:
    """Concatenate host and path with a delimiter that neither can contain."""
    return F.concat("host", F.lit("#"), "path")


def _tokens(text: Column, pattern: str) -> Column:
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")


def _wildcard_to_regex(pattern_col: str, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern_col, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse each ``url``, returning ``page_id``, ``host`` and ``path``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path continues to ``?``, ``#`` or the end. Both are empty for a null ``url`` or
    one without ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``regex`` and rarest ``token`` in ``urls``."""
    normalized_rules = rules.dropna(subset=["verdict", "host"]).select(
        "verdict",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    host_regex, path_regex = _wildcard_to_regex("host", "[^#]*"), _wildcard_to_regex(
        "path", ".*"
    )
    rule_tokens = normalized_rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.concat(F.lit(r"(?s)^(?:[^#]*\.)?"), host_regex, F.lit("#"), path_regex).alias(
            "regex"
        ),
        _tokens(F.concat(_match_target(), F.lit("*")), _WHOLE_TOKEN_PATTERN),
    )
    token_lookup = as_lookup_table(pin(rule_tokens.select("token").distinct()))
    url_tokens = urls.select(_tokens(_match_target(), _TOKEN_PATTERN)).join(
        token_lookup, "token", "left_semi"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        null_safe_join(
            rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left"
        )
        .groupBy("rule", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the winning ``rule`` and ``verdict`` for each page.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns; the last two support ``*`` wildcards.
    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule takes precedence, and ``block`` wins ties. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A rule with a null verdict or host is ignored, and one without a path matches every path.
    Duplicate pages are preserved, ids may be null, and other columns of either table are ignored.
    """
    urls = split_urls(pages)
    rule_index = as_lookup_table(pin(index_rules(rules, urls)))
    candidates = urls.select("*", _tokens(_match_target(), _TOKEN_PATTERN)).join(
        rule_index, "token"
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    # Including the page id in the key avoids skew from a very common host or URL.
    best_matches = (
        candidates.filter(F.regexp_like(_match_target(), "regex"))
        .groupBy(*urls.columns)
        .agg(F.max(precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    joined = null_safe_join(urls, best_matches, urls.columns, "left")
    return joined.select(*urls.columns, "best.rule", verdict)
