"""Allow or block URLs by host and path patterns.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined
to candidate rules on their tokens, and only the candidates' regular expressions are evaluated, so
the cost per URL does not grow with the length of the rule list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import ascii_lower
from pricetide.operators.skew import join_lookup, salted_join
from pricetide.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip alphanumeric runs next to a wildcard, since they may be only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict, url` per distinct `page_id, url` in `pages`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. A null
    id is treated like any other id, and duplicate rows produce one output row. Long URLs are not
    truncated, and empty input returns no rows.

    `rules` has columns `host, path, verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. `*` matches any characters within the host or the path. A
    null host or path matches anything, and rules whose verdict is not in `VERDICTS` are ignored.
    The longest matching rule wins; ties prefer block over allow, then the lexicographically last
    rule. If no rule matches, `rule` is null and the verdict is `default`.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host_path = F.concat("host", "path")
    url_tokens = parsed_urls.withColumn(
        "token", F.explode(_extract_tokens(host_path, _TOKEN_PATTERN))
    )
    candidates = join_lookup(
        url_tokens, index_rules(rules, url_tokens), "token", spread_by="page_id"
    )
    priority = F.struct(F.length("rule"), "verdict", "rule")
    return (
        candidates.withColumn(
            "fitting", F.when(F.rlike(host_path, "pattern"), priority)
        )
        .filter(F.col("fitting").isNotNull() | (F.col("token") == _CATCH_ALL_TOKEN))
        .groupBy(*parsed_urls.columns)
        .agg(F.max("fitting").alias("winner"))
        .select(
            "page_id",
            "host",
            "path",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
            "url",
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest token in `url_tokens`, returning `rule, verdict, pattern, token`."""
    host = ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    trailing_wildcard = F.when(path == "", "").otherwise("*")
    pattern = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = rules.filter(F.col("verdict").isin(*VERDICTS)).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.explode(
            _extract_tokens(
                F.concat(host, path, trailing_wildcard), _WHOLE_TOKEN_PATTERN
            )
        ).alias("token"),
    )
    frequencies = url_tokens.groupBy("token").count()
    is_catch_all = F.col("token") == _CATCH_ALL_TOKEN
    sort_key = F.struct(
        is_catch_all, F.coalesce("count", F.lit(0)), -F.length("token"), "token"
    )
    return materialize(
        salted_join(rule_tokens, frequencies, "token", spread_by="rule", how="left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_union(tokens, F.array(F.lit(_CATCH_ALL_TOKEN)))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
