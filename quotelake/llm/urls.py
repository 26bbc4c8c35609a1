"""Parse URLs and match them against allow/block rules by host and path."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.frames import ascii_lower

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased, or an empty string."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or an empty string."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching `rule` and its `verdict`, or null. Ties go to the rule listed first.

    A rule such as `example.org/news/` matches paths starting with `/news/` on that host and its subdomains.
    """
    match_exprs = []
    for rule in sorted(rules, key=len, reverse=True):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule} must be {ALLOW} or {BLOCK}.")
        rule_host, slash, rule_path = rule.partition("/")
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
