"""Allow or block pages using a small set of host and path rules and an arbitrarily large URL blocklist."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    when,
)

from tallyhouse.llm.bloom import MAX_BYTES, BlockedBloomFilter
from tallyhouse.llm.columns import ascii_lower, unpack_row, pack_row
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import lookup_join

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, leading ``www.``, default port, trailing slash, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(
        host != "",
        concat_ws("?", base_url, nullif(array_join(sort_array(params), "&"), lit(""))),
    )


def evaluate_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each ``url``.

    The longest matching rule applies, with ties broken by input order. If no rule matches, a page is blocked
    when it is ``listed``: its canonical URL matches that of a ``url`` in ``blocklist_df``. A Bloom filter of
    at most ``max_filter_bytes`` rules out most pages without a shuffle. Only candidate matches are shuffled
    for an exact hash join, so the verdicts do not depend on the filter's size.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed. Each input
    row is returned exactly once, even if either input contains duplicates. Either input may be empty.
    """
    url = col("url")
    blocked_urls_df = materialize_as_table(
        blocklist_df.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls_df, "canonical", max_filter_bytes)
    df = pages_df.select(pack_row(), canonical_url(url).alias("canonical"))
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates_df = lookup_join(bloom.possible(df), lookup_df, ["canonical"], "left")
    df = candidates_df.unionByName(bloom.impossible(df), allowMissingColumns=True)

    df = df.withColumns(
        {"host": url_host(col("row.url")), "path": url_path(col("row.url"))}
    )
    host = col("host")
    path = col("path")
    is_listed = col("listed").isNotNull()
    rule_matches = [
        (rule, rule.fits(host, path))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    rule_name = coalesce(
        *(when(matches, rule.name) for rule, matches in rule_matches),
        lit(None).cast("string"),
    )
    blocklist_verdict = when(is_listed, "block").otherwise("allow")
    verdict = coalesce(
        *(when(matches, rule.verdict) for rule, matches in rule_matches),
        blocklist_verdict,
    )
    return unpack_row(
        df, host=host, path=path, rule=rule_name, verdict=verdict, listed=is_listed
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
