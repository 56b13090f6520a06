"""URL filtering with hand-written allow/block rules and a block list of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.bloom import MAX_BLOCKS, bloom_filter_join
from linetally.llm.corpus import null_to_empty, pack_other_columns
from linetally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches credentials, a leading "www.", a trailing dot and the default ports.
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Matches empty query parameters and tracking parameters.
_IGNORED_PARAM_PATTERN = r"^(\z|utm_|gclid=|fbclid=)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default port, repeated and trailing slashes, tracking
    parameters and fragment. The remaining query parameters are sorted.
    """
    host = F.nullif(F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), F.lit(""))
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_IGNORED_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", path, query))


def apply_url_rules(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns based on each page's ``url``.

    The longest matching rule takes precedence, with block rules winning ties. If no rule matches, a page
    is blocked if and only if its canonical URL matches that of a ``url`` in ``block_list``, where the
    scheme is optional. A Bloom filter on the list rules out most pages without a shuffle; only candidate
    matches are shuffled for the exact join. Rules compile to one expression, so use a few hundred at most.

    Null or malformed URLs get an empty host and path and are allowed. Duplicate pages are preserved,
    duplicate or null block list entries have no effect, and existing columns with the added names are replaced.
    """
    entry_url = F.when(F.col("url").rlike(r"^[^/?#]*://"), F.col("url")).otherwise(
        F.concat(F.lit("://"), "url")
    )
    listed_urls = (
        block_list.select(canonical_url(entry_url).alias("canonical"))
        .dropna()
        .distinct()
    )
    parsed = pack_other_columns(
        pages,
        host=url_host("url"),
        path=url_path("url"),
        canonical=canonical_url("url"),
    )
    joined = bloom_filter_join(
        parsed,
        materialize(listed_urls.withColumn("listed", F.lit(True))),
        "canonical",
        max_blocks,
    )

    is_listed = F.col("listed").isNotNull()
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)
        ),
        "listed": is_listed,
    }
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return (
        joined.withColumn("rule", _longest_matching_rule(rules))
        .select(row.alias("row"))
        .select("row.*")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        )
    return matched_rule


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
