"""Allow or block pages by URL host and path using a Bloom filter cascade.

Each URL expands to the keys of all rules that could match it: every host suffix combined with every
path prefix. The candidate keys of the whole corpus form the universe of a cascade that encodes the
rules. Lookups are therefore exact for every page and need no join or shuffle of the pages.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.cascade import BloomFilterCascade, CascadeTooLargeError, build_cascade
from dockcast.llm.frames import unique_column_name, stored, join_aggregate

# A rule key concatenates verdict, host and path. Both verdicts must have the same length.
ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate adult content, gambling, drug sales, spam or ad tracking.
BLOCKED_HOST_KEYWORDS = (
    "adult porn xxx escort casino bets betting poker pills viagra spam warez ads adserver"
).split()

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: str | Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = F.translate(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit(""))


def extract_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def build_keyword_block_rules(
    pages: DataFrame,
    keywords: Iterable[str] = BLOCKED_HOST_KEYWORDS,
    url_column: str = "url",
) -> DataFrame:
    """Build a block rule for each host that contains one of ``keywords`` as a whole word."""
    hosts = pages.select(extract_host(url_column).alias("host"))
    matched = hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    )
    return matched.distinct().withColumns({"path": F.lit(""), "verdict": F.lit(BLOCK)})


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``key``, number of host ``labels`` and path ``length``."""
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
    )
    return rules.filter(is_valid).select(
        F.concat("verdict", host, path).cast("binary").alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    )


@dataclass(frozen=True)
class _RuleShapes:
    """The distinct host label counts and path lengths in the rule set."""

    labels: list[int]
    lengths: list[int]

    def fitting_keys(self, urls: pa.StructArray) -> pa.ListArray:
        """Return each URL's candidate rule keys for these shapes, highest priority first."""
        candidates = []
        for url in urls.to_pylist():
            host_labels = url["host"].split(".")
            hosts = {".".join(host_labels[-count:]) for count in self.labels}
            paths = {url["path"][:length] for length in self.lengths}
            keys = map("".join, product((ALLOW, BLOCK), hosts, paths))
            candidates.append(
                sorted(keys, key=lambda key: (len(key), key), reverse=True)
            )
        return pa.array(candidates, pa.list_(pa.binary()))


def _keys(shapes: _RuleShapes, parts_column: str) -> Column:
    @F.arrow_udf("array<binary>")
    def generate_candidate_keys(urls: pa.Array) -> pa.Array:
        return shapes.fitting_keys(urls)

    return F.explode(generate_candidate_keys(parts_column)).alias("key")


def _match_rules_by_cascade(
    cascade: BloomFilterCascade, shapes: _RuleShapes, parts_column: str
) -> Column:
    @F.arrow_udf("string")
    def find_best_match(urls: pa.Array) -> pa.Array:
        candidates = shapes.fitting_keys(urls)
        hits = np.flatnonzero(cascade.contains(keys := candidates.flatten()))
        rows, first_hits = np.unique(
            candidates.value_parent_indices().take(hits), return_index=True
        )
        best_indices = np.full(len(urls), -1)
        best_indices[rows] = hits[first_hits]
        return keys.take(pa.array(best_indices, mask=best_indices < 0)).cast(
            pa.string()
        )

    return find_best_match(parts_column)


def _match_rules_by_join(
    urls: DataFrame, rule_keys: DataFrame, shapes: _RuleShapes
) -> DataFrame:
    """Match rules with a join, for rule sets too large to send to every task."""
    (parts_column,) = urls.columns
    key = F.col("key").cast("string")
    hits = (
        urls.distinct()
        .select(parts_column, _keys(shapes, parts_column))
        .join(rule_keys, "key", "semi")
    )
    return hits.groupBy(parts_column).agg(F.max_by(key, F.struct(F.length(key), key)))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = 64 << 20,
    url_column: str = "url",
    rule_column: str = "rule",
    verdict_column: str = "verdict",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains by path prefix; its path must be empty or start with a slash. The longest match
    wins, and block takes precedence on ties. If nothing matches, the rule is null and the verdict
    is ``default``. The cascade uses about two bytes per rule; above ``max_filter_bytes``, matching
    falls back to an equivalent join.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Long URLs
    are not truncated. Malformed rules are ignored and duplicate rules count once. Duplicate pages
    get identical results, and empty input gives empty output. Existing columns with the output
    names are overwritten; all others pass through.
    """
    rule_keys = stored(_build_rule_keys(rules), "rules")
    shapes = _RuleShapes(
        *rule_keys.agg(F.collect_set("labels"), F.collect_set("length")).first()
    )
    parts_column = unique_column_name(pages, "parts")
    match_column = unique_column_name(pages, "found")
    parts = F.struct(
        extract_host(url_column).alias("host"), extract_path(url_column).alias("path")
    )
    pages = pages.withColumn(parts_column, parts)
    try:
        universe = pages.select(_keys(shapes, parts_column))
        cascade = build_cascade(rule_keys.select("key"), universe, max_filter_bytes)
        pages = pages.withColumn(
            match_column, _match_rules_by_cascade(cascade, shapes, parts_column)
        )
    except CascadeTooLargeError:
        best_matches = _match_rules_by_join(
            pages.select(parts_column), rule_keys, shapes
        )
        pages = join_aggregate(
            pages, best_matches.toDF(parts_column, match_column), [parts_column], "left"
        )
    output_columns = {
        "host": F.col(parts_column)["host"],
        "path": F.col(parts_column)["path"],
        rule_column: F.substr(match_column, F.lit(len(ALLOW) + 1)),
        verdict_column: F.coalesce(
            F.left(match_column, F.lit(len(ALLOW))), F.lit(default)
        ),
    }
    return pages.withColumns(output_columns).drop(parts_column, match_column)
