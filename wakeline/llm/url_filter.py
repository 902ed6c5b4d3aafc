"""Allow and block rules for URLs, applied through Bloom filter cascades instead of a join.

Each URL expands to a few candidate keys, one for each host suffix and path prefix that a rule could
match. The keys of all pages form the key universe. One cascade tests whether a key is a rule, and a
second tests whether that rule blocks. Pages are evaluated without a shuffle, so host skew has no effect.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.bloom_cascade import build_cascade
from wakeline.llm.frames import unique_column_name

ALLOW, BLOCK = "allow", "block"


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(
        F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build the rule keys that could match ``host`` and ``path``, longest host first.

    Host suffixes are limited to ``max_labels`` labels, and path prefixes to ``path_lengths``.
    """
    lengths = F.lit(path_lengths).cast("array<int>")

    def build_suffix_keys(n_labels: int) -> Column:
        suffix = F.substring_index("host", ".", -n_labels)
        return F.transform(
            lengths, lambda length: F.concat(suffix, F.substring("path", 1, length))
        )

    return F.array_distinct(F.concat(*map(build_suffix_keys, range(max_labels, 0, -1))))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that matches each page's ``url``, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. A null or empty rule path matches any path;
    otherwise it must start with ``/``. The longest rule takes precedence, with ties going to the longer
    host. A rule listed with both verdicts blocks. Rules without a host or verdict are ignored, and other
    malformed rules raise ``ValueError``.

    Unmatched pages, including null URLs and URLs without ``://``, get a null rule and the ``default``
    verdict. Every row is evaluated, including duplicates, and URL length is unlimited. The four output
    columns overwrite any of the same name, and other columns are preserved. Either input may be empty.
    """
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    rules = (
        rules.select(
            _lower_ascii(host).alias("host"),
            F.coalesce(path, F.lit("")).alias("path"),
            verdict,
        )
        .filter((host != "") & verdict.isNotNull())
        .withColumn("key", F.concat(host, path))
    )
    is_malformed = (
        ~verdict.isin(ALLOW, BLOCK)
        | host.contains("/")
        | ((path != "") & ~path.startswith("/"))
    )
    max_labels, path_lengths, malformed_key = rules.agg(
        F.max(F.size(F.split(host, r"\."))),
        F.collect_set(F.length(path)),
        F.min(F.when(is_malformed, F.col("key"))),
    ).first()
    if malformed_key is not None:
        raise ValueError(
            f"The rule for {malformed_key!r} needs a bare host, a path from '/' and allow or block"
        )

    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = _candidate_keys(max_labels or 1, sorted(path_lengths))
    rule_cascade = build_cascade(
        rules, parsed_pages.select(F.explode(keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter(verdict == BLOCK), rules)

    def match_rules(candidates: pa.Array) -> pa.Array:
        is_rule = rule_cascade.contains(candidates.flatten())
        matches = candidates.flatten().filter(is_rule)
        page_idx = pc.list_parent_indices(candidates).to_numpy()[is_rule]
        order = np.lexsort((-pc.utf8_length(matches).to_numpy(), page_idx))
        matched_pages, first_idx = np.unique(page_idx[order], return_index=True)
        best_idx = np.full(len(candidates), -1)
        best_idx[matched_pages] = order[first_idx]
        best_idx = pa.array(best_idx, mask=best_idx < 0)
        verdicts = (
            pc.if_else(block_cascade.contains(matches), BLOCK, ALLOW)
            .take(best_idx)
            .fill_null(default)
        )
        return pa.StructArray.from_arrays(
            [matches.take(best_idx), verdicts], ["rule", "verdict"]
        )

    result_col = unique_column_name(parsed_pages, "outcome")
    evaluated = parsed_pages.withColumn(
        result_col, F.arrow_udf(match_rules, "rule string, verdict string")(keys)
    )
    return evaluated.withColumns(
        {name: F.col(result_col)[name] for name in ("rule", "verdict")}
    ).drop(result_col)
