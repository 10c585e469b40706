"""Filter pages by URL without joining them to the allowlist or blocklist.

Rules and blocked domains are stored as keys in a Bloom filter cascade. Each URL is expanded into
every key that could match it, and the cascade is built against all such keys in the corpus, so
lookups are exact. Pages are then evaluated without being shuffled.
"""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.errors import RuleError
from mergeproof.functions.names import column
from mergeproof.llm.bloom import BloomCascade, first_level_probe_count
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.text import lower_ascii, null_to_empty
from mergeproof.llm.urls import normalize_host, extract_host, extract_path
from mergeproof.sources.scratch import materialize, materialize_steps

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Maximum entries per cascade, which keeps it under 64 MB. Larger lists need multiple passes.
CASCADE_KEYS = 8_000_000
_DOMAIN = "domain"


def find_domains_with_terms(
    pages: DataFrame, terms: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Return the distinct hosts, as ``domain``, that contain any of ``terms`` as a whole word."""
    hosts = pages.select(
        normalize_host(extract_host(column(url_column))).alias("domain")
    )
    search_terms = F.lit([term.lower() for term in terms]).cast("array<string>")
    return hosts.filter(
        F.arrays_overlap(F.split("domain", "[^a-z]+"), search_terms)
    ).distinct()


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_column: str = "url",
    cascade_keys: int = CASCADE_KEYS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_domain`` to ``pages``.

    Each rule has a ``verdict`` (allow or block) and matches URLs on its ``host`` or any subdomain
    whose path starts with its ``path``. The longest match wins, and block wins ties. If no rule
    matches, a page is blocked when its host is a ``domain`` in ``blocklist`` or a subdomain of one.

    Null or malformed URLs have an empty host and path and are allowed. Entries without a host are
    ignored, a null path matches all paths, and entries are deduplicated. The output has one row
    per input row. ``pages`` must not change during evaluation.
    """
    entries = materialize(_build_rule_entries(rules, blocklist))
    key_pattern = F.struct("kind", "labels", "width")
    num_entries, kinds, patterns_json = entries.agg(
        F.count("*"),
        F.collect_set("kind"),
        F.to_json(F.sort_array(F.collect_set(key_pattern))),
    ).first()
    if invalid_verdicts := set(kinds) - {ALLOW, BLOCK, _DOMAIN}:
        raise RuleError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {min(invalid_verdicts)!r}"
        )

    url = column(url_column)
    urls_df = pack_input_columns(pages, host=extract_host(url), path=extract_path(url))
    urls_df = urls_df.withColumns(
        {
            "keys": _build_lookup_keys(patterns_json),
            "hits": F.array().cast("array<string>"),
        }
    )
    universe = urls_df.select(F.explode("keys").alias("key"))
    num_passes = max(1, math.ceil(num_entries / cascade_keys))
    universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
    num_probes = first_level_probe_count(num_entries // num_passes, universe_size)

    def append_matches(pass_index: int, df: DataFrame) -> DataFrame:
        entry_keys = entries.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        ).select("key")
        matched_keys = BloomCascade.build(
            entry_keys, universe, num_probes
        ).listed_among(F.col("keys"))
        return df.withColumn("hits", F.concat("hits", matched_keys))

    *earlier_passes, last_pass = [
        partial(append_matches, pass_index) for pass_index in range(num_passes)
    ]
    return _resolve_verdicts(last_pass(materialize_steps(urls_df, earlier_passes)))


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build each entry's key and key pattern (kind, host label count and path length)."""
    entries = rules.select(null_to_empty(F.col("verdict")), "host", "path").union(
        blocklist.select(F.lit(_DOMAIN), "domain", F.lit(""))
    )
    entries = entries.toDF("kind", "host", "path").filter("host <> ''")
    host = lower_ascii(F.col("host"))
    path = null_to_empty(F.col("path"))
    return entries.select(
        F.concat("kind", F.lit(" "), host, path).alias("key"),
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(path).alias("width"),
    ).distinct()


def _build_lookup_keys(patterns_json: str) -> Column:
    """Build a lookup key from the URL's host suffix and path prefix for each key pattern."""

    def build_key(pattern: Column) -> Column:
        host = F.when(
            pattern["kind"] == _DOMAIN, normalize_host(F.col("host"))
        ).otherwise(F.col("host"))
        host_suffix = F.call_function(
            "substring_index", host, F.lit("."), -pattern["labels"]
        )
        return F.concat(
            pattern["kind"], F.lit(" "), host_suffix, F.left("path", pattern["width"])
        )

    patterns = F.from_json(
        F.lit(patterns_json), "array<struct<kind: string, labels: int, width: int>>"
    )
    return F.array_distinct(F.transform(patterns, build_key))


def _resolve_verdicts(df: DataFrame) -> DataFrame:
    def parse_key(key: Column) -> Column:
        kind = F.substring_index(key, " ", 1)
        entry = F.substr(key, F.length(kind) + 2)
        return F.struct(
            F.length(entry).alias("length"), kind.alias("kind"), entry.alias("entry")
        )

    hits = F.transform("hits", parse_key)
    rule = F.array_max(F.filter(hits, lambda hit: hit["kind"] != _DOMAIN))
    domain = F.array_max(F.filter(hits, lambda hit: hit["kind"] == _DOMAIN))["entry"]
    verdict = F.coalesce(rule["kind"], F.when(domain.isNull(), ALLOW), F.lit(BLOCK))
    return unpack_input_columns(
        df, "host", "path", rule=rule["entry"], verdict=verdict, blocked_domain=domain
    )
