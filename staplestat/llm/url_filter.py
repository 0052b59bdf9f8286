"""URL allowlist and blocklist filtering, using a trie keyed by reversed host labels and then path segments."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.llm.expressions import lower_ascii, url_host, url_path
from staplestat.llm.rows import join_annotations, unused_column_name
from staplestat.operators.bloom import attach_sparse
from staplestat.session import MAX_BROADCAST_BYTES, get_size_limit
from staplestat.sources.scratch import materialize_with_metrics, stage

ALLOW, BLOCK = "allow", "block"

# Field order defines match precedence: the longest rule wins, and block takes priority over allow on ties.
_MATCH = pa.struct({"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()})
_MATCH_DDL = "length int, verdict string, rule string"

# Sentinel key for the path subtree of a host node, and for the rules of a path node.
_SUBTREE_KEY = None

# Python memory footprint of one trie node (a dict and its key). A rule needs one node per host label and path
# segment, two for the `_SUBTREE_KEY` levels, and one for its match.
_NODE_BYTES = 240


def _build_trie(rules: Iterable[dict]) -> dict:
    """Build a trie of nested dicts. Each rule's leaf key is its last path segment, which is often empty."""
    root = {}
    for rule in rules:
        *parent_segments, last_segment = rule["path"].split("/")
        node = root
        for key in (
            *reversed(rule["host"].split(".")),
            _SUBTREE_KEY,
            *parent_segments,
            _SUBTREE_KEY,
        ):
            node = node.setdefault(key, {})
        node[last_segment] = tuple(rule["match"].values())
    return root


def _estimate_trie_bytes() -> Column:
    """Return an aggregate for the trie's worst-case memory usage, assuming that rules share no nodes."""
    n_nodes = (
        F.regexp_count("host", F.lit(r"\.")) + F.regexp_count("path", F.lit("/")) + 5
    )
    return F.sum(_NODE_BYTES * n_nodes + 2 * F.octet_length("match.rule"))


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield every matching rule by traversing the host labels and, at each label, the path segments."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        trie = trie.get(label)
        if trie is None:
            return
        node = trie.get(_SUBTREE_KEY)
        for segment in segments:
            if node is None:
                break
            leaves = node.get(_SUBTREE_KEY, {})
            prefixes = (
                leaves
                if len(leaves) <= len(segment)
                else (segment[:end] for end in range(len(segment) + 1))
            )
            yield from (
                leaves[prefix]
                for prefix in prefixes
                if prefix in leaves and segment.startswith(prefix)
            )
            node = node.get(segment)


def _match_by_broadcast(rules: DataFrame) -> Column:
    trie = rules.sparkSession.sparkContext.broadcast(
        _build_trie(rules.toArrow().to_pylist())
    )

    @F.arrow_udf(_MATCH_DDL)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_iter_matching_rules(trie.value, *url), default=(0, None, None))
                for url in urls
            ],
            _MATCH,
        )

    return find_longest_match("host", "path")


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each distinct URL's longest match by joining its domain suffixes and path prefixes to the rules."""
    n_labels = F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\."))))
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
    )
    domains = (
        stage(urls.distinct())
        .withColumn("n_labels", n_labels)
        .withColumn("domain", domain)
    )
    nodes = rules.withColumnsRenamed({"host": "domain", "path": "prefix"})
    prefix_lengths = nodes.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("depths")
    )
    candidates = _skew_join_nodes(domains, prefix_lengths, "domain").withColumn(
        "depth", F.explode("depths")
    )
    prefixes = candidates.select(
        "host", "path", "domain", F.left("path", "depth").alias("prefix")
    )
    return (
        _skew_join_nodes(prefixes, nodes, "domain", "prefix")
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
    )


def _skew_join_nodes(urls: DataFrame, nodes: DataFrame, *join_keys: str) -> DataFrame:
    """Inner join URLs to nodes, salting hot keys such as top-level domains to spread them across tasks."""
    node_counts = nodes.join(urls.groupBy(*join_keys).count(), list(join_keys))
    return (
        attach_sparse(urls, node_counts, join_keys, "count", "host", "path")
        .filter(F.isnotnull("count"))
        .drop("count")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to a DataFrame with a `url` column.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path; a null path matches every path. The rule with the longest host and path wins, and block takes
    priority on ties. If no rule matches, `rule` is null and the verdict is `default`. Hosts are ASCII
    case-insensitive; paths are case-sensitive. A null URL, or one without `://`, has an empty host and path. Rows are
    evaluated independently, so duplicates get the same verdict.

    Falls back to a join, with the same result, if the rules are too large to broadcast. Empty input returns no rows,
    and without rules every verdict is `default`.
    """
    host = lower_ascii(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    match = F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    normalized = rules.filter(F.isnotnull("verdict")).select(
        host.alias("host"), path.alias("path"), match.alias("match")
    )
    rules, metrics = materialize_with_metrics(
        normalized.groupBy("host", "path").agg(F.max("match").alias("match")),
        n_bytes=_estimate_trie_bytes(),
        unknown=F.max(
            F.when(~F.col("match.verdict").isin(ALLOW, BLOCK), F.col("match.verdict"))
        ),
    )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"A verdict must be '{ALLOW}' or '{BLOCK}', not {metrics['unknown']!r}."
        )

    match_col = unused_column_name(pages, "_match")
    urls = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    if (metrics["n_bytes"] or 0) <= get_size_limit(
        pages.sparkSession, MAX_BROADCAST_BYTES
    ):
        matched = urls.withColumn(match_col, _match_by_broadcast(rules))
    else:
        matches = _match_by_join(urls.select("host", "path"), rules).withColumnRenamed(
            "match", match_col
        )
        matched = join_annotations(
            urls, matches, {"host": F.col("host"), "path": F.col("path")}
        )
    result_cols = {
        "rule": F.col(match_col).rule,
        "verdict": F.coalesce(F.col(match_col).verdict, F.lit(default)),
    }
    return matched.withColumns(result_cols).drop(match_col)
