"""Measure how each source's term distribution diverges from other sources in its language and from the language overall.

Term shares are smoothed, so all terms missing from a source have the same share, the source's `floor`. The L1 distance
between two sources is therefore the difference of their floors times the vocabulary size, plus corrections for the
terms that either or both of them use. Only those corrections are computed, so the cost scales with the number of
postings rather than the vocabulary size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.term_index import term_frequencies
from staplestat.operators.joins import (
    attach,
    attach_salted,
    broadcast_if_small,
    union_all,
)
from staplestat.sources.scratch import materialize, stage

# Shares are fixed-point integers in parts per billion.
SCALE = 1_000_000_000

# Approximate tile and slice sizes. Each task compares two tiles of sources over one slice of postings.
SOURCES_PER_TILE = 512
POSTINGS_PER_SLICE = 200_000

_GROUP_KEY = ["lang", "source"]


class DivergenceAudit(NamedTuple):
    """`distances` has `lang`, `source`, `other`, `distance` and `rank`; `marked_terms` has `term` and `excess`."""

    distances: DataFrame
    marked_terms: DataFrame


def _smoothed_share(count: Column, total_column: str, prior: int) -> Column:
    """Return the smoothed share, or 0 if there are no terms. Decimals avoid overflow for counts above nine billion."""
    scaled = (count + prior).cast("decimal(20, 0)") * SCALE
    total = F.col(total_column) + prior * F.col("n_terms")
    return F.when(total > 0, 1 + F.call_function("div", scaled, total)).otherwise(0)


def _compute_group_stats(
    groups: DataFrame, frequencies: DataFrame, prior: int
) -> DataFrame:
    """Compute each group's totals, its language's totals, its `floor` and a `histogram` of term shares."""
    count_bins = (
        frequencies.select("lang", F.inline("postings"))
        .groupBy(*_GROUP_KEY, "count")
        .agg(F.count("*").alias("n"))
    )
    # N occurrences yield at most sqrt(2N) distinct counts, which bounds the size of the collected list.
    group_totals = count_bins.groupBy(*_GROUP_KEY).agg(
        F.sum(F.col("count") * F.col("n")).alias("group_size"),
        F.sum("n").alias("group_postings"),
        F.collect_list(F.struct("count", "n")).alias("histogram"),
    )
    all_group_totals = materialize(
        groups.join(group_totals, _GROUP_KEY, "left").fillna(0)
    )
    lang_totals = all_group_totals.groupBy("lang").agg(
        F.count("*").alias("n_sources"),
        F.sum("group_size").alias("lang_size"),
        F.sum("group_postings").alias("lang_postings"),
    )
    lang_totals = attach(
        lang_totals,
        frequencies.groupBy("lang").agg(F.count("*").alias("n_terms")),
        ["lang"],
    ).fillna(0)
    shares = F.transform(
        "histogram",
        lambda entry: F.struct(
            _smoothed_share(entry["count"], "group_size", prior).alias("share"),
            entry.n.alias("n"),
        ),
    )
    group_stats = attach_salted(
        all_group_totals, lang_totals, ["lang"], "n_sources", "source"
    )
    return materialize(
        group_stats.withColumns(
            {
                "floor": _smoothed_share(F.lit(0), "group_size", prior),
                "histogram": shares,
            }
        )
    )


def _one_sided_corrections(group_stats: DataFrame) -> DataFrame:
    """Compute the corrections for the terms of `source` in each ordered pair, assuming `other` uses none of them.

    The baseline distance between the two floors is added once per unordered pair.
    """
    others = broadcast_if_small(
        group_stats.select(
            "lang", F.col("source").alias("other"), F.col("floor").alias("other_floor")
        )
    )
    floor_diff = F.abs(F.col("floor") - F.col("other_floor"))
    baseline = F.when(
        F.col("source") < F.col("other"), F.col("n_terms") * floor_diff
    ).otherwise(0)
    corrected = F.aggregate(
        "histogram",
        baseline,
        lambda acc, entry: acc
        + entry.n * (F.abs(entry.share - F.col("other_floor")) - floor_diff),
    )
    pairs = group_stats.join(others, "lang").filter(F.col("source") != F.col("other"))
    return pairs.select(
        *_GROUP_KEY, "other", F.coalesce(corrected, baseline).alias("amount")
    )


def _shared_term_corrections(postings: pa.Table) -> pa.Table:
    """Compute each source pair's adjustment to `_one_sided_corrections` for the terms they share in this slice.

    Iteration k pairs each posting with the one k positions later for the same term, so pairs are aggregated
    incrementally and never fully materialized.
    """
    postings = postings.sort_by("term").combine_chunks()
    terms, sources = (
        postings[name].chunk(0).dictionary_encode() for name in ("term", "source")
    )
    term_ids = terms.indices.to_numpy()
    source_ids = sources.indices.to_numpy().astype(np.int64)
    share, floor, tile = (
        postings[name].to_numpy() for name in ("share", "floor", "tile")
    )
    is_same_tile = postings["low_tile"][0] == postings["high_tile"][0]
    n_sources = len(sources.dictionary)
    list_ends = np.cumsum(np.bincount(term_ids))[term_ids]

    totals = np.zeros(n_sources**2, np.int64)
    a = b = np.arange(len(term_ids))
    while (has_next := b + 1 < list_ends[a]).any():
        a, b = a[has_next], b[has_next] + 1
        one_sided = (
            abs(share[a] - floor[b])
            + abs(floor[a] - share[b])
            - abs(floor[a] - floor[b])
        )
        corrections = (abs(share[a] - share[b]) - one_sided) * (
            is_same_tile | (tile[a] != tile[b])
        )
        np.add.at(totals, source_ids[a] * n_sources + source_ids[b], corrections)

    pair_indices = np.flatnonzero(totals)
    first, second = map(sources.dictionary.take, np.divmod(pair_indices, n_sources))
    lang = pa.repeat(postings["lang"][0], len(pair_indices))
    return pa.table(
        {"lang": lang, "source": first, "other": second, "amount": totals[pair_indices]}
    )


def _two_sided_corrections(
    postings: DataFrame, tile_sources: int, slice_postings: int
) -> DataFrame:
    n_tiles = F.ceil(F.col("n_sources") / tile_sources)
    n_slices = F.ceil(F.col("lang_postings") / n_tiles / slice_postings)
    replicated = postings.select(
        *(*_GROUP_KEY, "term", "share", "floor"),
        F.pmod(F.xxhash64("term"), n_slices).alias("slice"),
        F.pmod(F.xxhash64("source"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
    )
    tiled = replicated.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
        }
    )
    grouped = tiled.drop("partner").groupBy("lang", "low_tile", "high_tile", "slice")
    return grouped.applyInArrow(
        _shared_term_corrections,
        "lang string, source string, other string, amount long",
    )


def _rank_within_group(df: DataFrame, value_column: str, tiebreaker: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*_GROUP_KEY).orderBy(F.desc(value_column), tiebreaker)
        ),
    )


def compare_sources(
    groups: DataFrame,
    frequencies: DataFrame,
    prior: int = 5,
    top_terms: int = 50,
    tile_sources: int = SOURCES_PER_TILE,
    slice_postings: int = POSTINGS_PER_SLICE,
) -> DivergenceAudit:
    """Compute the `audit_sources` result from stored `term_frequencies` and distinct `groups` (`lang`, `source`)."""
    group_stats = _compute_group_stats(groups, frequencies, prior)
    term_counts = frequencies.select("lang", "term", "total", F.inline("postings"))
    postings = attach_salted(
        term_counts, group_stats.drop("histogram"), _GROUP_KEY, "group_postings", "term"
    )
    postings = postings.withColumn(
        "share", _smoothed_share(F.col("count"), "group_size", prior)
    )

    corrections = union_all(
        [
            _one_sided_corrections(group_stats),
            _two_sided_corrections(postings, tile_sources, slice_postings),
        ]
    )
    symmetric_pairs = F.stack(F.lit(2), "source", "other", "other", "source").alias(
        "source", "other"
    )
    pairs = corrections.select("lang", symmetric_pairs, "amount").groupBy(
        *_GROUP_KEY, "other"
    )
    distances = _rank_within_group(
        pairs.agg(F.sum("amount").alias("distance")), "distance", "other"
    )

    excess = (
        F.col("share") - _smoothed_share(F.col("total"), "lang_size", prior)
    ).alias("excess")
    ranked_terms = _rank_within_group(
        postings.select(*_GROUP_KEY, "term", excess).filter("excess > 0"),
        "excess",
        "term",
    )
    return DivergenceAudit(distances, ranked_terms.filter(F.col("rank") <= top_terms))


def audit_sources(
    docs: DataFrame, min_docs: int = 30, prior: int = 5, top_terms: int = 50
) -> DivergenceAudit:
    """Compare the sources of each language on the terms that appear in at least `min_docs` of its documents.

    A share is exactly 1 + floor(`SCALE` * (count + `prior`) / (total count + `prior` * vocabulary size)). `distance` is
    the L1 distance between two sources' shares over those terms. `marked_terms` holds the `top_terms` used by each
    source with the largest `excess` over the language's share. Ranks start at 1 per source, in descending order of
    value, with ties broken by name.

    A null text, language or source is treated as empty. Texts are read once, in full, and duplicate rows are all
    counted. A source with no terms is still compared, a language with no terms has distances of 0, and empty input
    returns no rows. Other columns are ignored.
    """
    if prior < 1:
        raise ValueError(
            "The prior must be at least 1, so that a source without terms has shares too."
        )
    groups = docs.select(
        *[F.coalesce(name, F.lit("")).alias(name) for name in _GROUP_KEY]
    ).distinct()
    return compare_sources(
        groups, stage(term_frequencies(docs, min_docs)), prior, top_terms
    )
