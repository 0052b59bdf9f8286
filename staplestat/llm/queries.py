"""Named queries over a directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each query applies one operator to a full table with production settings and reports counts and digests.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from staplestat.llm import (
    chat,
    decontamination,
    divergence,
    html_extraction,
    mixing,
    packing,
    prefix_trie,
    quality,
    sharding,
    simhash,
    substrings,
    tokenization,
    toxicity,
)
from staplestat.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from staplestat.llm.words import iter_text_slices
from staplestat.operators.joins import (
    attach,
    null_safe_join,
    materialize_lookup_with_metrics,
)
from staplestat.sources import tables

# Hashing a conversation in a single row holds several copies of its text in memory.
MAX_CONVERSATION_BYTES = 16 << 20
N_SHARDS = 24
EOS_TOKEN_ID = 0
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
MAX_PADDING = 16
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(tables.location(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").where(~is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and remaining-text digest."""
    deduplicated = substrings.remove_repeated_passages(
        load(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and quality filter result."""
    docs = load(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.build_language_references(docs)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "class_distance", "word_distance", "reason"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matching item ids."""
    flagged = decontamination.flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    n_items = F.size(item_ids).cast("long")
    digest = F.sha2(F.array_join(item_ids, ","), 256)
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(load(spark, data_dir, "pages"))


def _round_trip_parts(turns: DataFrame) -> DataFrame:
    """Return each formatted part's metrics, serialized turns (`listing`) and text covered by the loss mask (`loss`)."""
    formatted = F.col("formatted")
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_conversation(formatted)
    )
    turns_text = F.array_join(
        F.transform(
            "turns",
            lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
        ),
        "",
    )
    loss_text = F.array_join(
        chat.extract_masked_texts(formatted, F.col("loss_spans")), ""
    )
    metrics = (
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
        "round_trip",
    )
    return parts.select(
        "conv_id",
        "part",
        *metrics,
        turns_text.alias("listing"),
        loss_text.alias("loss"),
    )


def _digest_in_memory(parts: DataFrame) -> DataFrame:
    conversations = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.bool_and("round_trip").alias("round_trip"),
        F.sort_array(F.collect_list(F.struct("part", "listing", "loss"))).alias(
            "parts"
        ),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.listing", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )


def _digest_streaming(parts: DataFrame) -> DataFrame:
    """Compute the `_digest_in_memory` result part by part. Uses Python because Spark has no incremental SHA-256."""
    schema = _digest_in_memory(parts).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_text_slices(batch["listing"])
            for row in batch[chunk].to_pylist()
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            summary = {
                "conv_id": conv_id,
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
                "round_trip": True,
            }
            for part in conv_parts:
                turns_hash.update(part["listing"].encode())
                loss_hash.update(part["loss"].encode())
                summary["n_turns"] += part["n_turns"]
                summary["loss_chars"] += len(part["loss"])
                summary["formatted_chars"] += part["formatted_chars"]
                summary["round_trip"] &= part["round_trip"]
            summary |= {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], arrow_schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(compute_digests, schema)
    )


def digest_chat_round_trip(
    turns: DataFrame, max_bytes: int = MAX_CONVERSATION_BYTES
) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text recovered from the formatted text alone.

    Conversations over `max_bytes` are never collected into one row; their parts are streamed to get the same digests.
    """
    n_bytes = F.sum(
        F.octet_length(F.concat_ws("", "role", F.lit("\n"), "text", F.lit("\n")))
    )
    oversized = (
        turns.groupBy("conv_id")
        .agg(n_bytes.alias("n_bytes"))
        .where(F.col("n_bytes") > max_bytes)
    )
    oversized_ids, metrics = materialize_lookup_with_metrics(
        oversized.select("conv_id"), n_oversized=F.count("*")
    )
    if not metrics["n_oversized"]:
        return _digest_in_memory(_round_trip_parts(turns))
    regular_parts, oversized_parts = (
        _round_trip_parts(null_safe_join(turns, oversized_ids, ["conv_id"], how))
        for how in ("anti", "semi")
    )
    return _digest_in_memory(regular_parts).unionByName(
        _digest_streaming(oversized_parts)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = load(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = tables.from_rows(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. `grown_shard` is null: byte balancing has no rule for adding a shard."""
    docs = load(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distances to other sources in its language, and its 50 most overrepresented terms."""
    audit = divergence.audit_sources(load(spark, data_dir, "documents"))
    pairs = audit.distances.select(
        "lang", "source", F.lit("pair"), "other", "distance", "rank"
    )
    terms = audit.marked_terms.select(
        "lang", "source", F.lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def _end_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the sorted conversation ids ending at each node, streaming one id range at a time."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for chunk in iter_text_slices(batch["ids"])
            for row in batch[chunk].to_pylist()
        )
        for node, node_rows in groupby(rows, itemgetter("node")):
            digest = hashlib.sha256()
            for index, row in enumerate(node_rows):
                digest.update(f"{',' if index else ''}{row['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(rows)

    ranges = ends.dropna(subset="conv_id").groupBy(
        "node", F.shiftright("conv_id", 16).alias("range")
    )
    id_lists = ranges.agg(
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
    )
    ordered = id_lists.repartition("node").sortWithinPartitions("node", "range")
    return ordered.mapInArrow(
        iter_digest_batches, f"{ends.select('node').schema.toDDL()}, ends_sha256 string"
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the nodes of the conversation prefix trie, each with a digest of the conversation ids ending there."""
    trie = prefix_trie.build_trie(turns, conv_ids)
    ending_conv_id = F.when(F.col("n_ends") == 1, F.col("conv_id").cast("string"))
    tail_nodes = trie.nodes.where("is_tail").withColumn(
        "ends_sha256", F.sha2(ending_conv_id, 256)
    )
    non_tail_nodes = attach(
        trie.nodes.where("not is_tail"),
        _end_digests(trie.ends.where("not is_tail")),
        ["node"],
    )
    return tail_nodes.unionByName(non_tail_nodes).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token id checksum."""
    examples = tokenization.tokenize(load(spark, data_dir, "documents"), EOS_TOKEN_ID)
    powers_of_two = {1 << power for power in range(SEQUENCE_LIMITS.tokens.bit_length())}
    sequences = packing.pack_examples(
        examples, SEQUENCE_LIMITS, MAX_PADDING, unpadded_lengths=powers_of_two
    )
    offset, length = (
        (F.col(name) * tokenization.ID_TYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    checksum = F.crc32(F.col("input_ids").substr(offset + 1, length)).alias("ids_crc32")
    segments = sequences.select("sequence_id", "input_ids", F.inline("segments"))
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
