"""Brute-force reference implementations of the text operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(tokens, n):
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def repeated_positions(tokens, n, counts):
    return {
        start + offset
        for start, ngram in enumerate(ngrams(tokens, n))
        if counts[ngram] > 1
        for offset in range(n)
    }


def remove_repeated_ngrams(texts, n):
    """Return each text's words, excluding those covered by an n-gram that is repeated in the corpus."""
    token_lists = [words(text) for text in texts]
    counts = Counter(ngram for tokens in token_lists for ngram in ngrams(tokens, n))
    drop_positions = [repeated_positions(tokens, n, counts) for tokens in token_lists]
    return [
        [word for i, word in enumerate(tokens) if i not in positions]
        for tokens, positions in zip(token_lists, drop_positions)
    ]


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(repeated_positions(tokens, 3, Counter(ngrams(tokens, 3))))
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def contamination(texts, benchmark_items, n):
    """Yield each text's word count, contaminated word count and sorted IDs of matching benchmark items."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in ngrams(terms(text), max(1, min(n, len(terms(text))))):
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for tokens in map(terms, texts):
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(ngrams(tokens, length))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(tokens), len(matched_positions), sorted(
            {item for _, ngram in matches for item in ngram_index[ngram]} - {None}
        )


def simhash(text):
    tokens = words(lower_ascii(text))
    shingles = ngrams(tokens, max(1, min(3, len(tokens))))
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bit_strings)] for bits in zip(*bit_strings)
        ),
        2,
    )


def close_pairs(hashes, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(hashes)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    max_sum, neg_length, neg_start = max(spans, default=(0, 0, 0))
    if max_sum <= 0:
        return []
    a, b = -neg_start, -neg_start - neg_length
    return [
        *maximal_segments(scores[:a], offset),
        (offset + a, offset + b, max_sum),
        *maximal_segments(scores[b:], offset + b),
    ]


def url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def trie_nodes(conversations):
    """Build the trie report rows from a mapping of conversation ID to a list of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        node_savings = (len(ids_by_prefix[node]) - 1) * len(node[-1][1]) if node else 0
        saved_tokens[node] = node_savings + sum(
            saved_tokens[child] for child in children[node]
        )
        terminal_ids = [
            str(cid)
            for cid in ids_by_prefix[node]
            if len(conversations[cid]) == len(node) and cid is not None
        ]
        rows.append(
            {
                "conv_id": ids_by_prefix[node][0],
                "depth": len(node),
                "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
                "n_convs": len(ids_by_prefix[node]),
                "n_children": len(children[node]),
                "n_leaves": leaf_counts[node],
                "saved_tokens": saved_tokens[node],
                "ends_sha256": hashlib.sha256(
                    ",".join(terminal_ids).encode()
                ).hexdigest(),
            }
        )
    return rows
