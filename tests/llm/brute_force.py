"""Brute-force reference implementations used to verify the operators."""

import base64
import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import tiktoken
import xxhash

from tests.llm.corpora import split_words

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text, shingle_size=3):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    neighbours, roots = {node: [] for node in ids}, {}
    for node, neighbour in edges:
        neighbours[node].append(neighbour)
        neighbours[neighbour].append(node)
    for start in sorted(neighbours):
        queue = [start]
        for node in queue:
            if node not in roots:
                roots[node] = start
                queue += neighbours[node]
    return roots


def hamming_components(fingerprints, max_distance=3):
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def reference_substring_dedup(rows, window=50):
    """Return each row's words after removing windows that also occur in a document with a smaller id."""
    words_by_row = [split_words(row["text"]) for row in rows]
    min_doc_ids = {}
    windows = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_row
    ]
    for row, row_windows in zip(rows, windows, strict=True):
        for passage in row_windows if row["doc_id"] is not None else ():
            min_doc_ids[passage] = min(
                min_doc_ids.get(passage, row["doc_id"]), row["doc_id"]
            )
    deduplicated = []
    for row, words, row_windows in zip(rows, words_by_row, windows, strict=True):
        starts = [
            i
            for i, text in enumerate(row_windows)
            if row["doc_id"] is not None and min_doc_ids[text] < row["doc_id"]
        ]
        removed = {position for i in starts for position in range(i, i + window)}
        deduplicated.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return deduplicated


def reference_importance_sample(
    rows, target_texts, percent=10, min_words=20, buckets=10_000, max_words=1
):
    """Return ``(doc_id, n_features, weight, score, rank)`` for each row in input order, ranking by a full sort."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    features_by_row = [hash_ngrams(row["text"]) for row in rows]
    raw_counts = Counter(b for features in features_by_row for b in features)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    n_raw = raw_counts.total() + buckets
    n_target = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }

    results, candidates = [], []
    for row, features in zip(rows, features_by_row, strict=True):
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        results.append(result := [row["doc_id"], len(features), weight, None, None])
        if row["doc_id"] is not None:
            uniform = (int(sha256(f"2024:{row['doc_id']}")[:8], 16) + 0.5) / 2**32
            result[3] = weight + math.floor(-1000 * math.log(-math.log(uniform)))
            candidates += [result] * (len(tokenize(row["text"])) >= min_words)
    candidates.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(candidates[: percent * len(candidates) // 100], 1):
        result[4] = rank
    return list(map(tuple, results))


def reference_periodic_runs(words, min_length=12):
    """Return every periodic run as ``(start, length, period)`` by comparing the sequence with each shift of itself."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = symbols[period:] == symbols[:-period]
        if np.count_nonzero(matches) >= period:
            for start, stop in (
                np.flatnonzero(np.diff(matches, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start + period >= max(min_length, 2 * period):
                    periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def summarize_runs(words):
    """Return the run count, the longest run and its exponent, and digests of the runs and the collapsed text."""
    runs = reference_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *longest_stats,
        sha256(lines),
        sha256(" ".join(collapse_runs(words, runs))),
    )


@cache
def library_tokenizer(name="byte_bpe_50k.tiktoken"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def canonical_chat(turns):
    """Return canonical JSON for ordered ``(role, text)`` turns. Assumes tool calls have unique ids and valid JSON."""

    def topological_sort(calls):
        pending_ids = {call["id"] for call in calls}
        ready = [call for call in calls if pending_ids.isdisjoint(call["depends_on"])]
        return (
            ready + topological_sort([call for call in calls if call not in ready])
            if ready
            else calls
        )

    def nest_extra_fields(record, *known_keys):
        extra = {key: value for key, value in record.items() if key not in known_keys}
        return {key: record[key] for key in known_keys} | (
            {"extra": extra} if extra else {}
        )

    bodies = [
        json.loads(text) if role == "tool" or '"tool_calls"' in (text or "") else {}
        for role, text in turns
    ]
    call_ids = {call["id"] for body in bodies for call in body.get("tool_calls", ())}
    tool_results = {}
    messages = []
    for (role, text), body in zip(turns, bodies, strict=True):
        if role == "tool":
            result = {"role": role} | nest_extra_fields(body, "tool_call_id", "content")
            if (
                body["tool_call_id"] not in call_ids
                or tool_results.setdefault(body["tool_call_id"], result) is not result
            ):
                messages.append(result)
        elif not body or body.get("content") is not None:
            messages.append({"role": role, "content": body.get("content", text)})
        for call in topological_sort(body.get("tool_calls", [])):
            parsed = {
                "arguments": json.loads(call["arguments"]),
                "depends_on": sorted(set(call["depends_on"])),
            }
            messages.append(
                {
                    "role": role,
                    "tool_call": nest_extra_fields(call, "id", "name", *parsed)
                    | parsed,
                }
            )
    interleaved = [
        entry
        for message in messages
        for entry in (message, tool_results.get(message.get("tool_call", {}).get("id")))
    ]
    chat = {"messages": list(filter(None, interleaved))}
    return json.dumps(chat, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
