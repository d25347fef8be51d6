"""Naive reference implementations that compute the exact expected results of the corpus operators."""

import hashlib
import os
import re
import struct
import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from functools import cache
from html import unescape
from itertools import accumulate, batched, combinations, pairwise
from math import floor, log
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer

WHITESPACE = " \t\n\v\f\r"
_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWERCASE_TABLE)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
    )
    repeated_positions = {
        start + offset
        for start in range(len(tokens) - 4)
        if ngram_counts[tuple(tokens[start : start + 5])] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def build_token_stream(docs):
    """Yield each document's stream offset and token IDs when the documents are concatenated in the given order."""
    start = 0
    for doc in docs:
        ids = [*tokenizer().encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        yield {
            "doc_id": doc["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
            "ids": ids,
        }
        start += len(ids)


def build_shingles(text, shingle_size):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_duplicate_groups(docs, shingle_size, threshold_pct):
    shingles = {
        doc["doc_id"]: build_shingles(doc["text"], shingle_size) for doc in docs
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and components[left_id] is not components[right_id]
            and 100 * len(left) >= threshold_pct * len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(ids),
            "kept": doc_id == min(ids),
        }
        for doc_id, ids in components.items()
    ]


def scan_core_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, match) for kind in matches_by_kind for match in matches_by_kind[kind]),
        key=lambda span: span[1].start(),
    )
    serialized_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}" for kind, match in spans
    )
    return {f"n_{kind}": len(matches) for kind, matches in matches_by_kind.items()} | {
        "base_sha256": sha256(serialized_spans)
    }


def remove_common_lines(docs, doc_freq_threshold):
    docs_by_line = defaultdict(set)
    for doc_index, doc in enumerate(docs):
        for line in (doc["text"] or "").split("\n"):
            docs_by_line[lower(line).strip(WHITESPACE)].add(doc_index)
    docs_by_line[""].clear()
    for doc in docs:
        lines = (doc["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[lower(line).strip(WHITESPACE)]) < doc_freq_threshold
        ]
        text = "\n".join(kept_lines)
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept_lines)}
        yield {
            "doc_id": doc["doc_id"],
            "text": text,
            "kept_sha256": sha256(text),
            **counts,
        }


def detect_core_licences(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {
        "cc-by": ["cc", "by"],
        "gpl": ["general", "public", "license"],
        "reserved": ["all", "rights", "reserved"],
    }
    matches = [
        (start, label)
        for start in range(len(tokens))
        for label, phrase in phrases.items()
        if tokens[start : start + len(phrase)] == phrase
    ]
    return {
        "n_words": len(tokens),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def extract_article(html):
    """Return the article text of a sample page. Every sample page wraps it in an ``<article>`` element."""
    match = re.search("<article>(.*)</article>", html or "", re.S)
    return " ".join(unescape(re.sub("<[^>]*>", " ", match[1])).split()) if match else ""


def count_phrases(rows, max_length):
    """Count phrase occurrences per language. The empty phrase holds the language's total word count."""
    counts = Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(row["text"])):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(tokens)):
                counts.update(
                    (lang, tokens[start:end])
                    for end in range(start, min(start + max_length, len(tokens)) + 1)
                )
    return counts


def collocations(rows, support=30, each=2000):
    counts = count_phrases(rows, 4)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= support
    }
    subsumed = {
        (lang, superphrase[start:end])
        for (lang, superphrase), count in candidates.items()
        for start, end in combinations(range(len(superphrase) + 1), 2)
        if end - start < len(superphrase)
        and 100 * count >= 80 * counts[lang, superphrase[start:end]]
    }
    by_language = defaultdict(list)
    for lang, phrase in candidates.keys() - subsumed:
        phrase_count = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:split]], counts[lang, phrase[split:]])
            for split in range(1, len(phrase))
        ]
        left, right = min(
            split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
        )
        stats = {"a": phrase_count, "l": left, "r": right, "n": counts[lang, ()]}
        score = 2_000_000 * phrase_count // (left + right)
        by_language[lang].append(
            {"lang": lang, "phrase": " ".join(phrase), "score": score, **stats}
        )
    for lang_rows in by_language.values():
        lang_rows.sort(
            key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
        )
    return [
        row | {"rank": rank}
        for lang_rows in by_language.values()
        for rank, row in enumerate(lang_rows[:each], 1)
    ]


def product_quantise(rows, n_subspaces=16, n_centroids=64, n_iterations=2):
    """Return the rows with ``code`` and ``error`` added, and the codebooks. Input rows must be valid and sorted."""
    subspace_dim = len(rows[0]["embedding"]) // n_subspaces
    split_vectors = [
        list(batched((floor(256 * x) for x in row["embedding"]), subspace_dim))
        for row in rows
    ]
    codebooks = [
        [vector[subspace] for vector in split_vectors[:n_centroids]]
        for subspace in range(n_subspaces)
    ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    for _ in range(n_iterations):
        for subspace, codebook in enumerate(codebooks):
            clusters = defaultdict(list)
            for vector in split_vectors:
                clusters[find_nearest_centroid(vector[subspace], codebook)[1]].append(
                    vector[subspace]
                )
            for index, subvectors in clusters.items():
                codebook[index] = tuple(
                    sum(values) // len(subvectors) for values in zip(*subvectors)
                )
    assignments = (
        zip(*map(find_nearest_centroid, vector, codebooks)) for vector in split_vectors
    )
    return [
        row | {"code": bytes(code), "error": sum(errors)}
        for row, (errors, code) in zip(rows, assignments)
    ], codebooks


def build_archive_records(rows, min_dedup_bytes=0):
    first_page_ids = {}
    for row in sorted(rows, key=lambda row: (row["page_id"] is None, row["page_id"])):
        payload = (row["html"] or "").encode()
        is_duplicate = len(payload) >= min_dedup_bytes and payload in first_page_ids
        yield {
            "page_id": row["page_id"],
            "payload": None if is_duplicate else payload,
            "payload_bytes": len(payload),
            "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_duplicate else "response",
            "refers_to": first_page_ids[payload] if is_duplicate else None,
        }
        first_page_ids.setdefault(payload, row["page_id"])


def log_ratios(target_texts, raw_texts, texts):
    def extract_ngrams(text):
        tokens = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]+", text)
        return [*zip(tokens), *pairwise(tokens)]

    target, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (target_texts, raw_texts)
    )
    for ngrams in map(extract_ngrams, texts):
        smoothing_weights = [0.01 if len(ngram) == 1 else 0.5 for ngram in ngrams]
        ratios = [
            (target[ngram] / target.total()) / (max(raw[ngram], 1) / raw.total())
            for ngram in ngrams
        ]
        yield sum(
            log((1 - weight) * ratio + weight)
            for weight, ratio in zip(smoothing_weights, ratios)
        ) / max(len(ngrams), 1)


def extract_densest_text(body, density_fn):
    """Extract the main text of a page of plain divs, given as nested lists with (text, link text) paragraph leaves."""

    def compute_totals(node):
        """Return the subtree's character, tag, link character and link tag counts."""
        if isinstance(node, tuple):
            return len("".join(node)), bool(node[1]), len(node[1]), bool(node[1])
        chars, tags, link_chars, link_tags = map(sum, zip(*map(compute_totals, node)))
        return chars, tags + len(node), link_chars, link_tags

    def compute_density(node):
        return density_fn(
            *compute_totals(node),
            max(compute_totals(body)[2] / compute_totals(body)[0], 0.05),
        )

    def sum_child_densities(node):
        return sum(map(compute_density, node)) if isinstance(node, list) else 0

    def list_paths(node):
        return [
            [node],
            *(
                [node, *path]
                for child in node
                if isinstance(child, list)
                for path in list_paths(child)
            ),
        ]

    has_paragraphs = any(isinstance(child, tuple) for child in body)
    densest_path = max(
        list_paths(body)[not has_paragraphs :],
        key=lambda path: sum_child_densities(path[-1]),
    )

    def select_paragraphs(node, in_content):
        if not in_content and compute_density(node) < min(
            map(compute_density, densest_path)
        ):
            return []
        if isinstance(node, tuple):
            return ["".join(node)]
        is_content_block = not any(
            node is path_node for path_node in densest_path
        ) and max(map(sum_child_densities, node)) < sum_child_densities(node)
        return [
            text
            for child in node
            for text in select_paragraphs(
                child, in_content or is_content_block or node is densest_path[-1]
            )
        ]

    return " ".join(select_paragraphs(body, False))


def has_ordered_overlap(text, item, min_overlap=0.6):
    """Return whether the longest common word subsequence covers at least ``min_overlap`` of the item's words."""
    item_words, lcs_lengths = words(item), [0] * (len(words(item)) + 1)
    for word in words(text):
        lcs_lengths = list(
            accumulate(
                [
                    0,
                    *(
                        max(b, a + (word == w))
                        for (a, b), w in zip(pairwise(lcs_lengths), item_words)
                    ),
                ],
                max,
            )
        )
    return lcs_lengths[-1] >= min_overlap * len(item_words)
