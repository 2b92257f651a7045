"""MinHash signatures and a sequential test that prunes candidate pairs before exact comparison."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from sunledger.llm.batches import (
    to_binary_array,
    run_start_mask,
    tokenize_with_end_markers,
)

_SHINGLES_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        miss_probability: Maximum false negative probability for a pair at the threshold, split evenly between
            LSH banding and pruning. It is much lower for more similar pairs, and there are no false positives.
        n_hashes: Number of hashes per signature.
        batch_hashes: Number of hashes compared between pruning checks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word, min_percent is from 1 to 100, and a probability from 0 to 1"
            )
        self.band_shape()

    def band_shape(self) -> tuple[int, int]:
        """Return an LSH band count and length within the false negative budget, preferring longer, then fewer bands."""
        for band_length in range(self.n_hashes, 0, -1):
            band_miss_prob = 1 - (self.min_percent / 100) ** band_length
            for n_bands in range(1, self.n_hashes // band_length + 1):
                if band_miss_prob**n_bands <= self.miss_probability / 2:
                    return n_bands, band_length
        raise ValueError(
            f"{self.n_hashes} hashes are too few for that similarity and miss probability"
        )

    def pruning_bounds(self) -> list[tuple[int, int]]:
        """Return, per batch, the cumulative number of hashes compared and the minimum matches to keep a pair.

        With a uniform prior and m matches among n hashes, the posterior similarity is Beta(m + 1, n - m + 1),
        whose mass above t is the probability of at most m successes under Binomial(n + 1, t). A pair is
        pruned when that falls below the batch's share of the false negative budget (BayesLSH; Satuluri and
        Parthasarathy, 2012). The factor 1 - t makes the bound hold even for a pair exactly at the threshold.
        """
        threshold, bounds = self.min_percent / 100, []
        sample_sizes = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        batch_miss_budget = (
            (1 - threshold) * self.miss_probability / 2 / len(sample_sizes)
        )
        for n in sample_sizes:
            pmf = (
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            bounds.append((n, sum(cdf < batch_miss_budget for cdf in accumulate(pmf))))
        return bounds

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of `text`, which must contain at least one word."""
        words = text.lower().split()
        length = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(length)))))

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def prune_candidates(
    signature: np.ndarray, candidates: np.ndarray, bounds: list[tuple[int, int]]
) -> np.ndarray:
    """Return the indices of the candidates that pass every pruning check, by descending number of matching hashes."""
    indices = np.arange(len(candidates))
    match_counts = np.zeros(len(candidates), np.int64)
    start = 0
    for end, min_matches in bounds:
        match_counts += (candidates[indices, start:end] == signature[start:end]).sum(
            axis=1
        )
        keep_mask = match_counts >= min_matches
        indices = indices[keep_mask]
        match_counts = match_counts[keep_mask]
        start = end
        if not len(indices):
            break
    return indices[np.argsort(-match_counts, kind="stable")]


def compute_sketches(
    texts: pa.Array, config: SimilarityConfig
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's `n_shingles`, shingle set `digest`, MinHash `signature` and LSH band keys (`bands`).

    Signatures store one byte per MinHash value. The resulting collisions only make pruning more conservative.
    """
    n_bands, band_length = config.band_shape()
    rng = np.random.default_rng(config.seed)
    permutations = rng.integers(1 << 32, size=config.n_hashes, dtype=np.uint32) | 1
    band_multipliers = (
        rng.integers(1 << 64, size=(n_bands, band_length), dtype=np.uint64) | 1
    )

    minhashes = np.full(
        (len(texts), config.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    shingle_counts, digests = [], []
    for doc_minhashes, shingle_hashes in zip(
        minhashes, iter_shingle_sets(texts, config.shingle_words)
    ):
        shingle_counts.append(len(shingle_hashes))
        digests.append(hashlib.sha256(shingle_hashes).digest()[:16])
        for start in range(0, len(shingle_hashes), _SHINGLES_PER_CHUNK):
            permuted = (
                shingle_hashes[start : start + _SHINGLES_PER_CHUNK, None].astype(
                    np.uint32
                )
                * permutations
            )
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)

    band_keys = (
        minhashes[:, : band_multipliers.size].reshape(-1, n_bands, band_length)
        * band_multipliers
    ).sum(axis=2)
    row_offsets = np.arange(len(texts) + 1)
    return {
        "n_shingles": np.array(shingle_counts, np.int64),
        "digest": pa.array(digests, pa.binary()),
        "signature": to_binary_array(
            minhashes.astype(np.uint8), row_offsets * config.n_hashes
        ),
        "bands": pa.ListArray.from_arrays(
            row_offsets * n_bands, band_keys.view(np.int64).ravel()
        ),
    }


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text."""
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    for start, end in zip(offsets.tolist(), (offsets[1:] - 1).tolist()):
        doc_hashes = np.sort(
            hashes[min(start + shingle_words, end) - 1 : end]
            if start < end
            else hashes[:0]
        )
        yield doc_hashes[run_start_mask(doc_hashes)]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the shingle ending at each token from `tokenize_with_end_markers`, truncated at the start of its text."""
    tokens, offsets = tokenize_with_end_markers(texts)
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes = word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    for _ in range(shingle_words - 1):
        prefix_hashes = np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15)
        prefix_hashes[offsets[:-1]] = 0
        hashes = (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) + word_hashes
    return hashes, offsets
