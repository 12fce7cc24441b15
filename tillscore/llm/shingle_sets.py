"""Executor-side operations on word shingle sets: MinHash sketching and pairwise comparison within bounded groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscore.llm.batches import (
    hash_words,
    slice_batches,
    odd_multipliers,
    pack_rows,
    hash_ngrams,
    unpack_rows,
)
from tillscore.llm.components import local_connected_components, to_star_edges

# A sketch stores the low byte of this many MinHash values; the first TOKENS are also stored in full for branching.
MINWISE_HASHES = 128
TOKENS = 64
TOKEN_BYTES = 4
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, sketch binary, tokens binary"
)

_SHINGLES_PER_CHUNK = 2_048


def sketch_documents(
    batches: Iterator[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash sketches as ``SKETCH_SCHEMA`` rows. Identical shingle sets share a 128-bit fingerprint."""
    multipliers = odd_multipliers(MINWISE_HASHES, seed).astype(np.uint32)[:, None]
    for batch in slice_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        signatures = np.full((len(shingle_sets), MINWISE_HASHES), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                chunk = (
                    shingles[start : start + _SHINGLES_PER_CHUNK] >> np.uint64(32)
                ).astype(np.uint32)
                np.minimum(signature, (multipliers * chunk).min(axis=1), out=signature)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    pa.binary(),
                ),
                "sketch": pack_rows(signatures.astype(np.uint8)),
                "tokens": pack_rows(signatures[:, :TOKENS]),
            }
        )


def mean_similarities(groups: pa.Array) -> pa.Array:
    """Estimate the mean pairwise Jaccard similarity within each list of sketches."""

    def mean_similarity(sketches: pa.Array) -> float:
        count = len(sketches)
        return (_pairwise_match_counts(sketches).sum() / MINWISE_HASHES - count) / max(
            count * (count - 1), 1
        )

    return pa.array([mean_similarity(group.values) for group in groups], pa.float64())


def suspect_groups(
    batches: Iterator[pa.RecordBatch], percent: int, min_agreements: int
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs in each row's ``members`` by size and sketch, and yield the ids of each connected component.

    Pairs with the same ``label`` are skipped because they are already known to be connected.
    """
    for batch in batches:
        members, offsets = batch["members"].values, batch["members"].offsets.to_numpy()
        ids, labels, sizes = (
            members.field(name).to_numpy() for name in ("doc_id", "label", "n_shingles")
        )
        sketches = members.field("sketch")
        candidate_groups = []
        for group in map(slice, offsets, offsets[1:]):
            is_candidate = _pairwise_match_counts(sketches[group]) >= min_agreements
            is_candidate &= labels[group] != labels[group, None]
            if not is_candidate.any():
                continue
            meets_size_ratio = 100 * sizes[group] >= percent * sizes[group, None]
            roots = local_connected_components(
                len(is_candidate),
                *np.nonzero(
                    np.triu(is_candidate & meets_size_ratio & meets_size_ratio.T)
                ),
            )
            candidate_groups += [
                np.sort(ids[group][roots == root])
                for root in np.flatnonzero(np.bincount(roots) > 1)
            ]
        yield pa.record_batch(
            {"suspects": pa.array(candidate_groups, pa.list_(pa.int64()))}
        )


def confirmed_links(group: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Return star edges for the components formed by pairs whose exact Jaccard similarity is at least ``percent``."""
    shingle_sets = _build_shingle_sets(group["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    overlap = _intersection_sizes(shingle_sets, sizes)
    left, right = np.nonzero(
        np.triu(
            (overlap > 0)
            & (100 * overlap >= percent * (sizes + sizes[:, None] - overlap)),
            1,
        )
    )
    ids = group["doc_id"].to_numpy()
    return pa.Table.from_batches([to_star_edges(ids[left], ids[right])])


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` forms one shingle."""
    words, offsets = hash_words(pc.ascii_lower(texts))
    return [
        np.unique(
            hash_ngrams(words[start:end], min(shingle_words, max(end - start, 1)))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _pairwise_match_counts(sketches: pa.Array) -> np.ndarray:
    """Count the matching positions for every pair of sketches."""
    matrix = unpack_rows(sketches, np.uint8)
    return np.stack([(matrix == row).sum(axis=1, dtype=np.uint8) for row in matrix])


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by summing incidence matrix products over shingles found in multiple sets."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    is_run_start = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_offsets = np.flatnonzero(np.diff(columns // _SHINGLES_PER_CHUNK)) + 1
    for rows, chunk_columns in zip(
        np.split(set_indices, chunk_offsets),
        np.split(columns % _SHINGLES_PER_CHUNK, chunk_offsets),
    ):
        incidence = np.zeros(
            (len(shingle_sets), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, chunk_columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
