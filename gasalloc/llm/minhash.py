"""Near-duplicate detection with b-bit MinHash (Li and Koenig, 2010).

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are candidates, and
are compared using signatures that keep only the low bits of each MinHash value. Likely matches form clusters.
Only then are texts shuffled, to verify the edges within each cluster on the full shingle sets. Oversized
clusters caused by a shared passage are first split by an exact prefix filter to avoid all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, greatest

from gasalloc.execution import (
    CheckpointedTable,
    measure,
    pin,
    releasing_shuffles,
    materialize_to_parquet,
)
from gasalloc.llm.documents import deduplicate_by_key, row_key, clean_text
from gasalloc.llm.linking import (
    build_star_edges,
    find_spanning_edges,
    split_by_prefix_filter,
)
from gasalloc.llm.tasks import add_computed_columns, slice_bounds
from gasalloc.llm.words import (
    TokenizedTexts,
    as_list,
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    find_run_bounds,
    sum_runs,
)
from gasalloc.operators.components import connected_components
from gasalloc.operators.skew import skew_join

_SHINGLES_PER_STEP = 1024
_MIN_KEY_SQL = "min(struct(key.id IS NULL, key)).key"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    With 32 bands of 5 rows, LSH misses a pair of similarity 0.8 with probability 3e-6, and one of 0.85 with
    probability 7e-9. The signature filter rejects such a pair with probability at most ``miss_rate``. Large groups
    are split into blocks of up to roughly ``block_members`` documents and ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    miss_rate: float = 1e-6
    seed: int = 0
    block_members: int = 4096
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or not 0 < self.threshold <= 1:
            raise ValueError(
                "a minimum keeps 1, 2, 4 or 8 bits, and the threshold lies above 0 and up to 1"
            )
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_rows,
                self.block_members,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError("shingles, bands and blocks must not be empty")

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes; a text with too few words is one shingle."""
        for batch_slice in slice_bounds(texts):
            words = TokenizedTexts.of(pc.ascii_lower(texts[batch_slice]))
            shingles = hashes = hash_strings(words.dictionary)[words.codes]
            for offset in range(1, self.shingle_words):
                shingles = extend_hash(shingles[:-1], hashes[offset:])
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= self.shingle_words:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield sorted_shingles[find_run_bounds(sorted_shingles)[:-1]]
                else:
                    yield reduce(
                        extend_hash,
                        hashes[start + 1 : end, None],
                        hashes[start:end][:1],
                    )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        seed_hashes = hash_strings(
            pa.array([f"{self.seed}/{i}" for i in range(self.minima)])
        )
        return seed_hashes.astype(np.uint32) | np.uint32(1), (
            seed_hashes >> np.uint64(32)
        ).astype(np.uint32)

    def sign(self, texts: pa.Array) -> dict:
        """Compute each text's shingle count, 128-bit shingle set hash, LSH band keys and packed signature."""
        multipliers, increments = self._permutations
        min_hashes = np.full((len(texts), self.minima), 2**32 - 1, np.uint32)
        shingle_sets = list(self.shingle_sets(texts))
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            hashes = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                permuted += increments
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)

        rows = min_hashes.reshape(len(texts), self.bands, self.band_rows).transpose(
            2, 0, 1
        )
        band_keys = reduce(
            extend_hash, rows, np.arange(self.bands, dtype=np.uint64)
        ).view(np.int64)
        low_bits = np.unpackbits(
            min_hashes.astype(np.uint8)[..., None], 2, self.bits, "little"
        ).reshape(len(texts), -1)
        packed = np.packbits(
            np.pad(low_bits, [(0, 0), (0, -low_bits.shape[1] % 64)]), 1, "little"
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "node": [
                xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "band_keys": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, band_keys.ravel()
            ),
            "signature": [signature.tobytes() for signature in packed],
        }

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate Jaccard similarity from the number of matching fields, correcting for random collisions."""
        collision_prob = 0.5**self.bits
        return (matches / self.minima - collision_prob) / (1 - collision_prob)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one signature to several others, all packed as 64-bit words."""
        mismatches = others ^ signature
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> np.uint64(1 << step)
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(self.minima - np.bitwise_count(mismatches).sum(axis=1))

    @cached_property
    def lowest_estimate(self) -> float:
        """Cutoff on estimated similarity that rejects a pair at the threshold with probability at most ``miss_rate``."""
        n, p = self.minima, self.ratio
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(
            next(k for k, tail_prob in enumerate(cdf) if tail_prob > self.miss_rate)
        )

    def by_signature(self, rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = np.frombuffer(b"".join(as_list(rows["signature"])), "<u8").reshape(
            len(rows), -1
        )
        return (
            lambda row, others: self.estimate(signatures[row], signatures[others])
            >= self.lowest_estimate
        )

    def by_full_set(self, rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        signature_filter = self.by_signature(rows)
        shingle_sets = [
            shingles
            for texts in rows["text"].chunks
            for shingles in self.shingle_sets(texts)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        numerator, denominator = self.ratio.as_integer_ratio()

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            is_match = signature_filter(row, others)
            if len(candidates := others[is_match]):
                other_shingles = np.concatenate(
                    [shingle_sets[other] for other in candidates]
                )
                is_shared = (
                    shingle_sets[row].take(
                        np.searchsorted(shingle_sets[row], other_shingles), mode="clip"
                    )
                    == other_shingles
                )
                overlap = sum_runs(is_shared, lengths_to_offsets(sizes[candidates]))
                is_match[is_match] = (
                    overlap * denominator
                    >= (sizes[row] + sizes[candidates] - overlap) * numerator
                )
            return is_match

        return is_similar


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Words are ASCII-lowercased and compared over the full text. Null or empty texts have no shingles
    and match nothing. Null ids sort last, and rows that tie on the smallest id are all marked
    as kept. Other columns are ignored, and empty input produces empty output.
    """
    return _group_duplicates(docs, minhash, id_column, text_column).select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        expr("key.id <=> keeper.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`, even if rows tie."""
    grouped = _group_duplicates(docs, minhash, id_column, text_column)
    return deduplicate_by_key(
        docs,
        row_key(id_column, clean_text(text_column)),
        grouped.selectExpr("key", "key = keeper AS kept"),
    )


def _group_duplicates(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper``, the key of its component's representative row."""
    text = clean_text(text_column)
    texts = docs.select(row_key(id_column, text).alias("key"), text.alias("text"))
    with releasing_shuffles(docs.sparkSession):
        schema = "n_shingles long, node binary, band_keys array<long>, signature binary"
        signatures = materialize_to_parquet(
            add_computed_columns(texts, col("text"), minhash.sign, schema).drop("text"),
            "signatures",
        )
        by_node = signatures.where("node IS NOT NULL").groupBy(
            "node", "n_shingles", "band_keys", "signature"
        )
        nodes = materialize_to_parquet(
            by_node.agg(expr(f"{_MIN_KEY_SQL} AS key"), count("*").alias("copies")),
            "nodes",
        )

        clusters = connected_components(
            _find_candidate_edges(nodes, minhash)
        ).withColumnRenamed("component", "group")
        candidates = _split_oversized_clusters(
            texts,
            pin(nodes.drop("band_keys", "copies").join(clusters, "node")),
            minhash,
        )
        components = connected_components(
            _verify_candidate_edges(texts, candidates, minhash)
        )

        labelled = nodes.select("node", "key", "copies").join(
            components, "node", "left"
        )
        labelled = labelled.where("copies > 1 OR component IS NOT NULL")
        labelled = pin(
            labelled.selectExpr("node", "key", "coalesce(component, node) AS component")
        ).rows
        representatives = pin(
            labelled.groupBy("component").agg(expr(f"{_MIN_KEY_SQL} AS keeper"))
        )
        node_representatives = pin(
            skew_join(labelled, representatives, ["component"]).select("node", "keeper")
        )
    grouped = skew_join(
        signatures.select("key", "n_shingles", "node"),
        node_representatives,
        ["node"],
        "left",
    )
    return grouped.selectExpr("key", "n_shingles", "coalesce(keeper, key) AS keeper")


def _find_candidate_edges(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges connecting nodes that share an LSH bucket and pass the signature filter.

    A bucket too large for all-pairs comparison is connected with star edges, and its cluster is split later.
    """
    members = nodes.select(explode("band_keys").alias("group"), "node", "signature")
    buckets = pin(
        members.groupBy("group")
        .agg(expr("count(*) AS size"), expr("1L AS blocks"))
        .where("size > 1")
    )
    fits_in_block = col("size") <= minhash.block_members
    edges = find_spanning_edges(
        members,
        replace(buckets, rows=buckets.rows.where(fits_in_block)),
        minhash.by_signature,
    )
    if (oversized_buckets := measure(buckets.rows.where(~fits_in_block))).count == 0:
        return edges
    return edges.unionByName(
        build_star_edges(
            skew_join(members, oversized_buckets, ["group"], "left_semi"), "group"
        )
    )


def _join_candidate_texts(texts: DataFrame, candidates: CheckpointedTable) -> DataFrame:
    return (
        skew_join(texts, candidates, ["key"])
        .select("group", "node", "signature", "text")
        .distinct()
    )


def _split_oversized_clusters(
    texts: DataFrame, candidates: CheckpointedTable, minhash: MinHash
) -> CheckpointedTable:
    """Split clusters larger than one block, such as those caused by a passage shared across many documents."""
    oversized_clusters = pin(
        candidates.rows.groupBy("group")
        .count()
        .where(col("count") > minhash.block_members)
    )
    if oversized_clusters.count == 0:
        return candidates

    def compute_shingles(batch: pa.Array) -> dict:
        return {
            "items": [
                shingles.view(np.int64) for shingles in minhash.shingle_sets(batch)
            ]
        }

    nodes_to_regroup = pin(
        skew_join(candidates.rows, oversized_clusters, ["group"], "left_semi")
    )
    shingle_sets = add_computed_columns(
        _join_candidate_texts(texts, nodes_to_regroup),
        col("text"),
        compute_shingles,
        "items array<long>",
    )
    subclusters = split_by_prefix_filter(shingle_sets, minhash.ratio).withColumnRenamed(
        "component", "group"
    )
    unchanged_nodes = skew_join(
        candidates.rows, oversized_clusters, ["group"], "left_anti"
    )
    return pin(
        unchanged_nodes.unionByName(
            nodes_to_regroup.rows.drop("group").join(subclusters, "node")
        )
    )


def _verify_candidate_edges(
    texts: DataFrame, candidates: CheckpointedTable, minhash: MinHash
) -> DataFrame:
    """Return edges connecting the nodes in each cluster whose exact Jaccard similarity meets the threshold."""
    size = count("*")
    n_blocks = ceil(
        greatest(
            size / minhash.block_members, F.sum("n_shingles") / minhash.block_shingles
        )
    )
    groups = (
        candidates.rows.groupBy("group")
        .agg(size.alias("size"), n_blocks.alias("blocks"))
        .where("size > 1")
    )
    return find_spanning_edges(
        _join_candidate_texts(texts, candidates), pin(groups), minhash.by_full_set
    )
