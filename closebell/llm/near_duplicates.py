"""Find near-duplicate documents with a MinHash LSH self-join on the Jaccard similarity of word n-grams.

Exact duplicates are collapsed first. Texts that share a band hash (an LSH bucket) are candidates, but
candidate pairs are never materialized. Instead, candidates are partitioned into bounded-size blocks that
co-locate texts from the same bucket, and each pair of blocks with a common bucket (a tile) is compared
in one task. The task compares full n-gram sets by matrix multiplication and returns one row per text.

Two optimizations limit the number of tiles on skewed data. In a large near-duplicate group, texts close
to the consensus n-gram set are provably pairwise similar, so their edges are counted without comparison.
In buckets inflated by boilerplate, texts with too many unique n-grams are pruned before comparison.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    GOLDEN,
    NGrams,
    flatten_to_bytes,
    mix64,
    counts_to_offsets,
    run_starts,
    split_words,
    chunk_text_batches,
    word_ngrams,
)
from closebell.llm.corpus import doc_id, map_text_batches, or_empty, text_digest
from closebell.operators.components import connected_components
from closebell.operators.lookup import lookup
from closebell.session import materialize

_MAX_MATRIX_CELLS = 2**22

# Sentinel `holder` value for an n-gram that occurs in more than one text.
_MULTIPLE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are similar if their sets of `words`-grams have a Jaccard index of at least `threshold`.
    A pair at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. `block_texts` and `block_grams` are approximate limits on the number of texts and
    n-grams per block; they do not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1024
    block_grams: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that reach the target recall with the fewest false positives."""
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            bands = (
                1
                if match_prob == 1
                else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError("this recall at this threshold needs a larger max_hashes")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, the text `digest`, `class_id`, `n_links` and `is_first` for each input row.

    `n_links` is the number of other rows similar to this one. A cluster is a connected component of the
    similarity graph. `class_id` is its smallest `doc_id`, and `is_first` flags that document. Words are
    split on ASCII whitespace and compared exactly. A text shorter than one n-gram is treated as one n-gram.

    A row with a null `doc_id` or no words (including null text) has no links and is first in a singleton
    cluster. Duplicate rows link to each other and get identical results. Other columns are ignored.
    """
    return _assign_clusters(docs, config, every_link=True)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each pair of distinct similar texts with its `jaccard`, identifying texts by their smallest id.

    The number of pairs is quadratic in the size of a near-duplicate group; `cluster_near_duplicates`
    avoids listing them.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _find_similar_rows(tile, config)
        ids = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
        return pa.table({"doc_id": ids[0], "other_id": ids[1], "jaccard": jaccard})

    _, texts = _compute_signatures(docs, config)
    members, node_groups = _find_bucket_candidates(docs, texts, config)
    comparison_plan = _plan_block_comparisons(
        members, _assign_blocks(node_groups, config)
    )
    return _apply_per_tile(
        docs,
        texts,
        comparison_plan,
        find_tile_pairs,
        "doc_id long, other_id long, jaccard double",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each cluster, preserving all columns.

    Exact link counts are not needed here, so the cost is linear in the size of a large near-duplicate group.
    """
    key_cols = ["doc_id", "digest"]
    clusters = _assign_clusters(docs, config, every_link=False).filter("n_links > 0")
    duplicates = (
        clusters.groupBy(*key_cols, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize(duplicates.drop("count"))
    rows = docs.select(doc_id(), text_digest(), F.struct("*").alias("row"))
    unique_rows = lookup(rows, duplicate_keys, key_cols, "doc_id", "left_anti")
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_rows.select("row.*")
    deduped_rows = lookup(
        rows, duplicate_keys.filter("is_first"), key_cols, "doc_id", "left_semi"
    ).dropDuplicates(key_cols)
    return unique_rows.unionByName(deduped_rows).select("row.*")


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, every_link: bool
) -> DataFrame:
    signatures, texts = _compute_signatures(docs, config)
    edges = _build_similarity_edges(docs, texts, config, every_link)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components(edges.select("node", "hub")), "node", "left"
    )
    clustered = materialize(
        texts.drop("bands")
        .join(components, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    roots = clustered.filter("root IS NULL").selectExpr(
        "node AS root", "doc_id AS first_id"
    )
    text_clusters = lookup(clustered, roots, ["root"], "node").selectExpr(
        "digest AS shared_digest",
        "coalesce(first_id, doc_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "root IS NULL AS leads",
    )
    rows = signatures.selectExpr(
        "doc_id", "digest", "if(doc_id IS NULL, NULL, digest) AS shared_digest"
    )
    return lookup(
        rows, materialize(text_clusters), ["shared_digest"], "doc_id"
    ).selectExpr(
        "doc_id",
        "digest",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leads AND doc_id = class_id, true) AS is_first",
    )


def _build_similarity_edges(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return an edge per tile from each matched `node` to `hub`, the representative of its local component.

    `links` counts the rows of other texts that are similar to the node.

    When a group (`home`) spans several blocks, a first pass pairs each block with the group's first block.
    Texts connected by that pass move to a resolved group, marked by a negative id, which needs no further
    internal comparisons. With `every_link`, only texts that are all pairwise similar are resolved.
    """

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_similar_rows(tile, config)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[_local_components(left, right, len(nodes))]
        return pa.table(
            {"node": nodes, "hub": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    def compute_edges(comparison_plan: DataFrame) -> DataFrame:
        return materialize(
            _apply_per_tile(
                docs,
                texts,
                comparison_plan,
                compute_tile_edges,
                "node long, hub long, links long",
            )
        )

    members, node_groups = _find_bucket_candidates(docs, texts, config)
    blocks = _assign_blocks(node_groups, config)
    oversized_groups = blocks.filter("parts > 1")
    if oversized_groups.isEmpty():
        return compute_edges(_plan_block_comparisons(members, blocks))

    def plan_first_pass(target_parts_expr: str) -> DataFrame:
        target_blocks_expr = f"transform(if(part = 0, sequence(0, parts - 1), {target_parts_expr}), other -> xxhash64(home, other))"
        return oversized_groups.selectExpr(
            "node", "home", "part", "block", f"{target_blocks_expr} AS meets"
        )

    if every_link:
        initial_edges = _build_core_edges(
            docs, texts, plan_first_pass("array(0)"), config
        )
    else:
        initial_edges = compute_edges(plan_first_pass("array(0, part)"))
    components = (
        initial_edges.select("node")
        .distinct()
        .join(connected_components(initial_edges.select("node", "hub")), "node", "left")
    )
    reassigned = node_groups.join(
        components.selectExpr("node", "-1 - coalesce(root, node) AS settled"),
        "node",
        "left",
    )
    node_groups = materialize(
        reassigned.selectExpr("node", "grams", "coalesce(settled, home) AS home")
    )
    return initial_edges.union(
        compute_edges(
            _plan_block_comparisons(members, _assign_blocks(node_groups, config))
        )
    )


def _build_core_edges(
    docs: DataFrame,
    texts: DataFrame,
    comparison_plan: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the edges within each multi-block group's core: the texts near the consensus of its first block."""

    def select_core_rows(tile: pa.Table) -> pa.Table:
        parts = tile["part"].to_numpy()
        ngrams = _shingles(tile["text"].combine_chunks(), config.words)
        is_core = _is_near_consensus(ngrams, parts == 0, config.threshold)
        # The first block defines the consensus in every part's tile, even if that part is empty.
        # Emit its rows only from its own tile to avoid double counting.
        should_emit = (parts > 0) | (tile["low"].to_numpy() == tile["high"].to_numpy())
        return tile.select(["node", "home", "copies"]).filter(is_core & should_emit)

    core = materialize(
        _apply_per_tile(
            docs,
            texts,
            comparison_plan,
            select_core_rows,
            "node long, home long, copies long",
        )
    )
    totals = materialize(
        core.groupBy("home").agg(
            F.min("node").alias("hub"), F.sum("copies").alias("total")
        )
    )
    edges = lookup(core, totals, ["home"], "node", "inner").selectExpr(
        "node", "hub", "total - copies AS links"
    )
    return materialize(edges.filter("links > 0"))


def _shingles(texts: pa.Array, ngram_size: int) -> NGrams:
    words = split_words(*flatten_to_bytes(texts))
    word_counts = np.diff(words.bounds)
    pad_counts = np.where(word_counts > 0, np.maximum(0, ngram_size - word_counts), 0)
    hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_counts), 0)
    return word_ngrams(hashes, counts_to_offsets(word_counts + pad_counts), ngram_size)


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the band hashes of every row, and the distinct texts with `node` ids assigned in `doc_id` order."""
    bands, rows = config.banding()
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN) | 1
    ).astype(np.uint32)

    def compute_band_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            ngrams = _shingles(chunk["text"], config.words)
            values, text_starts = ngrams.hashes.astype(np.uint32), run_starts(
                ngrams.texts
            )
            minhashes = np.stack(
                [
                    np.minimum.reduceat(values * factor, text_starts)
                    for factor in multipliers
                ],
                axis=1,
            )
            hashes = mix64(np.arange(bands, dtype=np.uint64))
            for row in range(rows):
                hashes = mix64(hashes + minhashes[:, row::rows])
            ngram_counts = np.bincount(ngrams.texts, minlength=len(chunk))
            band_lists = pa.ListArray.from_arrays(
                counts_to_offsets((ngram_counts > 0) * bands),
                hashes.ravel().view(np.int64),
            )
            yield chunk.drop_columns("text").append_column(
                "grams", pa.array(ngram_counts)
            ).append_column("bands", band_lists)

    keyed_docs = docs.select(doc_id(), text_digest(), or_empty("text"))
    signatures = materialize(
        map_text_batches(
            keyed_docs,
            compute_band_hashes,
            "doc_id long, digest binary, grams long, bands array<long>",
        )
    )
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
        "first(grams) AS grams",
        "first(bands) AS bands",
    )
    texts = (
        signatures.filter("doc_id IS NOT NULL AND grams > 0")
        .groupBy("digest")
        .agg(*map(F.expr, agg_exprs))
    )
    indexed_texts = texts.orderBy("doc_id", "digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return signatures, materialize(indexed_texts)


def _find_bucket_candidates(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all non-singleton buckets, and each member's group id (`home`).

    The group id is the smallest node in any of the member's buckets. Near duplicates usually share it, so
    grouping on it co-locates them. Buckets larger than a block are pruned of texts that cannot be similar
    to any other text in such buckets.
    """
    members = _drop_singleton_buckets(
        texts.selectExpr("node", "grams", "explode(bands) AS bucket")
    )
    is_oversized = F.col("mates") > config.block_texts
    if not members.filter(is_oversized).isEmpty():
        candidates = materialize(
            texts.drop("bands").join(members.filter(is_oversized), "node", "left_semi")
        )
        pruned = members.filter(is_oversized).join(
            _find_isolated_nodes(docs, candidates, config), "node", "left_anti"
        )
        members = members.filter(~is_oversized).unionByName(
            _drop_singleton_buckets(pruned.select("node", "grams", "bucket"))
        )
    return members, materialize(
        members.groupBy("node", "grams").agg(F.min("lowest").alias("home"))
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop single-entry buckets, and add each entry's bucket size (`mates`) and smallest node (`lowest`)."""
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.count("*").alias("mates")
    )
    return materialize(
        lookup(
            entries,
            materialize(buckets.filter("mates > 1")),
            ["bucket"],
            "node",
            "inner",
        )
    )


def _find_isolated_nodes(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidates that share too few n-grams with all others combined to be similar to any of them."""

    def find_ngram_owners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            ngrams = _shingles(chunk["text"], config.words)
            order = np.argsort(ngrams.hashes)
            hashes = ngrams.hashes[order].view(np.int64)
            nodes = chunk["node"].to_numpy()[ngrams.texts[order]]
            starts = run_starts(hashes)
            min_node = np.minimum.reduceat(nodes, starts)
            max_node = np.maximum.reduceat(nodes, starts)
            yield pa.record_batch(
                {
                    "gram": hashes[starts],
                    "holder": np.where(min_node == max_node, min_node, _MULTIPLE),
                }
            )

    ngram_owners = map_text_batches(
        _node_texts(docs, candidates), find_ngram_owners, "gram long, holder long"
    )
    owner_ranges = ngram_owners.groupBy("gram").agg(
        F.min("holder").alias("node"), F.max("holder").alias("last")
    )
    unique_counts = (
        owner_ranges.filter(f"node = last AND node != {_MULTIPLE}")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    jaccard_upper_bound = (F.col("grams") - F.col("own")) / F.col("grams")
    return materialize(
        candidates.join(unique_counts, "node")
        .filter(jaccard_upper_bound < config.threshold)
        .select("node")
    )


def _assign_blocks(node_groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node a `block`, hash-partitioning oversized groups into `parts` blocks indexed by `part`."""
    load_expr = f"greatest(grams / {config.block_grams}, 1 / {config.block_texts})"
    oversized_groups = (
        node_groups.groupBy("home")
        .agg(F.expr(f"ceil(sum({load_expr})) AS parts"))
        .filter("parts > 1")
    )
    return (
        lookup(node_groups, materialize(oversized_groups), ["home"], "node")
        .selectExpr(
            "node", "home", "parts", "pmod(xxhash64(node), coalesce(parts, 1)) AS part"
        )
        .withColumn("block", F.xxhash64("home", "part"))
    )


def _plan_block_comparisons(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each `node` with its `block` and the blocks to compare it against (`meets`).

    These are all blocks that share a bucket with the node, excluding its own group's if that group is resolved.
    """
    member_blocks = materialize(
        members.join(blocks, "node").select("bucket", "node", "home", "block")
    )
    bucket_blocks = materialize(
        member_blocks.selectExpr(
            "bucket", "home AS other_home", "block AS other"
        ).distinct()
    )
    neighbours = lookup(
        bucket_blocks.selectExpr("bucket", "other_home AS home").distinct(),
        bucket_blocks,
        ["bucket"],
        "home",
    )
    pending = materialize(
        neighbours.filter("home != other_home OR home >= 0").drop("other_home")
    )
    comparisons = lookup(member_blocks, pending, ["bucket", "home"], "node", "inner")
    return comparisons.groupBy("node", "block").agg(
        F.collect_set("other").alias("meets")
    )


def _node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the `text` of each `node`. Duplicate input rows produce duplicate output rows."""
    keyed_docs = docs.select(doc_id(), text_digest(), or_empty("text"))
    node_keys = nodes.select("doc_id", "digest", "node")
    return lookup(keyed_docs, node_keys, ["doc_id", "digest"], "text", "inner").select(
        "node", "text"
    )


def _apply_per_tile(
    docs: DataFrame,
    texts: DataFrame,
    comparison_plan: DataFrame,
    tile_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to each tile, sorted by node. Each pair of texts is compared in at most one tile."""

    def apply_sorted(tile: pa.Table) -> pa.Table:
        return tile_fn(tile.sort_by("node"))

    candidates = materialize(texts.join(comparison_plan, "node"))
    with_text = (
        _node_texts(docs, candidates).dropDuplicates(["node"]).join(candidates, "node")
    )
    exploded = with_text.withColumn("other", F.explode("meets")).drop(
        "meets", "digest", "grams"
    )
    tiles = exploded.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiles.groupBy("low", "high").applyInArrow(apply_sorted, schema)


def _find_similar_rows(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile that share a band and meet the threshold, with their Jaccard index."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_candidate |= band[left, None] == band[right]
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )

    sizes, intersections = _intersection_sizes(
        _shingles(tile["text"].combine_chunks(), config.words), left, right
    )
    left = left[rows]
    right = right[columns]
    intersections = intersections[rows, columns]
    jaccard = intersections / (sizes[left] + sizes[right] - intersections)
    is_similar = jaccard >= config.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _build_inverted_index(ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (n-gram id, text index) pairs. An n-gram's id is the dense rank of its hash."""
    order = np.argsort(ngrams.hashes)
    starts = run_starts(ngrams.hashes[order])
    postings = np.sort(
        np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order))) << 32
        | ngrams.texts[order]
    )
    postings = postings[run_starts(postings)]
    return postings >> 32, postings & 0xFFFFFFFF


def _is_near_consensus(
    ngrams: NGrams, is_reference: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the texts close enough to the consensus that any two of them are similar.

    The consensus is the set of c n-grams that occur in a majority of the reference texts. Two texts that
    lack m and m' of them and have a and a' extra n-grams have a Jaccard index of at least
    (c - m - m') / (c + a + a'). This bound lies between the two per-text values of (c - 2m) / (c + 2a).
    """
    ngram_ids, text_ids = _build_inverted_index(ngrams)
    in_consensus = (
        2 * np.bincount(ngram_ids, is_reference[text_ids]) > is_reference.sum()
    )
    consensus_size = in_consensus.sum()
    overlap = np.bincount(text_ids, in_consensus[ngram_ids])
    missing = consensus_size - overlap
    extra = np.bincount(text_ids) - overlap
    return (consensus_size - 2 * missing) / (consensus_size + 2 * extra) >= threshold


def _intersection_sizes(
    ngrams: NGrams, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size, and the `left` by `right` matrix of intersection sizes."""
    ngram_ids, text_ids = _build_inverted_index(ngrams)
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(ngram_ids) > 1
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]

    intersections = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, n_shared, chunk_width):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_shared - start)), np.float32
        )
        incidence[text_ids[chunk], column_ids[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return sizes, intersections


def _local_components(left: np.ndarray, right: np.ndarray, n_rows: int) -> np.ndarray:
    """Label each row with the smallest row index in its connected component, given edges `left` to `right`."""
    roots = np.arange(n_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
