"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the set of
64-bit hashes of its distinct shingles; a text shorter than the shingle width is a single shingle.
Identical sets are deduplicated and represented by their smallest ``doc_id``.

Sets that share a prefix shingle are grouped into a cell, and large cells are split into tiles.
Within a tile, a pair must share several shingles of its adaptive prefixes (see ``prefixes``) before
the full sets are compared. Sets are shuffled once per tile, and candidate pairs are never shuffled.

All functions treat null or wordless text as an empty set that matches nothing. Rows with a null
``doc_id`` also match nothing. Rows that share a ``doc_id`` form one document with the links of all
its texts. The threshold is inclusive. Empty input produces empty output, and only the ``doc_id``
and ``text`` columns are read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.components import connected_components, with_component_id
from ledgerwing.llm.expressions import carried, text_or_empty
from ledgerwing.llm.joins import lookup_join, salted_join
from ledgerwing.llm.prefix_index import LINKS_SCHEMA, links_in
from ledgerwing.llm.prefixes import SimilarityConfig, build_prefix_sets
from ledgerwing.llm.tiles import apply_per_tile
from ledgerwing.sources.tables import store
from ledgerwing.sources.workspace import checkpoint, scratch_folder

# Target block size in sets or shingles, whichever is reached first. A tile is one or two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 256, 500_000
# One in this many sets is replicated to a second block of its cell to connect the blocks.
BRIDGE_EVERY = 16


class JaccardJoinResult(NamedTuple):
    """``links`` between the representatives of distinct sets, and the ``members`` of each set."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Return all similar pairs of distinct shingle sets and each document's representative.

    ``links`` has ``left_id < right_id``, ``n_shared`` and ``jaccard``. ``members`` has ``doc_id``,
    ``n_shingles`` and ``representative_id`` per input row. The link count is quadratic in the
    number of near-duplicates; use ``jaccard_groups`` if only the groups are needed.
    """
    with _index_documents(docs, similarity) as (sets, distinct_sets):
        cells = _build_cells(distinct_sets, similarity).withColumn(
            "component_id", F.col("doc_id")
        )
        tiles = _build_intra_block_tiles(cells.filter("blocks = 1")).union(
            _build_unresolved_tiles(cells.filter("blocks > 1"))
        )
        links = _compared(sets, tiles, similarity, spanning=False).distinct()
        singletons = sets.filter(F.isnull("fingerprint") | F.isnull("doc_id"))
        members = _map_to_representatives(sets, distinct_sets).union(
            singletons.select("doc_id", "n_shingles", "doc_id")
        )
        return JaccardJoinResult(checkpoint(links), checkpoint(members))


def jaccard_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id) per row.

    Groups are the exact connected components of the similarity graph, but sets already known to be
    connected are not compared. The first pass links sets within each block, connecting large
    near-duplicate clusters in linear time. The second compares sets outside a cell's largest
    component against the whole cell.
    """
    with _index_documents(docs, similarity) as (sets, distinct_sets):

        def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
            links = _compared(sets, tiles, similarity, spanning=True)
            return connected_components(
                known_edges.union(links.select("left_id", "right_id"))
            )

        cells = _build_cells(distinct_sets, similarity)
        duplicate_edges = _map_to_representatives(sets, distinct_sets).select(
            "doc_id", "representative_id"
        )
        components = merge_components(
            duplicate_edges,
            _build_intra_block_tiles(cells.withColumn("component_id", F.col("doc_id"))),
        )
        multi_block_cells = checkpoint(
            with_component_id(cells.filter("blocks > 1"), components, "doc_id")
        )
        if multi_block_cells.count():
            components = merge_components(
                components, _build_unresolved_tiles(multi_block_cells)
            )
        return checkpoint(
            with_component_id(sets.select("doc_id", "n_shingles"), components, "doc_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Ties are broken by the smallest text. Rows with a null id are kept.
    """
    id_counts = (
        jaccard_groups(docs, similarity).groupBy("doc_id", "component_id").count()
    )
    is_representative = F.col("doc_id") == F.col("component_id")
    tied_ids = checkpoint(
        id_counts.filter(is_representative & (F.col("count") > 1)).select("doc_id")
    )
    excluded_ids = checkpoint(
        id_counts.filter(~is_representative).select("doc_id")
    ).union(tied_ids)
    rows = docs.select("doc_id", carried(docs.columns))
    unique_rows = lookup_join(rows, excluded_ids, ["doc_id"], "left_anti").select(
        "carried.*"
    )
    tied_rows = lookup_join(rows, tied_ids, ["doc_id"]).select("carried.*")
    min_text_row = F.min_by(carried(docs.columns), text_or_empty()).alias("carried")
    return unique_rows.union(
        tied_rows.groupBy("doc_id").agg(min_text_row).select("carried.*")
    )


@contextmanager
def _index_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the materialized shingle sets of all documents and the prefix of each distinct set."""
    with scratch_folder(docs.sparkSession, "shingles") as scratch_dir:
        sets = store(build_prefix_sets(docs, similarity), f"{scratch_dir}/sets")
        prefix_aggs = [
            F.first(name).alias(name)
            for name in ("n_shingles", "n_early", "rarity", "lead")
        ]
        by_fingerprint = sets.dropna(subset=["doc_id", "rarity"]).groupBy("fingerprint")
        yield sets, checkpoint(
            by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *prefix_aggs)
        )


def _map_to_representatives(sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    representatives = distinct_sets.select(
        "fingerprint", F.col("doc_id").alias("representative_id")
    )
    doc_fingerprints = sets.select("doc_id", "n_shingles", "fingerprint").dropna()
    return salted_join(
        doc_fingerprints, representatives, ["fingerprint"], "doc_id"
    ).drop("fingerprint")


def _build_cells(distinct_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to cells, returning ``cell``, ``doc_id``, ``weight`` and the ``blocks`` count.

    Any two similar sets share a posting list, keyed by a shingle early in the smaller set's prefix
    and by that set's log2 size band. Each list is assigned to the cell of its hub: the member with
    the most common prefix, such as the original among edited copies. Near-duplicates share many
    posting lists but few hubs, so they fall into few cells.
    """
    size, band = F.col("n_shingles"), F.col("band")
    min_band, own_band = (
        F.length(F.bin(n)) for n in (F.floor(size * similarity.threshold), size)
    )
    banded = distinct_sets.withColumn("band", F.explode(F.sequence(min_band, own_band)))
    postings = banded.select(
        "*", F.posexplode("lead").alias("place", "shingle")
    ).select(
        F.xxhash64("shingle", band).alias("list"),
        ((band == own_band) & (F.col("place") < F.col("n_early"))).alias("early"),
        F.greatest(size, F.lit(BLOCK_SHINGLES // BLOCK_SETS)).alias("weight"),
        "rarity",
        "doc_id",
    )
    posting_lists = postings.groupBy("list").agg(
        F.min(F.struct("rarity", "doc_id"))["doc_id"].alias("cell"),
        ((F.count("*") > 1) & F.bool_or("early")).alias("contested"),
    )
    cell_postings = salted_join(
        postings, posting_lists.filter("contested"), ["list"], "doc_id"
    )
    members = checkpoint(
        cell_postings.groupBy("cell", "doc_id").agg(F.max("weight").alias("weight"))
    )
    block_counts = members.groupBy("cell").agg(_blocks(F.sum("weight")).alias("blocks"))
    return checkpoint(salted_join(members, block_counts, ["cell"], "doc_id"))


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _hash_bucket(choices: Column | int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(choices))


def _build_intra_block_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block, adding the cell's hub and a sample of sets from other blocks."""
    n_blocks = F.col("blocks")
    own_block = _hash_bucket(n_blocks)
    bridge_block = _hash_bucket(n_blocks, 1)
    target_blocks = (
        F.when(F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), n_blocks - 1))
        .when(
            (_hash_bucket(BRIDGE_EVERY, 2) == 0) & (own_block != bridge_block),
            F.array(own_block, bridge_block),
        )
        .otherwise(F.array(own_block))
    )
    tiled = cells.withColumn("block", F.explode(target_blocks))
    return tiled.select(
        "doc_id", "component_id", F.xxhash64("cell", "block").alias("tile")
    )


def _build_unresolved_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a cell except pairs within its largest component.

    Sets outside that component go in the cell's first blocks, and the component fills the rest.
    """
    component_weights = cells.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    cell_layout = component_weights.groupBy("cell").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("main"),
        _blocks(F.max("weight")).alias("n_inner"),
        _blocks(F.sum("weight") - F.max("weight")).alias("n_outer"),
    )
    members = salted_join(cells, cell_layout.filter("n_outer > 0"), ["cell"], "doc_id")
    in_largest = F.expr("component_id = main")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    own_block = F.when(in_largest, n_outer + _hash_bucket(n_inner)).otherwise(
        _hash_bucket(n_outer)
    )
    n_paired_blocks = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    tiled = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile_id = F.xxhash64(
        "cell", F.least(own_block, "other"), F.greatest(own_block, "other")
    )
    return tiled.select("doc_id", "component_id", tile_id.alias("tile"))


def _compared(
    sets: DataFrame, tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    full_sets = sets.select(
        "doc_id", "n_shingles", "n_private", "matches", "shingles"
    ).dropna()
    tiled_sets = lookup_join(full_sets, checkpoint(tiles), ["doc_id"])
    return apply_per_tile(
        tiled_sets,
        partial(links_in, similarity=similarity, spanning=spanning),
        LINKS_SCHEMA,
    )
