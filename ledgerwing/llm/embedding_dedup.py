"""Find near-duplicate vectors using binary codes, verified by exact cosine similarity."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import to_list_array, flat, list_lengths
from ledgerwing.llm.binary_codes import Quantiser, fit_quantiser
from ledgerwing.llm.components import connected_components, with_component_id
from ledgerwing.llm.joins import salted_join
from ledgerwing.llm.sampling import bounded_sample
from ledgerwing.llm.tiles import apply_per_tile
from ledgerwing.sources.workspace import checkpoint

# Each cell is split into blocks of about this many vectors. A task compares two blocks at a time.
BLOCK_SIZE = 256
# Extra key bits beyond what the largest group needs, so most buckets hold a single vector.
EXTRA_KEY_BITS = 4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.9995,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``min_cosine``. ``kept`` flags each component's smallest id.

    The codes are trained on at most ``sample_rows`` vectors and tuned to achieve ``recall`` for
    pairs at the threshold; closer pairs have higher recall. Every vector is indexed and no bucket
    is capped. Identical vectors are deduplicated before the search, and tasks emit only link counts
    and a spanning forest, never all pairs.

    A row has no links if its id, label or vector is null, or if its vector is empty, zero or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Rows that
    share an id count as separate vectors in the same component. Other columns are not read.
    """
    prepared = prepare_vectors(vectors)
    grouped = prepared.filter(F.isnotnull("fingerprint")).groupBy(
        "group", "fingerprint"
    )
    leader_aggs = F.min("vec_id").alias("leader_id"), F.first("vector").alias("vector")
    unique_vectors = grouped.agg(*leader_aggs, F.count("*").alias("n_copies"))
    unique_vectors = checkpoint(
        unique_vectors.withColumn("class_id", F.monotonically_increasing_id())
    )
    matches = checkpoint(
        _search_neighbours(unique_vectors, min_cosine, recall, sample_rows)
    )

    link_counts = matches.groupBy("class_id").agg(F.sum("n_links").alias("n_others"))
    n_links = F.coalesce("n_others", F.lit(0)) + F.col("n_copies") - 1
    class_stats = unique_vectors.join(link_counts, "class_id", "left")
    class_stats = class_stats.select(
        "fingerprint", "leader_id", n_links.alias("n_links")
    )
    members = checkpoint(prepared.select("vec_id", "fingerprint"))
    members = checkpoint(
        salted_join(members, class_stats, ["fingerprint"], "vec_id", "left")
    )
    links = matches.select("leader_id", "root_id").union(
        members.select("vec_id", "leader_id")
    )
    return with_component_id(members, connected_components(links), "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return each ``vector`` with its comparison ``group`` and, if valid, a ``fingerprint``."""
    df = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    is_valid &= F.exists("vector", lambda x: x != 0)
    hashes = [F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2)]
    return df.select(
        "vec_id",
        "vector",
        F.xxhash64("label", F.size("vector")).alias("group"),
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
    )


def _search_neighbours(
    unique_vectors: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    """Return rows of ``class_id``, partial ``n_links``, ``leader_id`` and a reachable ``root_id``."""
    quantiser = _fit_quantiser_on_sample(
        unique_vectors, min_cosine, recall, sample_rows
    )

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = quantiser.keys(normalise_vectors(vectors, len(quantiser.mean)))
        return to_list_array(keys.ravel(), np.full(len(vectors), quantiser.tables))

    keys = F.arrow_udf(compute_keys, "array<bigint>")("vector")
    encoded = checkpoint(unique_vectors.drop("fingerprint").withColumn("keys", keys))
    return apply_per_tile(
        _build_tiles(encoded).join(encoded, "class_id"),
        partial(_find_tile_links, radius=quantiser.radius, min_cosine=min_cosine),
        "class_id bigint, n_links bigint, leader_id bigint, root_id bigint",
    )


def _fit_quantiser_on_sample(
    unique_vectors: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> Quantiser:
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1")
    max_group_size = (
        unique_vectors.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    raw_sample = (
        bounded_sample(unique_vectors, "fingerprint", sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    if len(raw_sample):
        sample = normalise_vectors(
            raw_sample.combine_chunks(), int(np.median(list_lengths(raw_sample)))
        )
    else:
        sample = np.ones((1, 1))
    return fit_quantiser(
        sample, max_group_size.bit_length() + EXTRA_KEY_BITS, min_cosine, recall
    )


def _build_tiles(encoded: DataFrame) -> DataFrame:
    """Replicate each cell's members once per block they must be compared with.

    A cell merges the buckets with the same minimum ``class_id``, so neighbours that collide in many
    tables are shuffled once. ``tables`` is a bitmask of the tables that put a member in the cell.
    ``side`` is -1 or 1 in a two-block tile, and 0 when a block is compared with itself.
    """
    keyed = encoded.select(
        "class_id", "group", F.posexplode("keys").alias("table", "key")
    )
    entries = keyed.select(
        "class_id", "table", F.xxhash64("group", "table", "key").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("min(class_id) cell"), F.expr("count(*) n")
    )
    collisions = salted_join(entries, buckets.filter("n > 1"), ["bucket"], "class_id")
    table_mask = F.expr("bit_or(shiftleft(1L, table)) AS tables")
    members = checkpoint(collisions.groupBy("cell", "class_id").agg(table_mask))
    with_cell_size = salted_join(
        members, members.groupBy("cell").count(), ["cell"], "class_id"
    )
    n_blocks = F.ceil(F.col("count") / BLOCK_SIZE)
    block = F.pmod(F.xxhash64("class_id"), n_blocks)
    other_block = F.col("other")
    return with_cell_size.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("int").alias("side"),
        "tables",
        "class_id",
    )


def normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise vectors, then zero-pad or wrap them to ``dim`` dimensions if needed."""
    lengths = list_lengths(vectors).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    values = flat(vectors).astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    if (lengths != dim).any():
        row_indices = np.repeat(np.arange(len(vectors)), lengths)
        flat_indices = (
            row_indices * dim + (np.arange(len(values)) - starts[row_indices]) % dim
        )
        values = np.bincount(flat_indices, values, len(vectors) * dim)
    return values.reshape(-1, dim)


def _find_first_collisions(
    tile: pa.RecordBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs whose first shared bucket is in this cell, so each pair is counted once."""
    side = tile["side"].to_numpy()
    table_masks = tile["tables"].to_numpy()
    order = side if side[0] else np.arange(len(tile))
    left, right = np.nonzero(order[:, None] < order)
    key_matches = keys[left] == keys[right]
    is_first = key_matches.any(axis=1) & (
        table_masks[left] >> key_matches.argmax(axis=1) & 1 == 1
    )
    return left[is_first], right[is_first]


def _find_tile_links(
    tile: pa.RecordBatch, radius: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify a tile's candidate pairs within Hamming distance ``radius`` by exact cosine."""
    keys = flat(tile["keys"]).reshape(len(tile), -1)
    left, right = _find_first_collisions(tile, keys)
    within_radius = np.bitwise_count(keys[left] ^ keys[right]).sum(axis=1) <= radius
    if not within_radius.any():
        return
    unit_vectors = normalise_vectors(tile["vector"], len(tile["vector"][0]))
    linked = within_radius & (
        (unit_vectors @ unit_vectors.T)[left, right] >= min_cosine
    )
    src = np.r_[left[linked], right[linked]]
    dst = np.r_[right[linked], left[linked]]
    n_links = np.bincount(src, tile["n_copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    leader_ids = tile["leader_id"].to_numpy().astype(np.int64)
    root_ids = leader_ids.copy()
    while (root_ids[src] != root_ids[dst]).any():
        np.minimum.at(root_ids, src, root_ids[dst])
    columns = {
        "class_id": tile["class_id"],
        "n_links": n_links,
        "leader_id": leader_ids,
    }
    yield pa.record_batch(columns | {"root_id": root_ids}).filter(n_links > 0)
