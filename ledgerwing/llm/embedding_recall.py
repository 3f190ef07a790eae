"""Measure the recall of a near-duplicate vector search against brute-force ground truth."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.embedding_dedup import prepare_vectors, normalise_vectors
from ledgerwing.llm.joins import salted_join
from ledgerwing.llm.tiles import apply_per_tile

BLOCK_SIZE = 2048


def compute_link_recall(
    vectors: DataFrame,
    search_results: DataFrame,
    min_cosine: float = 0.98,
    query_stride: int = 100,
) -> DataFrame:
    """Return one row of ``n_queries``, ``true_links``, ``found_links`` and ``recall``.

    The queries are the valid vectors whose id is divisible by ``query_stride``. Each is compared
    with all vectors that share its label, one query block against one row block at a time. Recall
    is 1 if there are no true links. ``search_results`` is the output of
    ``find_near_duplicate_vectors`` for the same vectors, whose ids must be unique.
    """

    def count_links(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_mask = tile["asks"].to_numpy(zero_copy_only=False)
        unit_vectors = normalise_vectors(tile["vector"], len(tile["vector"][0]))
        ids = tile["vec_id"].to_numpy()
        linked = (
            unit_vectors[query_mask] @ unit_vectors[~query_mask].T >= min_cosine
        ) & (ids[query_mask, None] != ids[~query_mask])
        yield pa.record_batch(
            {"vec_id": ids[query_mask].astype("int64"), "n_true": linked.sum(axis=1)}
        )

    is_query = F.col("vec_id") % query_stride == 0
    valid_vectors = prepare_vectors(vectors).filter(F.isnotnull("fingerprint"))
    block_counts = valid_vectors.groupBy("group").agg(
        F.ceil(F.count_if(is_query) / BLOCK_SIZE).alias("query_blocks"),
        F.ceil(F.count("*") / BLOCK_SIZE).alias("row_blocks"),
    )
    candidates = salted_join(
        valid_vectors, block_counts.filter("query_blocks > 0"), ["group"], "vec_id"
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(side, F.pmod(F.xxhash64("vec_id"), f"{side}_blocks"))
        df = df.withColumn(
            other_side, F.explode(F.expr(f"sequence(0, {other_side}_blocks - 1)"))
        )
        tile = F.xxhash64("group", "query", "row").alias("tile")
        return df.select(tile, F.lit(side == "query").alias("asks"), "vec_id", "vector")

    tiles = assign_tiles(candidates.filter(is_query), "query", "row").union(
        assign_tiles(candidates, "row", "query")
    )
    partial_counts = apply_per_tile(tiles, count_links, "vec_id bigint, n_true bigint")
    ground_truth = partial_counts.groupBy("vec_id").agg(F.sum("n_true").alias("n_true"))
    n_true, n_found = (F.zeroifnull(F.sum(name)) for name in ("n_true", "n_links"))
    return ground_truth.join(search_results, "vec_id", "left").agg(
        F.count("*").alias("n_queries"),
        n_true.alias("true_links"),
        n_found.alias("found_links"),
        F.coalesce(F.try_divide(n_found, n_true), F.lit(1.0)).alias("recall"),
    )
