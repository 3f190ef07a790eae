"""Jobs that sample and split tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.operators import sampling
from ledgerwing.sources.tables import FLIGHT_SUMMARY, INVOICE_LINES, register_temp_view

SEED = 5
WEIGHTS = (0.25, 0.75)


def flight_sample(
    spark: SparkSession, data_dir: str, share: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Draw a seeded sample of flight records without replacement."""
    return sampling.sample_rows(FLIGHT_SUMMARY.read(spark, data_dir), share, seed)


def flight_sample_with_replacement(
    spark: SparkSession, data_dir: str, share: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Draw a seeded sample of flight records with replacement, as needed for bootstrapping."""
    return sampling.sample_rows(
        FLIGHT_SUMMARY.read(spark, data_dir), share, seed, replace=True
    )


def flight_random_split(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign flight records to random splits, each registered as view ``flight_split_<no>``."""
    labelled = sampling.assign_random_splits(
        FLIGHT_SUMMARY.read(spark, data_dir), weights, seed
    )
    for split_no, split_df in enumerate(
        sampling.split_by_label(labelled, range(len(weights)))
    ):
        register_temp_view(split_df, f"flight_split_{split_no}")
    return labelled


def invoice_key_split(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = WEIGHTS
) -> DataFrame:
    """Assign invoice lines to deterministic splits based only on their invoice number."""
    return sampling.assign_splits_by_key(
        INVOICE_LINES.read(spark, data_dir), "invoice_no", weights
    )
