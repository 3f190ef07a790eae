"""Feature engineering jobs that preprocess invoice lines and encode them as vectors.

Encoders are fitted only on lines before ``test_start``, so test data never leaks into them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.learning.features import FEATURES, fit_category_codes, fit_encoding
from ledgerwing.learning.points import WEIGHT, weighted_points
from ledgerwing.learning.preparation import (
    CATEGORY_FEATURE,
    LINE_COLUMNS,
    NUMBER_FEATURES,
    TEST_START,
    prepare,
    training_and_test,
)
from ledgerwing.sources.tables import INVOICE_LINES, register_temp_view

TRAINING_VIEW = "training_lines"
TEST_VIEW = "test_lines"

WEEKDAY_INDEX = f"{CATEGORY_FEATURE}_index"


def prepared_time_split(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Preprocess lines and register the ``training_lines`` and ``test_lines`` temp views."""
    lines_df = INVOICE_LINES.read(spark, data_dir).drop("file_date")
    train_df, test_df = training_and_test(lines_df, test_start)
    register_temp_view(train_df, TRAINING_VIEW)
    register_temp_view(test_df, TEST_VIEW)
    return prepare(lines_df, test_start)


def weekday_index(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    save_to: str | None = None,
) -> DataFrame:
    """Index weekdays by frequency, optionally saving the fitted indexer to ``save_to``."""
    train_df, _ = training_and_test(INVOICE_LINES.read(spark, data_dir), test_start)
    weekdays_df = weighted_points(train_df, [CATEGORY_FEATURE])
    indexer = fit_category_codes(weekdays_df, CATEGORY_FEATURE, WEIGHT)
    if save_to:
        indexer.save(save_to)
    return indexer.transform(weekdays_df).select(
        CATEGORY_FEATURE,
        F.col(WEIGHT).alias("line_count"),
        F.col(WEEKDAY_INDEX).cast("int"),
    )


def line_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    test_start: str = TEST_START,
    save_to: str | None = None,
) -> DataFrame:
    """Encode every dated line as a feature vector, using an encoder fitted on the training set.

    If ``save_to`` is set, the encoder is saved there as a ``PipelineModel``.
    """
    lines_df = INVOICE_LINES.read(spark, data_dir)
    train_df, _ = training_and_test(lines_df, test_start)
    encoder = fit_encoding(train_df, NUMBER_FEATURES, CATEGORY_FEATURE)
    if save_to:
        encoder.save(save_to)
    encoded_df = encoder.transform(prepare(lines_df, test_start))
    return encoded_df.select(*LINE_COLUMNS, "split_name", WEEKDAY_INDEX, FEATURES)
