"""Pipeline that filters, deduplicates, resamples and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
but the last return a subset of their input rows with all columns unchanged, and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.llm import jobs
from ledgerwing.llm.expressions import carried
from ledgerwing.llm.jaccard_join import drop_near_duplicates
from ledgerwing.llm.mixing import MixtureConfig, resample_to_mixture
from ledgerwing.llm.prefixes import SimilarityConfig
from ledgerwing.llm.quality_classifier import score_quality
from ledgerwing.llm.quality_rules import drop_rule_failures
from ledgerwing.sources.tables import store
from ledgerwing.sources.workspace import resolve_output_path, scratch_folder


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored as low quality by a classifier trained on ``labels``.

    All rows are kept if there are no labels. Null text is scored as an empty string, and
    duplicate rows are either all kept or all dropped.
    """
    model = jobs.fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(docs.select("text", carried(docs.columns)), model)
    return scored_df.filter(F.col("score") >= jobs.MIN_QUALITY).select("carried.*")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail.

    Rows with null or empty text are dropped. Documents with no source are evaluated individually.
    """
    return drop_rule_failures(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per group of exact and near duplicates.

    Rows with no words or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample, without replacement, that matches the target language proportions.

    Documents with no words are dropped. If no document is labelled with a target language, all
    remaining documents are kept.
    """
    classifier = jobs.fit_language_classifier(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return resample_to_mixture(
        docs, classifier, MixtureConfig(jobs.LANGUAGE_WEIGHTS, max_rate=1)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as SentencePiece IDs, verified by decoding. Null or empty text yields no IDs."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("mixing", mix_languages),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written to the shared directory as Parquet and read back. Only the
    final output is retained.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return store(
            last_stage(spark, docs, sf_dir), resolve_output_path(spark, last_name)
        )
