"""A naive Bayes text domain classifier, trained and applied with joins and aggregations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import named
from ledgerwing.llm.expressions import text_or_empty, words
from ledgerwing.sources.workspace import checkpoint

# Number of feature hashing buckets. This bounds the model size at one small row per bucket.
NUM_BUCKETS = 1 << 16
# Smoothing weight for interpolating each domain's word frequencies with the pooled frequencies.
POOLED_SHARE = 0.01


@dataclass(frozen=True)
class DomainClassifier:
    """Holds ``domains`` (None means any other), log priors and ``evidence`` per word ``bucket``."""

    domains: list[str | None]
    log_priors: list[float]
    weights: DataFrame


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def train_domain_classifier(
    labelled: DataFrame, domain_column: str, domains: Sequence[str]
) -> DomainClassifier:
    """Train a classifier for ``domains`` on all rows of a table with ``text`` and a domain column.

    Rows with a null domain are excluded, and unlisted domains are grouped into the class None.
    Domains with no rows are omitted. With no training rows, every text is classified as None.
    """
    name = named(domain_column).cast("string")
    domain = F.when(name.isin(*domains), name).alias("domain")
    examples = labelled.filter(name.isNotNull()).select(domain, _explode_words())
    counts = checkpoint(
        examples.groupBy("domain", _bucket()).agg(*_row_and_word_counts())
    )
    totals = counts.groupBy("domain").agg(F.sum("n_rows"), F.sum("n_words")).collect()
    n_rows, n_words = ({row.domain: row[index] for row in totals} for index in (1, 2))
    labels = [label for label in (*domains, None) if label in n_rows] or [None]

    def compute_evidence(label: str | None) -> Column:
        word_count = F.sum(
            F.when(F.col("domain").eqNullSafe(label), F.col("n_words")).otherwise(0)
        )
        lift = (
            word_count
            / (n_words.get(label) or 1)
            / F.sum("n_words")
            * sum(n_words.values())
        )
        return F.log((1 - POOLED_SHARE) * lift + POOLED_SHARE)

    by_bucket = counts.filter("n_words > 0").groupBy("bucket")
    weights = checkpoint(
        by_bucket.agg(F.array(*map(compute_evidence, labels)).alias("evidence"))
    )
    return DomainClassifier(
        labels, [math.log(n_rows.get(label, 1)) for label in labels], weights
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` (words per row) and ``posteriors`` for each ``row_key``.

    Posteriors follow the order of the classifier's domains; a text with no words gets the priors.
    Words are not independent, so their evidence is divided by the square root of the word count,
    which lets a mixed text belong to several domains. Words are pre-aggregated within each task,
    so only one row per text is shuffled.
    """
    indices = range(len(classifier.domains))
    exploded = (
        docs.select(row_key(), "text")
        .select("key.*", _explode_words())
        .select("*", _bucket())
    )
    sums = (
        exploded.join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            *_row_and_word_counts(),
            F.array(*(F.sum(F.col("evidence")[k]) for k in indices)).alias("evidence")
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    scale = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    evidence = (F.zeroifnull(F.col("evidence")[k]) / scale for k in indices)
    logits = [score + prior for score, prior in zip(evidence, classifier.log_priors)]
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return (
        sums.withColumn("logits", F.array(*logits))
        .withColumn("odds", odds)
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "n_rows",
            "n_tokens",
            F.transform("odds", lambda x: x / total).alias("posteriors"),
        )
    )


def _explode_words() -> Column:
    return F.posexplode_outer(words(text_or_empty())).alias("place", "word")


def _bucket() -> Column:
    return F.when(
        F.isnotnull("word"), F.pmod(F.hash("word"), F.lit(NUM_BUCKETS))
    ).alias("bucket")


def _row_and_word_counts() -> tuple[Column, Column]:
    is_row_start = F.coalesce("place", F.lit(0)) == 0
    return F.count_if(is_row_start).alias("n_rows"), F.count("place").alias("n_words")
