"""Rule-based quality filtering at the document and host level.

If a host's failure rate is too high, all of its documents are rejected. Each rate is shrunk towards
the mean across hosts, so that a small host is not rejected because of a few bad pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import Expression, as_column
from ledgerwing.llm.expressions import (
    WORD_PATTERN,
    carried,
    let,
    text_or_empty,
    select_with_passthrough,
    words,
)
from ledgerwing.llm.joins import lookup_join
from ledgerwing.sources.workspace import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_SIZE = 5
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Bounds on the prior strength, as a pseudo-count of documents per host.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules. A value equal to its threshold passes."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 50
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host: Expression = "source",
    rules: RuleThresholds = RuleThresholds(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``compute_text_metrics`` fields and rule results per input row.

    ``base_failed``: too few words, or too many in repeated windows. ``failed``: ``base_failed``, or
    too many symbols or duplicate lines. ``host_failure_rate``: the smoothed fraction of the host's
    documents that failed. ``kept``: the document passed and its host's rate is within the threshold.

    ``host`` can be any expression, such as ``try_parse_url(url, 'HOST')``. A document with a null
    host gets a null rate and only the document-level rules apply. Null or empty text fails,
    duplicate rows are all counted, and empty input yields empty output. A result column replaces
    any ``keep`` column of the same name.
    """
    results_df = _evaluate_rules(docs, host, rules, keep)
    joined_df = lookup_join(
        results_df,
        host_failure_rates(results_df),
        ["host"],
        "left",
        spread_by="carried",
    )
    host_passed = F.coalesce(
        F.col("host_failure_rate") <= rules.max_host_failure_rate, F.lit(True)
    )
    col_names = *TEXT_METRICS, "base_failed", "failed", "host_failure_rate"
    output_cols = {name: F.col(name) for name in col_names} | {
        "kept": ~F.col("failed") & host_passed
    }
    return select_with_passthrough(joined_df, output_cols)


def drop_rule_failures(
    docs: DataFrame,
    host: Expression = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` keeps, with all columns unchanged.

    Only metrics and rule results are checkpointed, not the text. Ids may be null or duplicated, so
    the join key combines the id with a hash of the rule inputs (host and text).
    """
    host_col = as_column(host)
    content_hash = F.xxhash64(host_col.isNull(), host_col, text_or_empty()).alias(
        "content"
    )
    join_key = F.struct("doc_id", content_hash).alias("key")
    keyed_df = docs.select(join_key, "text", host_col.alias("name"))
    results_df = apply_quality_rules(keyed_df, "name", rules, keep=["key"])
    rejected_keys_df = checkpoint(results_df.filter("NOT kept").select("key"))
    payload_df = docs.select(join_key, carried(docs.columns))
    return lookup_join(payload_df, rejected_keys_df, ["key"], "left_anti").select(
        "carried.*"
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``TEXT_METRICS`` computed over the full text, which must not be null.

    ``word_chars`` counts code points in words and ``n_symbols`` those matching ``SYMBOL_PATTERN``.
    ``n_lines`` counts lines containing a word and ``n_dup_lines`` those duplicating an earlier one.
    ``n_repeat_words`` counts words covered by any five-word window that occurs more than once.
    """

    def build_metrics(parsed: Column) -> Column:
        values = (
            F.size(parsed.words),
            F.length(F.concat_ws("", parsed.words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(parsed.lines) - F.size(F.array_distinct(parsed.lines)),
            _count_words_in_repeats(parsed.words),
            F.size(parsed.lines),
        )
        return F.struct(
            *(v.cast("bigint").alias(name) for name, v in zip(TEXT_METRICS, values))
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def host_failure_rates(results_df: DataFrame) -> DataFrame:
    """Compute ``host_failure_rate`` per ``host`` from the ``host`` and ``failed`` columns.

    The rate is the posterior mean under a beta prior. The prior's mean is the mean of the host
    rates, and its variance is their variance in excess of sampling noise. Hosts are weighted
    equally, so a large host does not dominate the prior.
    """
    agg_exprs = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    hosts_df = checkpoint(
        results_df.filter(F.isnotnull("host")).groupBy("host").agg(*agg_exprs)
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    prior_strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else STRONGEST_PRIOR
    )
    prior_strength = min(max(prior_strength, WEAKEST_PRIOR), STRONGEST_PRIOR)
    smoothed_rate = (F.col("n_failed") + mean * prior_strength) / (
        F.col("n_docs") + prior_strength
    )
    return hosts_df.select("host", smoothed_rate.alias("host_failure_rate"))


def _evaluate_rules(
    docs: DataFrame, host: Expression, rules: RuleThresholds, keep: Sequence[str]
) -> DataFrame:
    """Compute text metrics once and flag failures. Hosts are hashed to get a fixed-width key."""
    host_col = as_column(host)
    metrics_df = docs.select(
        carried(keep),
        F.when(host_col.isNotNull(), F.xxhash64(host_col)).alias("host"),
        F.inline(F.array(compute_text_metrics(text_or_empty()))),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"))
    )
    return checkpoint(metrics_df).withColumns(
        {"base_failed": base_failed, "failed": failed}
    )


def _count_words_in_repeats(all_words: Column) -> Column:
    """Count words in repeated windows, comparing 64-bit hashes and sorting only if duplicates exist."""

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed), _find_repeat_starts)
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    n_windows = F.size(all_words) - REPEAT_WINDOW_SIZE + 1
    window_hashes = F.transform(
        F.sequence(F.lit(0), n_windows - 1),
        lambda start: F.xxhash64(
            *(all_words[start + offset] for offset in range(REPEAT_WINDOW_SIZE))
        ),
    )
    return F.when(n_windows > 1, let(window_hashes, count_repeated_words)).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = F.get(ordered, i - 1)
        next_entry = F.get(ordered, i + 1)
        return (entry.window == prev_entry.window) | (entry.window == next_entry.window)

    return F.sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_SIZE)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
