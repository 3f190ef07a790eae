"""Jobs that run the corpus operators on a data directory with production settings.

The directory holds the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
manual ``labels`` for some documents (``doc_id``, ``quality``), ``embeddings`` and ``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.llm.additive_model import AdditiveModel
from ledgerwing.llm.chat import format_chats
from ledgerwing.llm.domains import DomainClassifier, train_domain_classifier
from ledgerwing.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerwing.llm.embedding_recall import compute_link_recall
from ledgerwing.llm.expressions import carried, in_fold, text_or_empty
from ledgerwing.llm.jaccard_join import jaccard_groups
from ledgerwing.llm.joins import lookup_join
from ledgerwing.llm.language_model import score_texts, train_language_model
from ledgerwing.llm.licenses import scan_licenses
from ledgerwing.llm.mixing import MixtureConfig, compute_mixture_rates
from ledgerwing.llm.prefixes import SimilarityConfig
from ledgerwing.llm.quality_classifier import score_quality, train_quality_model
from ledgerwing.llm.quality_rules import apply_quality_rules
from ledgerwing.llm.sentence_pieces import encode_pieces
from ledgerwing.llm.token_counts import count_tokens
from ledgerwing.llm.unigram import compute_unigram_scores
from ledgerwing.sources.workspace import checkpoint

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY = 0.3
# The fold (one fifth of the documents) that each model holds out for evaluation.
QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality model on the labelled documents outside the held-out fold."""
    return train_quality_model(docs, labels.filter(~in_fold(QUALITY_FOLD)))


def fit_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a language classifier on the ``lang`` column of the documents in ``labels``."""
    labelled_ids = checkpoint(labels.select("doc_id").distinct())
    rows = docs.select("doc_id", carried(["text", "lang"]))
    labelled_docs = lookup_join(rows, labelled_ids, ["doc_id"], "left_semi").select(
        "carried.*"
    )
    return train_domain_classifier(labelled_docs, "lang", list(LANGUAGE_WEIGHTS))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target language mixture."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_language_classifier(docs, read_table(spark, data_dir, "labels"))
    return compute_mixture_rates(docs, classifier, MixtureConfig(LANGUAGE_WEIGHTS))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the position and coverage of every notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
        F.array_max("notices.coverage").alias("best_coverage"),
        "notices",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Find each vector's near-duplicate links and group among vectors with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def embedding_link_recall(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Measure the link recall of ``embedding_duplicates`` on a 1% sample of the vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return compute_link_recall(
        vectors, find_near_duplicate_vectors(vectors, min_cosine), min_cosine
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_jaccard_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width, threshold)
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        in_fold(QUALITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram and an exact unigram model."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(LANGUAGE_MODEL_FOLD).alias("held_out"), "text")
    model = train_language_model(docs, where=~F.col("held_out"))
    scored = score_texts(docs, model)
    return compute_unigram_scores(
        scored, model.vocabulary, ["doc_id", "held_out", "score"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def tokenize_documents(docs: DataFrame, model_file: str = PIECE_MODEL) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``piece_ids`` and whether the encoding is lossless."""
    n_pieces = F.size("piece_ids").cast("bigint").alias("n_pieces")
    return encode_pieces(docs, model_file).select(
        "doc_id", n_pieces, "piece_ids", "lossless"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), model_file)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and whether it and its source pass the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
    )
