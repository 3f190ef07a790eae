"""Language-agnostic numeric features that describe the surface form of a text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwing.llm.arrays import (
    hash_string_lists,
    hash_shingles,
    hash_words,
    is_run_start,
)
from ledgerwing.llm.segments import utf8_bytes

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_TEXT_INDEX_SHIFT = np.uint64(40)


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Map each feature name to one finite value per text. A ratio of 0/0 is reported as 0."""
    n_texts = len(texts)
    n_chars = pc.utf8_length(texts).to_numpy()
    class_counts = _count_byte_classes(texts)
    n_letters = (
        class_counts["lower"] + class_counts["upper"] + class_counts["beyond_ascii"]
    )
    word_hashes, text_idx = hash_words(texts)
    n_words, n_distinct_words, top_word_count = _compute_frequency_stats(
        word_hashes, text_idx, n_texts
    )
    n_shingles, n_distinct_shingles, _ = _compute_frequency_stats(
        *hash_shingles(word_hashes, text_idx, 4), n_texts
    )
    n_lines, n_distinct_lines, _ = _compute_frequency_stats(
        *hash_string_lists(pc.split_pattern(texts, "\n")), n_texts
    )
    n_consecutive_repeats = np.bincount(
        text_idx[~is_run_start(word_hashes) & ~is_run_start(text_idx)],
        minlength=n_texts,
    )
    return {
        "words": n_words.astype(np.float64),
        "word_length": _safe_ratio(n_chars - class_counts["space"], n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "letter_share": _safe_ratio(n_letters, n_chars - class_counts["space"]),
        "upper_share": _safe_ratio(class_counts["upper"], n_letters),
        "digit_share": _safe_ratio(class_counts["digit"], n_chars),
        "stops_per_word": _safe_ratio(class_counts["stop"], n_words),
        "pauses_per_word": _safe_ratio(class_counts["pause"], n_words),
        "emphasis_per_word": _safe_ratio(class_counts["emphasis"], n_words),
        "symbols_per_word": _safe_ratio(class_counts["symbol"], n_words),
        "word_variety": np.log1p(n_distinct_words) / np.log1p(np.maximum(n_words, 1)),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "echoed_word_share": _safe_ratio(n_consecutive_repeats, n_words),
        "repeated_phrase_share": _safe_ratio(
            n_shingles - n_distinct_shingles, n_shingles
        ),
        "repeated_line_share": _safe_ratio(n_lines - n_distinct_lines, n_lines),
    }


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return the features as a matrix with one row per text."""
    return np.column_stack(list(extract_text_features(texts).values()))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = utf8_bytes(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_idx += byte_to_class[data]
    counts = np.bincount(bin_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T))


def _compute_frequency_stats(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the item count, distinct item count and highest item frequency for each text."""
    keys = np.sort(
        text_idx.astype(np.uint64) << _TEXT_INDEX_SHIFT
        | hashes >> (64 - _TEXT_INDEX_SHIFT)
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    run_text_idx = (keys[run_starts] >> _TEXT_INDEX_SHIFT).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, np.diff(run_starts, append=len(keys)))
    return (
        np.bincount(text_idx, minlength=n_texts),
        np.bincount(run_text_idx, minlength=n_texts),
        max_counts,
    )


FEATURE_NAMES = tuple(extract_text_features(pa.array([], pa.string())))
