"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerwing.llm.arrays import per_text_streamed
from ledgerwing.llm.segments import (
    BoundedCache,
    split_segments,
    read_tokenizer_file,
    sum_per_text,
)

# Preprocessing steps that give the same result per segment as on the full text.
_LOCAL_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "NFKC",
    "Lowercase",
    "Replace",
    "Split",
    "Digits",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full ``text``.

    The file must be a byte-level BPE model in the ``tokenizers`` JSON format. Counts match that
    library: no BOS or EOS token is added, and a special token appearing in the text counts as one
    token. Null or empty text has zero tokens. Rows are processed independently, without a
    shuffle, and all other columns pass through.
    """
    counter = TokenCounter(read_tokenizer_file(tokenizer_file).decode())
    return docs.withColumn("n_tokens", per_text_streamed(counter, "bigint"))


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, in O(n log n) time.

    Symbols are stored in a linked list, and adjacent pairs in a min-heap ordered by rank and then
    position. A merge makes the adjacent heap entries stale; these are skipped when popped.
    """
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The trailing empty symbol is a sentinel for both ends of the list and never merges.
    symbols = [*symbols, ""]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    get_rank, n_merges = ranks.get, 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens per text, using the tokenizer's normalizer and pre-tokenizer to split words."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_tokenizer(config)
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.word_end = config["model"].get("end_of_word_suffix") or ""
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.may_cut = np.zeros((256, 256), bool)
        if self.splitter.pre_tokenize_str(" "):
            # Whitespace runs are pre-tokenized as words, so only split after a visible character.
            self.may_cut[ord("!") : ord("~") + 1, ord(" ")] = True
        else:
            self.may_cut[:, list(b" \t\n\r")] = True
        self.by_segment, self.by_word = BoundedCache(self._count_segment), BoundedCache(
            self._count_word
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = split_segments(texts, self.may_cut)
        counts = np.fromiter(
            map(self.by_segment.__getitem__, segments.distinct), np.int64
        )
        return pa.array(sum_per_text(segments, counts))

    def _count_segment(self, segment: str) -> int:
        spans = self.special.split(segment)
        count = len(spans) - 1
        for span in spans:
            normalized = (
                self.normalizer.normalize_str(span) if self.normalizer else span
            )
            for word, _ in self.splitter.pre_tokenize_str(normalized):
                count += self.by_word[word]
        return count

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self.word_end], self.ranks
        )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    preprocessing_json = json.dumps([config["normalizer"], config["pre_tokenizer"]])
    steps = set(re.findall(r'"type": "(\w+)"', preprocessing_json))
    if model["type"] != "BPE" or "ByteLevel" not in steps:
        raise ValueError("Expected a byte-level BPE tokenizer")
    unsupported = steps - _LOCAL_STEPS - {"ByteLevel"}
    unsupported |= {name for name in _UNSUPPORTED_OPTIONS if model.get(name)}
    for token in config["added_tokens"]:
        unsupported |= {name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]}
        if re.search(r"\s", token["content"]):
            unsupported.add("white space in a special token")
    if unsupported:
        raise ValueError(
            f"Tokenizer features that are not supported: {sorted(unsupported)}"
        )
