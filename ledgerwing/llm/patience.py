"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the ``(text index, template index)`` pairs of aligned words in increasing order.

    Words that occur exactly once on each side are anchors, and the longest subsequence of anchors
    in the same order is kept. The gaps between anchors are aligned the same way, since repeated
    words are often unique within a gap. A gap's common prefix and suffix are matched directly.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_gap
                and template_gap
                and text[text_gap[end]] == template[template_gap[end]]
            ):
                pairs.append((text_gap[end], template_gap[end]))
                text_gap, template_gap = text_gap[rest], template_gap[rest]
        template_pos = _unique_word_positions(template, template_gap)
        matches = [
            (i, template_pos[w])
            for w, i in _unique_word_positions(text, text_gap).items()
            if w in template_pos
        ]
        if anchors := longest_increasing_subsequence(matches):
            pairs += anchors
            starts = [(text_gap.start - 1, template_gap.start - 1), *anchors]
            for (a, b), (next_a, next_b) in zip(
                starts, [*anchors, (text_gap.stop, template_gap.stop)]
            ):
                gaps.append((range(a + 1, next_a), range(b + 1, next_b)))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}
