"""Finding license notices in texts by aligning them with templates."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwing.llm.arrays import per_text
from ledgerwing.llm.license_templates import Template, standard_templates
from ledgerwing.llm.patience import align

_NOTICES = "array<struct<start:int,end:int,license:string,coverage:double>>"
_NOTICE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "license": pa.string(),
        "coverage": pa.float64(),
    }
)
# A word is a run of letters or a number such as 2.1.
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# A full stop before a number, as in "v. 2.0", ends no sentence.
_SENTENCE_END = re.compile(r"[.!?]\s+[^\s\d]")
# Even a short template leaves room for this many more words, such as "terms and conditions of the".
_MIN_SLACK = 5
# Spellings that count as the same word.
_SAME = {
    "licence": "license",
    "v": "version",
    "noderivs": "noderivatives",
    **dict.fromkeys(["licenced", "released", "distributed", "available"], "licensed"),
    **{f"{number}.0": str(number) for number in range(10)},
}


class Notice(NamedTuple):
    """Where a license is stated, and the share of its template's words that are found there."""

    start: int
    end: int
    license: str
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``notices``: every ``Notice`` in the whole ``text``, with offsets in code points from 0.

    A passage states a license if it aligns with ``min_coverage`` of a template's words, among them
    all that the template requires, and is at most a quarter longer than the template. Its merit is
    the number of aligned words, less the missing and inserted ones. However short the template, a
    passage within one sentence may be five words longer, unless its merit is then negative. Case
    and punctuation do not matter otherwise. Of overlapping matches the one with the most merit
    stays; ties go to the earlier passage, then the earlier template.

    A null or empty text has no notices. Rows are scanned each on its own, without a shuffle; a
    column called ``notices`` is replaced and all others pass through.
    """
    scanner = Scanner(
        standard_templates() if templates is None else templates, min_coverage
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.notices(text) for text in texts.to_pylist()], pa.list_(_NOTICE)
        )

    return docs.withColumn("notices", per_text(scan, _NOTICES))


class Scanner:
    """Matches one text at a time against all templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError(
                f"Expected a coverage above 0 and up to 1, got {min_coverage}"
            )
        self.patterns = [_Pattern(template, min_coverage) for template in templates]
        self.telling = {
            word for pattern in self.patterns for word in pattern.words
        } | set(_SAME)

    def notices(self, text: str) -> list[Notice]:
        """The notices of a text from first to last."""
        lowered = _lowered(text)
        present = {
            _SAME.get(w, w) for w in self.telling.intersection(_WORD.findall(lowered))
        }
        possible = [
            pattern for pattern in self.patterns if pattern.could_match(present)
        ]
        if not possible:
            return []
        words = _words(lowered)
        spans = [found.span() for found in _WORD.finditer(lowered)]

        def unbroken(first: int, stop: int) -> bool:
            return not _SENTENCE_END.search(
                lowered, spans[first][0], spans[stop - 1][1]
            )

        matches = [
            match for pattern in possible for match in pattern.matches(words, unbroken)
        ]
        taken, notices = bytearray(len(words)), []
        for _, notice in sorted(matches, key=lambda match: (-match[0], match[1].start)):
            first, stop = notice.start, notice.end
            if not any(taken[first:stop]):
                taken[first:stop] = b"\1" * (stop - first)
                notices.append(
                    notice._replace(start=spans[first][0], end=spans[stop - 1][1])
                )
        return sorted(notices)


class _Pattern:
    """A template as words. Word counts bound an alignment from above, so most need not be made."""

    def __init__(self, template: Template, min_coverage: float) -> None:
        lowered = _lowered(template.text)
        self.license = template.license
        self.words = _words(lowered)
        self.required = set(_words(" ".join(re.findall(r"\{([^}]*)\}", lowered))))
        self.counts = Counter(self.words)
        self.needed = max(1, math.ceil(round(min_coverage * len(self.words), 9)))
        self.close_width = len(self.words) + len(self.words) // 4
        self.width = max(self.close_width, len(self.words) + _MIN_SLACK)

    def could_match(self, present: set[str]) -> bool:
        return (
            self.required <= present
            and sum(self.counts[w] for w in present) >= self.needed
        )

    def matches(
        self, words: list[str], unbroken: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, Notice]]:
        """The merit of each matching passage, and its notice with offsets in words.

        ``unbroken`` tells if a range of words lies in one sentence. The words after a notice can
        draw the alignment away from it, so the narrower windows are tried as well.
        """
        widths = range(self.close_width, self.width + 1)
        for start, width in product(self._promising_starts(words), widths):
            pairs = align(words[start : start + width], self.words)
            if len(pairs) >= self.needed and self.required <= {
                self.words[at] for _, at in pairs
            }:
                first = start + pairs[0][0]
                stop = start + pairs[-1][0] + 1
                missing = len(self.words) - len(pairs)
                inserted = stop - first - len(pairs)
                merit = len(pairs) - missing - inserted
                if stop - first <= self.close_width or (
                    merit >= 0 and unbroken(first, stop)
                ):
                    yield merit, Notice(
                        first, stop, self.license, len(pairs) / len(self.words)
                    )

    def _promising_starts(self, words: list[str]) -> Iterator[int]:
        """The template's words in the text from which a passage holds enough of them."""
        hits = [place for place, word in enumerate(words) if word in self.counts]
        lacking, found, ahead = dict(self.counts), 0, 0
        for start in hits:
            while ahead < len(hits) and hits[ahead] < start + self.width:
                found += lacking[words[hits[ahead]]] > 0
                lacking[words[hits[ahead]]] -= 1
                ahead += 1
            if found >= self.needed:
                yield start
            lacking[words[start]] += 1
            found -= lacking[words[start]] > 0


def _lowered(text: str) -> str:
    """Lower case with all offsets kept: only a dotted capital I would become two characters."""
    return text.replace("İ", "i").lower()


def _words(lowered: str) -> list[str]:
    return [_SAME.get(word, word) for word in _WORD.findall(lowered)]
