"""Viterbi segmentation of text into pieces, in a single pass of an Aho-Corasick automaton."""

import math
from collections import deque
from itertools import pairwise

from ledgerwing.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from ledgerwing.llm.segments import BoundedCache

NONE = -1
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation of a text into pieces.

    In a unigram model, scores are log probabilities and any piece may follow any other. In a BPE
    model, scores rank merges, and two pieces may be adjacent only if running BPE on their
    characters reproduces them. Exactly one path meets that constraint: the text's BPE encoding.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.ids = model.ids_of(NORMAL)
        self.byte_ids = model.byte_ids()
        self.unknown = model.kinds.index(UNKNOWN)
        self.unknown_score = (
            min(model.scores[id_] for id_ in self.ids.values()) - UNKNOWN_PENALTY
        )
        self.lengths = [len(piece) for piece in model.pieces]
        self.lengths[self.unknown] = 1
        self.stay_apart = BoundedCache(self._stay_apart)
        self._build_automaton()

    def _build_automaton(self) -> None:
        """Build a trie with failure links. ``longest_match`` maps each state to the longest piece
        ending there, and ``output_links`` maps each piece to its longest proper-suffix piece.
        """
        transitions, longest_match = [{}], [NONE]
        for piece, id_ in self.ids.items():
            state = 0
            for char in piece:
                state = transitions[state].setdefault(char, len(transitions))
                if state == len(transitions):
                    transitions.append({})
                    longest_match.append(NONE)
            longest_match[state] = id_
        failure_links = [0] * len(transitions)
        output_links = [NONE] * len(self.lengths)
        queue = deque(transitions[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in transitions[parent].items():
                fallback = failure_links[parent]
                while fallback and char not in transitions[fallback]:
                    fallback = failure_links[fallback]
                failure_links[state] = transitions[fallback].get(char, 0)
                if longest_match[state] == NONE:
                    longest_match[state] = longest_match[failure_links[state]]
                else:
                    output_links[longest_match[state]] = longest_match[
                        failure_links[state]
                    ]
                queue.append(state)
        self.automaton = transitions, failure_links, longest_match, output_links

    def best_path(self, text: str) -> list[int]:
        """Return the piece ids for preprocessed text. Ties go to the longer final piece."""
        transitions, failure_links, longest_match, output_links = self.automaton
        lengths = self.lengths
        scores = self.model.scores
        is_valid_pair = self.stay_apart
        vocabulary = self.ids
        is_unigram = not self.model.is_bpe
        best_scores = [0.0]
        backpointers = [self.unknown]
        state = 0
        for char in text:
            while state and char not in transitions[state]:
                state = failure_links[state]
            state = transitions[state].get(char, 0)
            max_score = (
                -math.inf
                if char in vocabulary
                else best_scores[-1] + self.unknown_score
            )
            best_id = self.unknown
            piece_id = longest_match[state]
            while piece_id != NONE:
                start = -lengths[piece_id]
                score = best_scores[start] + scores[piece_id]
                if score > max_score and (
                    is_unigram or is_valid_pair[backpointers[start], piece_id]
                ):
                    max_score, best_id = score, piece_id
                piece_id = output_links[piece_id]
            best_scores.append(max_score)
            backpointers.append(best_id)
        return self._trace_back(text, backpointers)

    def _trace_back(self, text: str, backpointers: list[int]) -> list[int]:
        path, end = [], len(text)
        while end:
            piece_id = backpointers[end]
            if piece_id == self.unknown and self.byte_ids:
                path += [
                    self.byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            else:
                path.append(piece_id)
            end -= self.lengths[piece_id]
        return path[::-1]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether merging two pieces' characters, highest score first, reproduces them."""
        pieces = [self.model.pieces[id_] for id_ in pair if id_ != self.unknown]
        symbols = list("".join(pieces))
        ids = self.ids
        scores = self.model.scores
        while merges := [
            (-scores[ids[left + right]], idx)
            for idx, (left, right) in enumerate(pairwise(symbols))
            if left + right in ids
        ]:
            _, idx = min(merges)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == pieces
