"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi
pass over these matches carries two numbers for each position: the best score
and how many pieces it took. Ties go as in the common unigram tokenizers: of
equally good paths to a position, the one whose last piece starts first stays,
and neighbouring unknown characters count as one piece, or as their bytes where
the vocabulary has byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Stands for the space before a word.
SPACE = "▁"
#: An unknown character scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers.
REMEMBERED_WORDS = 500_000


def load_pieces(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces and scores of a SentencePiece model, and whether it has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    ]
    return pieces, any(model.is_byte(i) for i in ids)


class PieceCounter:
    """Counts the pieces of words; remembers what it counted."""

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool):
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_pieces = byte_pieces
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of one word, its space mark included."""
        size = len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        if len(self.matcher):
            for end, match in self.matcher.iter(word):  # longest first for each end
                matches[end].append(match)
        best, count, unknown_end = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        single = [any(length == 1 for length, _ in found) for found in matches]
        for end in range(size):
            top = None
            for length, score in matches[end]:
                start = end + 1 - length
                score += best[start]
                if top is None or score > top:
                    top, pieces = score, count[start] + 1
            unknown = False
            if not single[end] and (top is None or best[end] + self.unknown > top):
                top, unknown = best[end] + self.unknown, True
                if self.byte_pieces:
                    pieces = count[end] + len(word[end].encode("utf-8", "surrogatepass"))
                else:
                    pieces = count[end] + (not unknown_end[end])
            best[end + 1], count[end + 1], unknown_end[end + 1] = top, pieces, unknown
        return count[size]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if words[0] == "":  # the text brings its own first space
            del words[0]
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count_word(SPACE + word)
        return sum(map(known.__getitem__, words))


_counters: dict[int, PieceCounter] = {}


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Number of tokens of a text; 0 for null and empty texts.

    Every space starts a new word that is marked with it; a text that doesn't
    start with a space gets one. The vocabulary file is read here and sent to executors.
    """
    vocabulary = spark.sparkContext.broadcast(load_pieces(model_file))
    key = hash(tuple(vocabulary.value[0]))

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _counters:
            _counters[key] = PieceCounter(*vocabulary.value)
        for texts in batches:
            yield pa.array([_counters[key].count(t.as_py()) for t in texts], pa.int64())

    return run(text)
