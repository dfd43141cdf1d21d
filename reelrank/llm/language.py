"""Language of each word in code-switched text, by a linear-chain conditional random field.

A word's evidence is its letters: n-grams, prefixes and suffixes, and the word
itself where training saw it often. Learned transitions carry evidence from word
to word, and forward-backward gives every word a probability for each language.
A document's language is the one with the most probability over all its words.

The model is small and is fitted here, on a bounded sample of labelled text. It
is then applied to every word of every document.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, about this many for each language.
SAMPLE_DOCUMENTS = 120
#: Words in a chain; a longer text is labelled in several.
CHAIN_WORDS = 64
#: A whole word counts as evidence if the sample has it this often.
LEXICON_COUNT = 3
EPOCHS = 80
LEARNING_RATE = 0.15
PENALTY = 1e-5
#: Words whose evidence a worker remembers, and words labelled at a time.
REMEMBERED_WORDS = 400_000
BLOCK_WORDS = 200_000
UNDETERMINED = "und"

#: Fractions, superscripts and the like, which are word characters but no letters.
NUMERALS = "".join(c for c in map(chr, range(0x80, 0x110000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")
#: Takes numerals for letters, but is many times faster.
LETTERS_OR_NUMERALS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    words = LETTERS_OR_NUMERALS.findall(text.lower()) if text else []
    if not words or "".join(words).isalpha():
        return words
    return [part for word in words for part in ([word] if word.isalpha() else LETTERS.findall(word))]


def word_features(word: str) -> list[str]:
    """Letter n-grams of a word with its edges marked, longer affixes, and the word."""
    edged = f"^{word}$"
    pairs = list(map(add, edged, edged[1:]))
    found = [*edged, *pairs, *map(add, pairs, edged[2:])]
    found += [f"<{word[:n]}" for n in (3, 4) if len(word) > n]
    found += [f">{word[-n:]}" for n in (3, 4) if len(word) > n]
    found.append(f"={word}")
    return found


def forward_backward(evidence: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of chains, and how much each move between labels is expected.

    ``evidence`` is (chains, words, labels), ``real`` marks the words before each
    chain's end, ``moves`` holds the transition weights.
    """
    chains, length, labels = evidence.shape
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = forward[:, t - 1] @ step * local[:, t]
        now /= now.sum(axis=1, keepdims=True)
        forward[:, t] = np.where(real[:, t, None], now, forward[:, t - 1])
    expected = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1]
        now = ahead @ step.T
        scale = (forward[:, t] * now).sum(axis=1, keepdims=True)
        on = real[:, t + 1, None]
        expected += step * ((forward[:, t] * on / scale).T @ ahead)
        backward[:, t] = np.where(on, now / now.sum(axis=1, keepdims=True), 1.0)
    likely = forward * backward
    return likely / likely.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    """Weights of features and moves, and the evidence of words seen lately."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    evidence: np.ndarray | None = None

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """Row numbers in ``evidence``, which is filled for words not yet known."""
        if self.evidence is None or len(self.known) > REMEMBERED_WORDS:
            self.known, self.evidence = {}, np.zeros((0, len(self.labels)))
        new = list(set(words).difference(self.known))
        if new:
            number, unknown = self.features.get, len(self.features)
            found, ends = array("q"), array("q")
            for word in new:
                found.extend([number(f, unknown) for f in word_features(word)])
                ends.append(len(found))
            weights = np.concatenate([self.weights, np.zeros((1, len(self.labels)))])
            flat = weights[np.frombuffer(found, np.int64)]
            totals = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(flat, axis=0)])
            ends = np.frombuffer(ends, np.int64)
            starts = np.append(0, ends[:-1])
            first = len(self.evidence)
            self.known.update(zip(new, range(first, first + len(new))))
            self.evidence = np.concatenate([self.evidence, totals[ends] - totals[starts]])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def label(self, documents: list[list[str]]) -> list[np.ndarray]:
        """Probabilities (words, labels) for the words of each document."""
        sizes = np.array([len(d) for d in documents])
        rows = self.word_evidence([w for d in documents for w in d])
        chains = -(-sizes // CHAIN_WORDS)
        # Place of each word: documents start a new chain, long ones go on in the next.
        first = np.cumsum(chains) - chains
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.repeat(first * CHAIN_WORDS, sizes) + inside
        evidence = np.zeros((chains.sum() * CHAIN_WORDS, len(self.labels)))
        real = np.zeros(len(evidence), bool)
        evidence[place], real[place] = self.evidence[rows], True
        shape = (-1, CHAIN_WORDS)
        likely, _ = forward_backward(evidence.reshape(*shape, len(self.labels)), real.reshape(shape), self.moves)
        return np.split(likely.reshape(-1, len(self.labels))[place], np.cumsum(sizes)[:-1])


def fit_language_model(samples: list[tuple[str, list[str]]], seed: int = 0) -> LanguageModel | None:
    """Fit the field on (language, words) samples; None if there are no words.

    Chains are spliced from samples of different languages, so that the moves
    between languages are learned too.
    """
    samples = [(language, words) for language, words in samples if words]
    if not samples:
        return None
    labels = sorted({language for language, _ in samples})
    random = np.random.default_rng(seed)
    pieces = [
        (labels.index(language), words[i : i + n])
        for language, words in samples
        for n in [int(random.integers(8, CHAIN_WORDS))]
        for i in range(0, len(words), n)
    ]
    text = [(w, y) for k in random.permutation(len(pieces)) for y in [pieces[k][0]] for w in pieces[k][1]]

    counts = Counter(w for w, _ in text)
    numbers = {w: i for i, w in enumerate(counts)}
    features: dict[str, int] = {}
    found, starts = array("q"), []
    for w in numbers:
        starts.append(len(found))
        found.extend(
            features.setdefault(f, len(features))
            for f in word_features(w)
            if f[0] != "=" or counts[w] >= LEXICON_COUNT
        )
    flat = np.frombuffer(found, np.int64)
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(flat)]))

    size = -(-len(text) // CHAIN_WORDS) * CHAIN_WORDS
    word, label, real = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, bool)
    word[: len(text)] = [numbers[w] for w, _ in text]
    label[: len(text)], real[: len(text)] = [y for _, y in text], True
    truth = np.eye(len(labels))[label]
    shape = (-1, CHAIN_WORDS)
    pairs = real.reshape(shape)[:, 1:]
    seen_moves = np.zeros((len(labels), len(labels)))
    np.add.at(seen_moves, (label.reshape(shape)[:, :-1][pairs], label.reshape(shape)[:, 1:][pairs]), 1)

    weights, moves = np.zeros((len(features), len(labels))), np.zeros((len(labels), len(labels)))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, moves)]
    for epoch in range(1, EPOCHS + 1):
        evidence = np.add.reduceat(weights[flat], starts)[word].reshape(*shape, len(labels))
        likely, expected = forward_backward(evidence, real.reshape(shape), moves)
        miss = (truth - likely.reshape(-1, len(labels))) * real[:, None] / len(text)
        by_word = np.stack([np.bincount(word, miss[:, y], len(numbers)) for y in range(len(labels))], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, y], len(features)) for y in range(len(labels))], axis=1)
        slopes = (slope - PENALTY * weights, (seen_moves - expected) / len(text) - PENALTY * moves)
        for value, change, (mean, spread) in zip((weights, moves), slopes, state):
            mean += 0.1 * (change - mean)
            spread += 0.01 * (change**2 - spread)
            value += LEARNING_RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(spread / (1 - 0.99**epoch)) + 1e-8)
    return LanguageModel(labels, features, weights, moves)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, list[str]]]:
    """About ``SAMPLE_DOCUMENTS`` texts for each language, chosen by a hash of their id."""
    rows = docs.select(
        F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return []
    scale = 1 << 20
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_DOCUMENTS * scale // n + 1)])
    chosen = rows.where(F.pmod("draw", F.lit(scale)) < share[F.col("lang")])
    return [(r.lang, words_of(r.text)) for r in sorted(chosen.collect())]


def text_language(model: LanguageModel | None, text: Column) -> Column:
    """struct(lang, score, shares): a text's language, and what share of it is in which.

    ``score`` is the language's mean probability over the words. A text that is
    null or has no letter is ``und`` with score 0, as are all without a model.
    Equally likely languages go in order of name.
    """
    kind = "lang string, score double, shares map<string, double>"
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nothing = {"lang": UNDETERMINED, "score": 0.0, "shares": []}

        def judged(documents: list[list[str]]) -> Iterator[dict]:
            full = [d for d in documents if d]
            means = iter([p.mean(axis=0) for p in model.label(full)] if full and model else [])
            for words in documents:
                if not words or not model:
                    yield nothing
                    continue
                mean = next(means)
                best = int(mean.argmax())
                shares = [(name, float(p)) for name, p in zip(model.labels, mean) if p >= 0.01]
                yield {"lang": model.labels[best], "score": min(1.0, float(mean[best])), "shares": shares}

        for texts in batches:
            out, held, size = [], [], 0
            for text in texts:
                held.append(words_of(text.as_py()))
                size += len(held[-1])
                if size >= BLOCK_WORDS:
                    out += judged(held)
                    held, size = [], 0
            out += judged(held)
            yield pa.array(out, arrow)

    return run(text)


def word_languages(model: LanguageModel, text: Column) -> Column:
    """Runs of words in one language: array of struct(lang, word, n_words), from word ``word`` on."""

    @F.arrow_udf("array<struct<lang: string, word: long, n_words: long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow = pa.list_(pa.struct([("lang", pa.string()), ("word", pa.int64()), ("n_words", pa.int64())]))
        for texts in batches:
            out = []
            for text in texts:
                words = words_of(text.as_py())
                best = model.label([words])[0].argmax(axis=1) if words else np.zeros(0, np.int64)
                heads = np.flatnonzero(np.append(True, best[1:] != best[:-1])[: len(best)])
                sizes = np.diff(np.append(heads, len(best)))
                out.append(
                    [{"lang": model.labels[best[h]], "word": int(h), "n_words": int(n)} for h, n in zip(heads, sizes)]
                )
            yield pa.array(out, arrow)

    return run(text)
