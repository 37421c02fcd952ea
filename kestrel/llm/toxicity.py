"""Toxicity scores that see through obfuscated spelling.

Writers hide words by look-alike characters (1d10t), separators and spacing
(i d i o t), masks (id*ot) and repetition (idiooot). Such a word is taken as the
output of a noisy channel. Its possible letters form a lattice, and a Viterbi
search picks the reading that a character language model finds likeliest. Words
as written and as restored are then scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import fit_logistic, labelled_sample, sigmoid

# At most this many labelled documents train the model, clean and toxic ones.
TRAINING_ROWS = {0: 10_000, 1: 5_000}
THRESHOLD = 0.7
STEMS = range(3, 9)
# Chance that any harmless stem at all passes as toxic.
FALSE_STEM = 0.05
KEPT_WORDS = 200_000
FEATURES = 4
# Words added to a text's length, so that one word does not make up all of a short text.
SHORT_TEXT = 20

# Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
ANY_LETTER = "*"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Costs in natural log units: a look-alike, a masked letter, a dropped separator, a dropped repeat.
COSTS = {"alike": 0.5, "masked": 1.0, "separator": 0.5, "repeat": 0.2}

PUNCTUATION = ".,;:!?\"'()[]{}<>&%#*~^=_-|/\\`«»“”„‘’¿¡…–—"
SYMBOL_RUN = re.compile(r"([^\w\s])\1+$")
REPEATED = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?: \S){3,}(?= )")


class LetterModel:
    """Trigram probabilities of letters within words."""

    def __init__(self, words: Iterable[str]):
        self.triples: Counter = Counter()
        self.pairs: Counter = Counter()
        for word in words:
            padded = f"  {word} "
            self.triples.update(padded[i:i + 3] for i in range(len(word) + 1))
            self.pairs.update(padded[i:i + 2] for i in range(len(word) + 1))

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.triples[before + letter] + 0.05) / (self.pairs[before] + 2.0))


def restore(word: str, letters: LetterModel) -> str:
    """The likeliest plain spelling of ``word`` under the channel and the letter model."""
    best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    at = 0
    while at < len(word):
        char, run = word[at], 1
        while at + run < len(word) and word[at + run] == char:
            run += 1
        at += run
        options: list[tuple[str, float]] = []
        if char.isalpha():
            options = [(char, COSTS["repeat"] * (run - 1))]
            if run > 1:
                options.append((char * 2, COSTS["repeat"] * (run - 2)))
        elif char == ANY_LETTER:
            options = [(letter * run, COSTS["masked"] * run) for letter in LETTERS] if run == 1 else [("", 0.0)]
        else:
            options = [(letter * min(run, 2), COSTS["alike"]) for letter in LOOKALIKES.get(char, "")]
            if not char.isdigit():
                options.append(("", COSTS["separator"]))
        step: dict[str, tuple[float, tuple]] = {}
        for before, (cost, path) in best.items():
            for text, price in options or [("", COSTS["separator"])]:
                total, state = cost + price, before
                for letter in text:
                    total += letters.cost(state, letter)
                    state = state[1] + letter
                if state not in step or total < step[state][0]:
                    step[state] = (total, (path, text))
        best = step
    state = min(best, key=lambda state: best[state][0] + letters.cost(state, " "))
    path = best[state][1]
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts))


def stems(word: str) -> set[str]:
    """The whole word and its beginnings, which stand for its inflected forms."""
    return {f"={word}", *(word[:n] for n in STEMS if n <= len(word))}


def plain_words(text: str | None) -> set[str]:
    """Distinct lower-case tokens of a text, and its runs of spaced-out characters joined."""
    lowered = (text or "").lower()
    tokens = lowered.split()
    found = set(tokens)
    spaced = f" {' '.join(tokens)} "
    found.update(run.group().replace(" ", "") for run in SPACED.finditer(spaced))
    return found


def _core(token: str) -> str:
    core = token.strip(PUNCTUATION)
    return core if core.isalpha() else SYMBOL_RUN.sub("", core).strip(PUNCTUATION)


@dataclass
class ToxicityModel:
    """Weights of toxic stems, the letter model, and the calibration of a document's score."""

    weights: dict[str, float]
    letters: LetterModel
    calibration: np.ndarray

    def word_weight(self, token: str) -> float:
        """The largest weight of any stem of the token, as written or restored; 0 if none is toxic."""
        core = _core(token)
        readings = {core}
        if not core.isalpha() or REPEATED.search(core):
            readings.add(restore(token.strip(".,;:?\"'()[]{}<>"), self.letters))
            readings.add(restore(core, self.letters))
        weights = self.weights
        return max((weights[s] for word in readings for s in stems(word) if s in weights), default=0.0)

    def features(self, text: str | None, known: dict[str, float]) -> tuple[float, ...]:
        """Constant, and the largest weight, log number and log share of toxic words.

        The share tells a toxic text from a long one that holds such a word by
        chance. ``known`` keeps weights of seen tokens.
        """
        found = []
        words = plain_words(text)
        for token in words:
            weight = known.get(token)
            if weight is None:
                if len(known) > KEPT_WORDS:
                    known.clear()
                weight = known[token] = self.word_weight(token)
            if weight:
                found.append(weight)
        share = (sum(found) + 0.5) / (len(words) + SHORT_TEXT)
        return 1.0, max(found, default=0.0), math.log1p(len(found)), math.log(share)

    def score(self, texts: Iterable[str | None], known: dict[str, float] | None = None) -> np.ndarray:
        known = {} if known is None else known
        rows = np.array([self.features(text, known) for text in texts], float).reshape(-1, FEATURES)
        return sigmoid(rows @ self.calibration)


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Learn toxic stems from labelled texts.

    A stem counts as toxic if its share of toxic documents could hardly arise by
    chance among as many stems as there are. Without both classes in the sample,
    every document scores near the class that it has.
    """
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    spellings: set[str] = set()
    for text, label in zip(texts, toxic):
        words = {core for token in plain_words(text) if (core := _core(token)).isalpha()}
        spellings |= words
        counts[int(label)].update(set().union(*map(stems, words)) if words else ())
    total = {label: max(1, int((toxic == label).sum())) for label in (0, 1)}
    share = total[1] / (total[0] + total[1])
    needed = math.log(max(1, len(counts[1])) / FALSE_STEM)
    weights = {}
    for stem, n in counts[1].items():
        clean = counts[0][stem]
        seen = n / (n + clean)
        if seen > share:
            excess = seen * math.log(seen / share) + (1 - seen) * math.log(max(1 - seen, 1e-12) / (1 - share))
            if (n + clean) * excess > needed:
                weight = math.log((n + 0.5) / (total[1] + 1)) - math.log((clean + 0.5) / (total[0] + 1))
                if weight > 1:
                    weights[stem] = weight
    model = ToxicityModel(weights, LetterModel(spellings), np.zeros(FEATURES))
    known: dict[str, float] = {}
    rows = np.array([model.features(text, known) for text in texts], float).reshape(-1, FEATURES)
    if len(rows):
        model.calibration = fit_logistic(rows, toxic.astype(float), ridge=0.1)
    else:
        model.calibration = np.array([-5.0, *[0.0] * (FEATURES - 1)])
    return model


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``TRAINING_ROWS`` of the labelled documents, by the ``toxic`` column of ``labels``."""
    sample = labelled_sample(docs.select("doc_id", F.col("text").cast("string").alias("text")), labels, "toxic",
                             TRAINING_ROWS).select("text", "label").toArrow()
    return fit(sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), int))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic. Null and empty texts score like texts without toxic words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(model.score(texts, known), dtype="float64")

    return score(text.cast("string"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all columns, without the rows that score ``threshold`` or more."""
    return docs.where(toxicity(docs["text"], model) < threshold)
