"""Toxicity scores from a weighted finite-state pattern grammar.

The grammar reads a clause word by word.  Words of a learned lexicon carry weights; small
transducers for targets, negation and reported speech follow the clause and scale the weight of
each insult they meet: one aimed at somebody counts more, a negated or quoted one less.  Another
matches whole threats: somebody announces harm to somebody.  The transducers are composed into two
tables before use.  A text is toxic if its learned words say so, by a logistic function of their
sums over the clauses, or if it threatens.

The lexicon is learned from labelled texts: words, or beginnings of words, that toxic texts
have far more often than others.  The words that steer the grammar are listed below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.sampling import balanced_sample

#: Words that steer the grammar, in English, German, French and Spanish.
CUES = {
    "target": "you your yourself he she they him her them du dich dir ihr euch sie tu toi vous te usted ustedes".split(),
    "negation": "not no never nobody isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca jamás".split(),
    "report": "said says say called calls wrote claims quoted sagte sagt schrieb dit écrit dijo dice escribió".split(),
    "intent": "will shall gonna going i'll we'll werde werden vais allons voy vamos".split(),
    "threat": "kill hurt beat shoot stab burn destroy töten umbringen verletzen tuer frapper matar golpear".split(),
}
#: What a whole threat adds: it leaves exp(-WHOLE_THREAT) of the probability that a text is harmless.
WHOLE_THREAT = 4.0
SAMPLE_PER_LABEL = 3_000
#: A learned word or beginning: least length, least log-odds, least share of toxic texts, most kept.
SHORTEST, LEAST_ODDS, LEAST_SHARE, MOST_LEARNED = 4, 2.5, 0.008, 2_000

_CLAUSE = re.compile(r"[.,;:!?\n|]+\s")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Moves (state, symbol) -> state, and the factor that a state puts on each weighted symbol.

    A missing move leads to ``otherwise`` of the state; a missing factor is 1.
    """

    states: int
    moves: dict[tuple[int, str], int]
    factors: dict[tuple[int, str], float]
    otherwise: tuple[int, ...]


TARGET = Transducer(2, {(0, "target"): 1}, {(1, "insult"): 1.5}, (0, 1))
NEGATION = Transducer(
    4,
    {(s, "negation"): 3 for s in range(4)},
    {(s, "insult"): 0.5 for s in (1, 2, 3)},
    (0, 0, 1, 2),
)
REPORT = Transducer(
    2, {(0, "report"): 1}, {(1, "insult"): 0.6}, (0, 1)
)
#: Intent, harm and target in this order; only the target that completes them counts.
THREAT = Transducer(
    3,
    {(0, "intent"): 1, (1, "threat"): 2, (2, "target"): 0},
    {(0, "target"): 0.0, (1, "target"): 0.0},
    (0, 1, 2),
)
DENIED = Transducer(4, NEGATION.moves, {(s, "target"): 0.1 for s in (1, 2, 3)}, NEGATION.otherwise)
QUOTED = Transducer(2, REPORT.moves, {(1, "target"): 0.1}, REPORT.otherwise)
SYMBOLS = ("insult", "threat", "intent", "target", "negation", "report", "other")


def compose(*parts: Transducer) -> dict[tuple[int, str], tuple[int, float]]:
    """One table (state, symbol) -> (state, factor) that moves all parts at once."""
    states = list(product(*(range(part.states) for part in parts)))
    number = {state: i for i, state in enumerate(states)}
    return {
        (number[state], symbol): (
            number[tuple(p.moves.get((s, symbol), p.otherwise[s]) for p, s in zip(parts, state))],
            math.prod(p.factors.get((s, symbol), 1.0) for p, s in zip(parts, state)),
        )
        for state in states
        for symbol in SYMBOLS
    }


GRAMMAR = compose(TARGET, NEGATION, REPORT)
THREATS = compose(THREAT, DENIED, QUOTED)
_CUE_OF = {word: kind for kind, words in CUES.items() for word in words}


@dataclass
class ToxicityModel:
    """``lexicon``: weight of each word beginning; ``bias`` and ``slopes`` of the logistic score."""

    lexicon: dict[str, float]
    bias: float = -4.0
    slopes: tuple[float, float] = (1.0, 1.0)
    _words: dict[str, tuple[str, float]] = field(default_factory=dict, repr=False)

    @cached_property
    def triggers(self) -> ahocorasick.Automaton:
        """Finds the lexicon's entries and the threats in a text in one pass."""
        found = ahocorasick.Automaton()
        for word in {*self.lexicon, *CUES["threat"]}:
            found.add_word(word, len(word))
        found.make_automaton()
        return found

    def symbol(self, word: str) -> tuple[str, float]:
        """The grammar's symbol for a word and the weight it carries."""
        for end in range(len(word), SHORTEST - 1, -1):
            if weight := self.lexicon.get(word[:end]):
                return "insult", weight
        return _CUE_OF.get(word, "other"), 0.0

    def clause_scores(self, clause: str) -> tuple[float, float]:
        """Weighted insults of a clause, and the whole threats in it."""
        state, total, at, threats = 0, 0.0, 0, 0.0
        for word in _WORD.findall(clause):
            symbol, weight = self.symbol(word)
            state, factor = GRAMMAR[state, symbol]
            total += weight * factor
            at, matched = THREATS[at, symbol]
            threats += matched if symbol == "target" else 0.0
        return total, threats

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Sum of the clauses' weights, that sum against the text's length, and whole threats."""
        text = (text or "").lower()
        total, threats, done = 0.0, 0.0, 0
        for last, length in self.triggers.iter(text):
            start = last - length + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max((text.rfind(mark, done, start) for mark in ".,;:!?\n|"), default=-1) + 1
            end = _CLAUSE.search(text, last)
            stop = end.start() if end else len(text)
            words, whole = self.clause_scores(text[max(begin, done) : stop])
            total, threats, done = total + words, threats + whole, stop
        return math.log1p(total), math.log1p(1000 * total / (len(text) + 200)), threats

    def score(self, features) -> float:
        x = self.bias + sum(a * b for a, b in zip(self.slopes, features))
        harmless = 1 / (1 + math.exp(max(-30.0, min(30.0, x))))
        return 1 - harmless * math.exp(-WHOLE_THREAT * features[2])


def learn_lexicon(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Log-odds of the words and word beginnings that set toxic texts apart.

    A longer beginning is left out where a shorter one is as telling, and a shorter one where
    nearly all toxic texts that have it go on alike: then the word itself is the sign.
    """
    seen = Counter(), Counter()
    for text, label in zip(texts, toxic):
        words = set(_WORD.findall(text.lower()))
        seen[label].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), 12) + 1)})
    n_toxic = sum(toxic)
    odds = {}
    for word, count in seen[1].items():
        if count >= max(4, LEAST_SHARE * n_toxic):
            own = math.log((count + 0.5) / (n_toxic + 1))
            odds[word] = own - math.log((seen[0][word] + 0.5) / (len(toxic) - n_toxic + 1))
    longer = {}
    for word in sorted(odds):
        if seen[1][word] >= 0.95 * seen[1][word[:-1]] > 0:
            longer[word[:-1]] = word
    kept: dict[str, float] = {}
    for word in sorted(odds, key=lambda w: (len(w), w)):
        shorter = max((kept.get(word[:n], 0.0) for n in range(SHORTEST, len(word))), default=0.0)
        if word not in longer and odds[word] >= max(LEAST_ODDS, shorter + 0.5):
            kept[word] = odds[word]
    return dict(sorted(kept.items(), key=lambda x: (-x[1], x[0]))[:MOST_LEARNED])


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn the lexicon on half of the texts and the logistic score on the other half."""
    model = ToxicityModel(learn_lexicon(texts[::2], toxic[::2]))
    x = np.array([(1.0, *model.features(text)[:2]) for text in texts[1::2]]).reshape(-1, 3)
    y = np.array(toxic[1::2], dtype=float)
    if 0 < y.sum() < len(y):
        w = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            w += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
        model.bias, model.slopes = float(w[0]), (float(w[1]), float(w[2]))
    return model


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = SAMPLE_PER_LABEL,
) -> ToxicityModel:
    """Train on about ``per_label`` texts of each label (0 or 1), chosen by hash.

    ``labels`` has the labels by id; others than 0 and 1 teach nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1))
    sample = balanced_sample(docs, known, id_col, text_col, label_col, per_label)
    return train([text for text, _ in sample], [int(label) for _, label in sample])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the score of each row's whole text, 0 to 1; null and empty texts get the base score.

    The score replaces a column that is called ``into`` already.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([model.score(model.features(x)) for x in text], dtype="float64")

    return docs.withColumn(into, scored(F.col(text_col)))
