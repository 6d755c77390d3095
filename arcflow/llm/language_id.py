"""Language identification by averaged hashed subword embeddings.

A text is the average embedding of its hashed character trigrams; a linear softmax over that
average gives the languages.  Embeddings and softmax weights are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts.  A part of the
sample is held back to calibrate the probabilities (a temperature) and to set the
confidence below which a prediction is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.sampling import balanced_sample

BUCKETS = 1 << 14
DIMENSIONS = 16
#: Sampled texts of each language, and the code points that are hashed at once.
SAMPLE_PER_LANGUAGE = 1_500
BLOCK = 1 << 20
#: Share of right held-back predictions that may be rejected.
REJECTED_SHARE = 0.01
UNDETERMINED = "und"


def subword_counts(text: str) -> np.ndarray:
    """How many of the text's lower-case character trigrams fall in each bucket.

    The text is taken to stand between two spaces.  It is hashed in blocks, so memory does not grow with it.
    """
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), BLOCK):
        part = text[max(0, start - 2) : start + BLOCK].lower()
        part = (" " if start == 0 else "") + part + (" " if start + BLOCK >= len(text) else "")
        c = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        hashed = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA6B) ^ c[2:] * np.uint32(0xC2B2AE35)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        counts += np.bincount(hashed >> np.uint32(18), minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``weights``: the softmax input of each bucket and language; embeddings are folded in."""

    languages: list[str]
    weights: np.ndarray
    temperature: float
    least_confidence: float

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return _softmax(averages @ self.weights / self.temperature)

    def predict(self, texts) -> pd.DataFrame:
        """lang, score (probability of lang) and rejected for each text."""
        rows = []
        for text in texts:
            if not text or not has_letter(text):
                rows.append((UNDETERMINED, 0.0, True))
                continue
            counts = subword_counts(text)
            p = self.probabilities(counts / counts.sum())
            best = int(p.argmax())
            rows.append((self.languages[best], float(p[best]), bool(p[best] < self.least_confidence)))
        return pd.DataFrame(rows, columns=["lang", "score", "rejected"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses, and the share of its trigrams in each."""
    counts = subword_counts(text)
    used = np.flatnonzero(counts)
    return used.astype(np.int32), (counts[used] / counts.sum()).astype(np.float32)


def train(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.5) -> LanguageModel:
    """Fit the embeddings and the softmax; every fifth text calibrates."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), 1.0, 0.0)
    averages = [_shares(text) for text in texts]
    wanted = np.array([languages.index(x) for x in labels])
    held = np.arange(len(wanted)) % 5 == 4
    fit = np.flatnonzero(~held)
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    one_hot = np.eye(len(languages), dtype=np.float32)[wanted]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(fit), max(1, len(fit) // 32)):
            x = np.zeros((len(batch), BUCKETS), np.float32)
            for row, text in zip(x, batch):
                row[averages[text][0]] = averages[text][1]
            hidden = x @ embeddings
            error = (_softmax(hidden @ output) - one_hot[batch]) / len(batch)
            into = x.T @ (error @ output.T)
            output -= step * hidden.T @ error
            embeddings -= step * 100 * into
    weights = (embeddings @ output).astype(np.float64)
    model = LanguageModel(languages, weights, 1.0, 0.0)
    if held.any():
        sums = [shares @ weights[used] for used, shares in (averages[i] for i in np.flatnonzero(held))]
        inputs, truth = np.stack(sums), wanted[held]
        rows = np.arange(len(truth))
        loss = lambda t: -np.log(_softmax(inputs / t)[rows, truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.02, 20, 60), key=loss))
        p = _softmax(inputs / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.least_confidence = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return model


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Train on at most about ``per_language`` texts of each language, chosen by hash.

    Rows with a null label, or with a text that has no letter, teach nothing.
    """
    sample = balanced_sample(docs, docs, id_col, text_col, label_col, per_language)
    rows = [(text, label) for text, label in sample if has_letter(text)]
    return train([text for text, _ in rows], [label for _, label in rows])


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score, rejected) of each row's whole text.

    A text that is null or has no letter is ``und`` with score 0.  ``rejected`` marks
    predictions below the model's calibrated confidence; their best language is still given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(text: pd.Series) -> pd.DataFrame:
        return shared.value.predict(text)

    return docs.select(F.col(id_col), predicted(F.col(text_col)).alias("predicted")).select(id_col, "predicted.*")
