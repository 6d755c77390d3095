"""Token counts under a unigram vocabulary, with work shared in a trie.

The best segmentation of a pre-token maximises the sum of its tokens' log-probabilities.  The
forward score of a prefix depends on that prefix alone, so distinct pre-tokens are inserted
in a trie and each node is scored once, however many pre-tokens pass through it.  The node
where a pre-token ends stores its number of tokens.

Rank files hold no probabilities; a token's is taken from its rank by Zipf's law.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.pretokens import blocks, chunks, parse_ranks, rank_file, split_chunk

BLOCK_CHARS = 8_000_000
#: Chunks remembered, and their characters; a full store starts afresh, which costs time only.
REMEMBERED, REMEMBERED_CHARS = 600_000, 50_000_000
#: Pre-tokens whose bytes lie between two of these widths share a trie of so many cells.
WIDTHS = (0, 32, 256, 4096, 1 << 62)
TRIE_CELLS = 8_000_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probability of each token, in proportion to 1 / (rank + 1)."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class Unigram:
    """Scores pre-tokens by the log-probabilities of a vocabulary's tokens.

    ``edges`` read tokens backwards: from the state of an ending and the byte before it to the
    state of the longer ending.  ``own`` has a state's log-probability, -inf where no token
    has exactly these bytes.
    """

    def __init__(self, scores: dict[bytes, float]):
        endings = {b"": 0}
        for token in scores:
            for cut in range(len(token) - 1, -1, -1):
                endings.setdefault(token[cut:], len(endings))
        self.own = np.array([scores.get(x, -math.inf) for x in endings])
        edges = sorted((endings[x[1:]] << 8 | x[0], state) for x, state in endings.items() if x)
        self.edges, self.reached = np.array(edges, np.int64).T.copy()

    def step(self, states: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The state with a byte put before, -1 where no token ends so."""
        edge = states << 8 | byte
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return np.where(self.edges[at] == edge, self.reached[at], -1)

    def count(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and score of the best segmentation of each of the sorted, distinct words.

        In sorted order the words below a trie node are neighbours, so the nodes of one depth
        are the places where the prefixes of that length change.  The trie is filled depth by
        depth; a node's score comes from those of the shorter prefixes on its path.
        """
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        deepest = int(lengths.max())
        padded = b"".join(word.ljust(deepest, b"\0") for word in words)
        letters = np.frombuffer(padded, np.uint8).reshape(n, deepest)
        score, tokens = np.zeros((deepest + 1, n)), np.zeros((deepest + 1, n), np.int64)
        fresh = np.arange(n) == 0
        for depth in range(1, deepest + 1):
            letter = letters[:, depth - 1]
            fresh[1:] |= (letter[1:] != letter[:-1]) | (lengths[:-1] < depth)
            rows = np.flatnonzero(lengths >= depth)
            nodes = rows[fresh[rows]]
            best, fewest = np.full(len(nodes), -math.inf), np.zeros(len(nodes), np.int64)
            states, live = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            for start in range(depth - 1, -1, -1):
                states = self.step(states, letters[nodes[live], start])
                live, states = live[states >= 0], states[states >= 0]
                if not len(live):
                    break
                total = score[start, nodes[live]] + self.own[states]
                better = (total >= best[live]) & (total > -math.inf)
                best[live[better]] = total[better]
                fewest[live[better]] = tokens[start, nodes[live[better]]] + 1
            node_of = np.cumsum(fresh[rows]) - 1
            score[depth, rows], tokens[depth, rows] = best[node_of], fewest[node_of]
        return tokens[lengths, np.arange(n)], score[lengths, np.arange(n)]


class Counter:
    """Counts the tokens of texts; remembers the counts of chunks seen before."""

    def __init__(self, content: bytes):
        self.unigram = Unigram(zipf_scores(parse_ranks(content)))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str | tuple[str], int] = {}
        self.tokens, self.scores = np.zeros(0, np.int64), np.zeros(0)
        self.chars = 0

    def learn(self, new: set) -> None:
        """Count chunks that no earlier text had."""
        split = list(map(split_chunk, new))
        distinct = list(set().union(*split))
        number = {piece: i for i, piece in enumerate(distinct)}
        self.chars += sum(map(len, distinct))
        tokens, scores = np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
        data = sorted((piece.encode("utf-8", "replace"), i) for piece, i in number.items())
        for low, high in pairwise(WIDTHS):
            words = [word for word in data if low <= len(word[0]) < high]
            size = max(1, TRIE_CELLS // max((len(word) for word, _ in words), default=1))
            for start in range(0, len(words), size):
                part, at = zip(*words[start : start + size])
                tokens[list(at)], scores[list(at)] = self.unigram.count(part)
        pieces = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        owner = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64))
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        sums = np.bincount(owner, tokens[pieces], len(new)).astype(np.int64)
        self.tokens = np.append(self.tokens, sums)
        self.scores = np.append(self.scores, np.bincount(owner, scores[pieces], len(new)))

    def count(self, texts) -> pd.DataFrame:
        """n_tokens and log_probability of each text."""
        rows = []
        for block in blocks(texts, BLOCK_CHARS):
            new: set = set()
            for text in block:
                new.update(chunks(text))
            if len(self.place) + len(new) > REMEMBERED or self.chars > REMEMBERED_CHARS:
                self.forget()
            self.learn(new.difference(self.place))
            for text in block:
                at = np.fromiter(map(self.place.__getitem__, chunks(text)), np.int64)
                rows.append((int(self.tokens[at].sum()), float(self.scores[at].sum())))
        return pd.DataFrame(rows, columns=["n_tokens", "log_probability"])


@lru_cache(maxsize=2)
def counter(content: bytes) -> Counter:
    """One counter for all tasks of a Python worker."""
    return Counter(content)


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
) -> DataFrame:
    """(id, n_tokens long, log_probability double) of each row's whole text.

    Null and empty texts have 0 tokens and log-probability 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    @F.pandas_udf("n_tokens long, log_probability double")
    def counted(text: pd.Series) -> pd.DataFrame:
        return counter(shared.value).count(text)

    return docs.select(F.col(id_col), counted(F.col(text_col)).alias("counted")).select(
        id_col, "counted.*"
    )
