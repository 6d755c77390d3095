"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging a pre-token needs its pair of lowest rank, again and again.  The queue keeps one
bucket of positions for each merge rank and marks the filled buckets in a two-level bitmap,
so that the next rank is two find-first-set steps away.  Positions belong to linked lists of
parts; a position whose pair has changed since it was queued is stale and skipped.

Pre-tokens don't influence each other, so one queue serves all new pre-tokens of a block of
texts: a bucket then holds positions from many pre-tokens, which numpy merges at once.  A very
long pre-token has a queue of its own, which costs O(n log n) where scanning for the lowest
rank would cost O(n^2).
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.pretokens import blocks, chunks, parse_ranks, rank_file, split_chunk

#: Code points of text whose new pre-tokens are merged together.
BLOCK_CHARS = 6_000_000
#: Chunks remembered, and bytes of their text and ids; a full store starts afresh.
REMEMBERED, REMEMBERED_BYTES = 300_000, 100_000_000
#: Bytes from which a pre-token gets its own queue.
LONG_PIECE = 48


class RankQueue:
    """Buckets by rank under a two-level bitmap."""

    WORD_BITS = 8

    def __init__(self):
        self.buckets: dict[int, list] = {}
        self.words: dict[int, int] = {}
        self.filled = 0

    def bucket(self, rank: int) -> list:
        """The bucket of a rank, marked as filled."""
        found = self.buckets.get(rank)
        if found is None:
            found = self.buckets[rank] = []
            word = rank >> self.WORD_BITS
            self.words[word] = self.words.get(word, 0) | 1 << (rank & (1 << self.WORD_BITS) - 1)
            self.filled |= 1 << word
        return found

    def lowest(self) -> int:
        """The lowest rank with a filled bucket."""
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        return (word << self.WORD_BITS) + (bits & -bits).bit_length() - 1

    def remove(self, rank: int) -> list:
        """Take a whole bucket out."""
        word = rank >> self.WORD_BITS
        self.words[word] ^= 1 << (rank & (1 << self.WORD_BITS) - 1)
        if not self.words[word]:
            self.filled ^= 1 << word
        return self.buckets.pop(rank)


class Vocabulary:
    """Ranks of one vocabulary, with the ids of chunks seen before."""

    def __init__(self, content: bytes):
        self.ranks = ranks = parse_ranks(content)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(self.tokens) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (left * self.size + right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None
            and (right := ranks.get(token[cut:])) is not None
        )
        self.pairs, self.merged = np.array(pairs or [(-1, -1)], dtype=np.int64).T.copy()
        self.seen: dict[str | tuple[str], bytes] = {}
        self.seen_bytes = 0

    def merged_rank(self, left, right) -> np.ndarray:
        """Rank of each pair of tokens merged, -1 where no token has their bytes."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: merge the pair of lowest rank, leftmost first, while there is one."""
        n, rank_of, queue = len(piece), self.ranks.get, RankQueue()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queued = [rank_of(piece[i : i + 2]) if i < n - 1 else None for i in range(n)]
        for i, rank in enumerate(queued):
            if rank is not None:
                queue.bucket(rank).append(i)
        while queue.filled:
            rank = queue.lowest()
            at = heappop(queue.buckets[rank])
            if not queue.buckets[rank]:
                queue.remove(rank)
            if queued[at] != rank:
                continue
            gone = after[at]
            end = after[at] = after[gone]
            queued[gone] = None
            if end < n:
                before[end] = at
            for start, stop in ((at, after[end] if end < n else 0), (before[at], end)):
                if start >= 0:
                    queued[start] = new = rank_of(piece[start:stop]) if stop else None
                    if new is not None:
                        heappush(queue.bucket(new), start)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def merge_block(self, pieces: list[bytes]) -> list[bytes]:
        """Encoded ids of many short pre-tokens, merged together by rank.

        Within a pre-token one pair is merged at a time, leftmost first, since a merge can
        make a pair of lower rank.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        piece_of = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1] = before[ends - lengths] = -1
        queued = np.full(n, -1, np.int32)
        inner = np.flatnonzero(after >= 0)
        queued[inner] = self.merged_rank(token[inner], token[inner + 1])
        queue = RankQueue()

        def push(at: np.ndarray) -> None:
            ranks = queued[at]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for start, stop, rank in zip(starts, [*starts[1:], len(at)], ranks[starts].tolist()):
                if rank >= 0:
                    queue.bucket(rank).append(at[start:stop])

        if len(inner):
            push(inner)
        while queue.filled:
            rank = queue.lowest()
            found = queue.remove(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[queued[at] == rank]
            if len(at) > 1:
                at = np.sort(at)
                owner = piece_of[at]
                first = np.append(True, owner[1:] != owner[:-1])
                if not first.all():
                    queue.bucket(rank).append(at[~first])
                    at = at[first]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            after[at], token[at] = end, rank
            token[gone] = queued[gone] = queued[at] = -1
            inside = end >= 0
            before[end[inside]] = at[inside]
            left = before[at]
            changed = np.concatenate((at[inside], left[left >= 0]))
            if len(changed):
                queued[changed] = self.merged_rank(token[changed], token[after[changed]])
                push(changed)
        kept = token >= 0
        cuts = 4 * np.cumsum(np.add.reduceat(kept, ends - lengths, dtype=np.int64))
        ids, cuts = token[kept].astype("<u4").tobytes(), cuts.tolist()
        return [ids[start:stop] for start, stop in zip([0, *cuts], cuts)]

    def learn(self, new: set) -> None:
        """Encode chunks that no earlier text had."""
        split = list(map(split_chunk, new))
        ids: dict[str, bytes] = {}
        short = {}
        for piece in set().union(*split):
            data = piece.encode("utf-8", "replace")
            if data in self.ranks:
                ids[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) < LONG_PIECE:
                short[piece] = data
            else:
                ids[piece] = np.array(self.merge_long(data), "<u4").tobytes()
        if short:
            ids.update(zip(short, self.merge_block(list(short.values()))))
        for chunk, pieces in zip(new, split):
            self.seen[chunk] = found = b"".join(map(ids.__getitem__, pieces))
            self.seen_bytes += len(found) + 4 * sum(map(len, pieces))

    def encode(self, texts) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for block in blocks(texts, BLOCK_CHARS):
            new: set = set()
            for text in block:
                new.update(chunks(text))
            if len(self.seen) + len(new) > REMEMBERED or self.seen_bytes > REMEMBERED_BYTES:
                self.seen.clear()
                self.seen_bytes = 0
            self.learn(new.difference(self.seen))
            out += [b"".join(map(self.seen.__getitem__, chunks(text))) for text in block]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return Vocabulary(content)


def encode(texts: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens`` (long) to each row.

    A null or empty text has no ids.  Texts are encoded whole; strings of special tokens
    are ordinary text.  Columns named ``ids`` or ``n_tokens`` are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    @F.pandas_udf("binary")
    def ids_of(text: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(shared.value).encode(text), dtype=object)

    # Nondeterministic for the optimizer: it then never encodes once for each use of the ids.
    return texts.withColumn("ids", ids_of.asNondeterministic()(F.col(text_col))).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long")
    )


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    @F.pandas_udf("binary")
    def bytes_of(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(shared.value).decode, na_action="ignore")

    return encoded.withColumn("decoded", bytes_of(F.col("ids")))


def round_trip(texts: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decoded`` to each row, as ``encode`` and ``decode`` do.

    Both run in one Python worker, so that a core holds one vocabulary instead of two.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rank_file(ranks_path))

    @F.pandas_udf("ids binary, decoded binary")
    def both(text: pd.Series) -> pd.DataFrame:
        known = vocabulary(shared.value)
        ids = known.encode(text)
        return pd.DataFrame({"ids": ids, "decoded": list(map(known.decode, ids))}, dtype=object)

    return (
        texts.withColumn("ids", both.asNondeterministic()(F.col(text_col)))
        .withColumn("decoded", F.col("ids.decoded"))
        .withColumn("ids", F.col("ids.ids"))
        .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    )
