"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Every prefix of a piece of text has exactly one encoding, so it has exactly one
last token, and that token fits if it may follow the last token of the shorter
prefix it leaves.  Storing that one token per byte is enough to read off the
encoding of any prefix.  Appending text continues the table where it ends, and
after an edit only the pieces that changed are computed again.

Work is linear in the text however long a run without spaces is.  Nothing is
shuffled; the vocabulary (a fixed file of under a megabyte) is broadcast.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's authors cut text into pieces before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: The same cuts, found faster: only a piece that starts with an apostrophe can be
#: a contraction, so letters and digits are tried first.
find_pieces = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+"
                            r"|\s+(?!\S)|\s+").findall
#: Entries after which a worker's memory of pieces or token pairs starts anew.
CACHE_ENTRIES = 300_000
SHARED_BYTES = 6
CACHED_CHARS = 64
NEVER = 1 << 62


class PieceIds(dict):
    """The ids of pieces met before; a new piece is encoded when it is looked up."""

    def __init__(self, encode_piece: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        ids = self.encode_piece(piece.encode())
        if len(piece) <= CACHED_CHARS:
            self[piece] = ids
        return ids


class PrefixEncoder:
    """Encodes with a vocabulary given as {token bytes: rank}; ranks are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.longest = max(map(len, ranks))
        self._edges: dict[int, tuple[list[int], list[int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._pieces = PieceIds(lambda piece: self.read_ids(self.table(piece)))
        self._heads: dict[bytes, list[int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The definition of BPE: merge the adjacent pair of lowest rank, the
        leftmost of equals, until no pair is in the vocabulary.  Quadratic, so
        it only takes tokens apart here."""
        return [self.ranks[part] for part in self._merged(piece, 1)]

    def _merged(self, piece: bytes, leave: int) -> list[bytes]:
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > leave:
            rank, at = min((self.ranks.get(a + b, NEVER), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge_tokens(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens that stand at a token's left and right edge while it is
        being merged, from single byte to the token itself."""
        if token not in self._edges:
            text = self.tokens[token]
            if len(text) == 1:
                self._edges[token] = [token], [token]
            else:
                left, right = (self.ranks[part] for part in self._merged(text, 2))
                self._edges[token] = ([*self._edge_tokens(left)[0], token],
                                      [*self._edge_tokens(right)[1], token])
        return self._edges[token]

    def fits(self, first: int, second: int) -> bool:
        """Whether the two tokens' text is encoded as these two tokens, that is,
        whether no merge ever reaches across the border between them."""
        known = self._fits.get((first, second))
        if known is None:
            if len(self._fits) >= CACHE_ENTRIES:
                self._fits.clear()
            known = self._fits[first, second] = self._border_holds(first, second)
        return known

    def _border_holds(self, first: int, second: int) -> bool:
        left, right = self._edge_tokens(first)[1], self._edge_tokens(second)[0]
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            grow_left = left[i + 1] if i + 1 < len(left) else NEVER
            grow_right = right[j + 1] if j + 1 < len(right) else NEVER
            if across < grow_left and across <= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Fill ``last`` up to the whole piece: ``last[i]`` is the last token of
        the encoding of ``piece[:i + 1]``.  Entries it already has are kept.
        Only one token fits; it is sought first where the previous token
        started, as most often that one has grown by a byte."""
        rank_of, known, longest = self.ranks.get, self._fits.get, self.longest
        guess = len(last) - len(self.tokens[last[-1]]) if last else 0
        for end in range(len(last) + 1, len(piece) + 1):
            start = guess
            following = end - 1
            while True:
                token = rank_of(piece[start:end]) if end - start <= longest else None
                if token is not None:
                    if not start:
                        break
                    pair = last[start - 1], token
                    fits = known(pair)
                    if self.fits(*pair) if fits is None else fits:
                        break
                start = following
                following -= 1
            last.append(token)
            guess = start
        return last

    def table(self, piece: bytes) -> list[int]:
        """The table of a new piece, continued from that of its first bytes,
        which many pieces share."""
        head = piece[:SHARED_BYTES]
        last = self._heads.get(head)
        if last is None:
            if len(self._heads) >= CACHE_ENTRIES:
                self._heads.clear()
            last = self._heads[head] = self.extend([], head)
        return self.extend(last.copy(), piece)

    def read_ids(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds, read from its end."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; pieces met before are looked up."""
        return list(chain.from_iterable(map(self._pieces.__getitem__, find_pieces(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def last_tokens(self, text: str) -> list[int]:
        """One token per UTF-8 byte of the text: the last of its prefix there."""
        return [token for piece in find_pieces(text)
                for token in self.table(piece.encode())]

    def update(self, text: str, last: list[int], new_text: str) -> list[int]:
        """The table of ``new_text``, given the table of ``text``.  Pieces before
        and after the edit are copied, and the first changed piece continues from
        the bytes it shares with the piece it replaces."""
        old, new = ([piece.encode() for piece in find_pieces(t)] for t in (text, new_text))
        head = shared(old, new)
        tail = shared(old[head:][::-1], new[head:][::-1])
        start, end = sum(map(len, old[:head])), len(last) - sum(map(len, old[len(old) - tail:]))
        table = last[:start]
        for k, piece in enumerate(new[head:len(new) - tail]):
            kept = shared(old[head], piece) if k == 0 and head < len(old) else 0
            table += self.extend(last[start:start + kept], piece)
        return table + last[end:]


def shared(a: list | bytes, b: list | bytes) -> int:
    """How many leading elements two sequences have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
                min(len(a), len(b)))


@functools.lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> PrefixEncoder:
    """An encoder from the text of a rank file, one per Python worker."""
    return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in
                          (line.split() for line in rank_file.splitlines() if line)})


class ByteBpe:
    """Column functions that encode and decode with one rank file.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.  A NULL text is encoded like an
    empty one, as no ids; NULL ids decode to no bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; special tokens are ordinary text."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            encode = encoder_of(ranks.value).encode
            return lists(encode(t.as_py() or "") for t in texts)

        # Else a plan that uses the ids twice would compute them twice.
        return ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decoded(lists_of_ids: pa.Array) -> pa.Array:
            decode = encoder_of(ranks.value).decode
            return pa.array([decode(ids) for ids in rows_of(lists_of_ids)], pa.binary())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """What encoding and decoding make of a text, as ``n_tokens`` and the SHA-256 of
        the ids (decimal, joined by one space) and of the decoded bytes.  The ids stay
        in the worker, which therefore needs memory for one text's ids only."""
        ranks = self.ranks

        @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
        def digests(texts: pa.Array) -> pa.Array:
            encoder = encoder_of(ranks.value)
            rows = []
            for text in texts:
                ids = encoder.encode(text.as_py() or "")
                rows.append((len(ids), sha256(" ".join(map(encoder.decimals.__getitem__, ids))
                                              .encode()).hexdigest(),
                             sha256(encoder.decode(ids)).hexdigest()))
            n, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

        return digests(text)

    def last_tokens(self, text: Column) -> Column:
        """``array<int>`` with one token per byte, to store beside a text that
        will be appended to or edited."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def table(texts: pa.Array) -> pa.Array:
            last_tokens = encoder_of(ranks.value).last_tokens
            return lists(last_tokens(t.as_py() or "") for t in texts)

        return table(text)

    def update(self, text: Column, last: Column, new_text: Column) -> Column:
        """The stored table of ``text``, brought up to ``new_text``."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def table(texts: pa.Array, tables: pa.Array, new_texts: pa.Array) -> pa.Array:
            update = encoder_of(ranks.value).update
            return lists(update(t.as_py() or "", x, n.as_py() or "")
                         for t, x, n in zip(texts, rows_of(tables), new_texts, strict=True))

        return table(text, last, new_text)

    def ids_at(self, last: Column) -> Column:
        """The token ids held by a stored table, or by any prefix of one."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def ids(tables: pa.Array) -> pa.Array:
            read_ids = encoder_of(ranks.value).read_ids
            return lists(read_ids(table) for table in rows_of(tables))

        return ids(last)


def rows_of(numbers: pa.ListArray) -> Iterator[list[int]]:
    """The rows of an Arrow list column, NULL as an empty one."""
    return ([] if row.values is None else row.values.to_numpy().tolist() for row in numbers)


def lists(rows: Iterable[list[int]]) -> pa.ListArray:
    """An Arrow list column, without a Python object per number kept around."""
    arrays = [np.array(row, np.int32) for row in rows]
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))
