"""Substring deduplication: remove passages that occur anywhere else.

Every run of ``window`` words is known by a fingerprint of 64 bits, and runs with
equal fingerprints are repeats.  They are compared in groups that fit into memory,
chosen by the first words of the run.

* A prefix is a few words long, and goes on until it holds a long word.  Frequent
  short words therefore never gather a large group of their own.
* Tasks compare the runs of their own documents first.  A run that repeats there is
  settled, and one of its copies speaks for all.  So a passage that a third of all
  documents share reaches its group once per task.

Fingerprints leave as packed arrays of eight bytes each and a position of one or
two; the texts move once, to meet the words to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.words import words_of
from lakeshore.session import materialize

WINDOW_WORDS = 35
PREFIX_WORDS = 4
LONG_WORD_BYTES = 8
#: Words whose suffixes a task holds at once before it sends them on.
TASK_WORDS = 2_000_000
#: Bytes of text per group of suffixes; a group is one task's memory.
GROUP_BYTES = 32_000_000
BASE = 0x9E3779B97F4A7C15
WORD_CACHE = 500_000

SUFFIXES = ("grp bigint, part string, at binary, path binary, "
            "doc_id binary, n_words binary")


class WordHashes(dict):
    """Hashes of words, kept while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        code = xxhash.xxh64_intdigest(word) & ~1 | (len(word) >= LONG_WORD_BYTES)
        self[word] = code
        return code


def packed(numbers: np.ndarray) -> bytes:
    """Ascending positions as gaps, byte planes apart: the upper ones are nearly
    all zero and vanish when shuffle files are compressed."""
    gaps = np.diff(numbers, prepend=0).astype("<u4")
    return gaps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def suffix_paths(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words from each position on: of its prefix, and of
    its path to the depth of the window."""
    n = len(codes) - window + 1
    path, prefix = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    going = np.ones(n, bool)
    for depth in range(window):
        word = codes[depth:depth + n]
        path = path * np.uint64(BASE) + word
        prefix = np.where(going, path, prefix)
        if depth >= PREFIX_WORDS - 1:
            going &= (word & np.uint64(1)) == 0
    return spread(prefix), spread(path)


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def send_suffixes(batches: Iterator[pa.RecordBatch], groups: int,
                  window: int) -> Iterator[pa.RecordBatch]:
    """Turn documents (key, text) into packed suffixes per group.  Repeats found
    here, and the list of documents, go along in a group picked by the part."""
    hashes = WordHashes().__getitem__
    codes: list[np.ndarray] = []
    keys: list[bytes] = []
    words = 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            found = words_of(text.as_py())
            codes.append(np.fromiter(map(hashes, found), np.uint64, len(found)))
            keys.append(key.as_py())
            words += len(found)
            if words >= TASK_WORDS:
                yield from settle(codes, keys, groups, window)
                codes, keys, words = [], [], 0
    if keys:
        yield from settle(codes, keys, groups, window)


def settle(codes: list[np.ndarray], keys: list[bytes], groups: int,
           window: int) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(c) for c in codes])
    part = xxhash.xxh128_hexdigest(b"".join(keys[:1000]) + lengths.tobytes())
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.flatnonzero(np.arange(len(ends)) + window <= ends)
    repeated = at[:0]
    rows = []
    if len(at):
        prefix, path = (x[at] for x in suffix_paths(np.concatenate(codes), window))
        order = np.argsort(path, kind="stable")
        equal = path[order][1:] == path[order][:-1]
        node = np.zeros(len(at), bool)
        node[order[1:][equal]] = node[order[:-1][equal]] = True
        repeated = at[node]
        speaks = np.ones(len(at), bool)
        speaks[order[1:][equal]] = False
        at, path, group = at[speaks], path[speaks], (prefix[speaks] % np.uint64(groups)).astype(int)
        by_group = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1, append=-1))
        rows = [{"grp": int(group[mine[0]]), "part": part, "at": packed(at[mine]),
                 "path": path[mine].tobytes()}
                for mine in (by_group[a:b] for a, b in zip(cuts, cuts[1:], strict=False))]
    rows.append({"grp": int(part[:8], 16) % groups, "part": part, "at": packed(repeated),
                 "doc_id": b"".join(keys), "n_words": packed(np.cumsum(lengths))})
    schema = pa.schema([("grp", pa.int64()), ("part", pa.string()), ("at", pa.binary()),
                        ("path", pa.binary()), ("doc_id", pa.binary()), ("n_words", pa.binary())])
    for start in range(0, len(rows), 64):
        yield pa.RecordBatch.from_pylist(rows[start:start + 64], schema)


def join_leaves(group: pa.Table) -> pa.Table:
    """Sort one group's fingerprints and return the positions of every run that
    occurs more than once; rows without paths pass through."""
    paths = [np.frombuffer(p.as_py() or b"", np.uint64) for p in group["path"]]
    leaves = np.sort(np.concatenate(paths))
    nodes = np.unique(leaves[1:][leaves[1:] == leaves[:-1]])
    del leaves
    at = []
    for path, sent in zip(paths, group["at"], strict=True):
        places = unpacked(sent.as_py())
        if len(path):
            spot = np.searchsorted(nodes, path)
            places = places[(spot < len(nodes)) & (nodes[np.minimum(spot, len(nodes) - 1)] == path)
                            ] if len(nodes) else places[:0]
        at.append(packed(places))
    out = group.select(["part", "doc_id", "n_words"]).append_column("at", pa.array(at, pa.binary()))
    used = [len(a) > 0 or d.is_valid for a, d in zip(at, group["doc_id"], strict=True)]
    return out.select(["part", "at", "doc_id", "n_words"]).filter(pa.array(used, pa.bool_()))


def give_back(part: pa.Table, window: int) -> pa.Table:
    """Give the repeated positions of one part back to its documents, as the
    words that their windows cover: (first, end) pairs, in order."""
    documents = next(i for i, d in enumerate(part["doc_id"]) if d.is_valid)
    keys = part["doc_id"][documents].as_py()
    ends = unpacked(part["n_words"][documents].as_py())
    at = np.unique(np.concatenate([unpacked(a.as_py()) for a in part["at"]]))
    owner = np.searchsorted(ends, at, side="right")
    starts = at - (ends[owner] - np.diff(ends, prepend=0)[owner])
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-1) > window))
    runs = np.stack([starts[new], starts[np.append(new[1:], len(at)) - 1] + window], 1
                    ) if len(at) else np.zeros((0, 2), np.int64)
    owners = owner[new]
    cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
    found = [(keys[16 * owners[a]:16 * owners[a] + 16], runs[a:b].ravel().tolist())
             for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table({"key": pa.array([k for k, _ in found], pa.binary()),
                     "removed": pa.array([r for _, r in found], pa.list_(pa.int64()))})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, its remaining words joined by one space.

    A word is removed if it lies in any run of ``window`` words that also starts
    elsewhere, in the same document or another.  All copies of a passage go, and
    all are judged on the given texts.  A NULL text has no words.  Rows that
    repeat are copies of each other, whatever their ids; other columns are
    ignored.
    """
    size = docs.select(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    groups = max(256, math.ceil(size / GROUP_BYTES))
    # A key of 16 bytes from what a row holds: rows with an equal key are copies
    # and lose the same words.
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(
            F.lit(seed), F.col(doc_id), F.col(text))), 16, "0") for seed in (0, 1)])).alias("key"))
    sent = keyed.select("key", "text").mapInArrow(
        lambda batches: send_suffixes(batches, groups, window), SUFFIXES)
    repeats = (sent.groupBy("grp").applyInArrow(
        join_leaves, "part string, at binary, doc_id binary, n_words binary")
        .groupBy("part").applyInArrow(
            lambda part: give_back(part, window), "key binary, removed array<bigint>")
        .groupBy("key").agg(F.first("removed").alias("removed")))
    return keyed.join(materialize(repeats, "repeats"), "key", "left").select(
        "doc_id", cut_words("text", "removed").alias("cut")).select("doc_id", "cut.*")


def cut_words(text: str, removed: str):
    """Remove the words in the given (first, end) pairs, which may touch."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pa.Array, pairs: pa.Array) -> pa.Array:
        rows = []
        for text, pair in zip(texts, pairs, strict=True):
            words, kept, after = words_of(text.as_py()), [], 0
            ends = pair.as_py() or []
            for first, end in zip(ends[::2], ends[1::2], strict=True):
                kept += words[after:first]
                after = end
            kept += words[after:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n, gone, kept = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])

    return cut(F.col(text), F.col(removed))
