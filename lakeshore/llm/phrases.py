"""Mine phrases whose words stand together more often than chance explains.

Every count comes from one tree of all suffixes of all sentences, cut off after three
words: a phrase occurs as often as the leaves below it say.  The tree is built in parts,
each by one task in bounded memory.  A part holds the suffixes that start with certain
prefixes.  One word is prefix enough if few leaves lie below it; the prefixes of frequent
words are longer.  A first reading of all texts finds the prefixes that need another word.

Tasks count equal suffixes before they send them, so a phrase that a third of all texts
hold reaches its part once per task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

DEPTH = 3
MIN_COUNT = 10
#: A phrase goes if a longer one around it occurs at least this often beside it.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
SCALE = 1_000_000

#: Words whose suffixes a task holds at once before it sends them on.
TASK_WORDS = 1_000_000
#: Bytes of text whose suffixes make one part of the tree, and the least number of parts.
PART_BYTES = 8_000_000
LEAST_PARTS = 32

#: Sentences end at these characters.  The byte that stands for them is in no UTF-8.
END = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", END * 10)

BRANCHES = "part bigint, lang string, words array<binary>, leaves binary, n binary"
NODES = "lang string, phrase string, n_words int, n bigint"


class Suffixes:
    """The suffixes of many texts of one language, with equal ones counted: rows of
    ``DEPTH`` word numbers, zeros after the end of a sentence."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[END]
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.lower().translate(ENDS).replace(END, b" \xff ").split()
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.codes.append(np.zeros(DEPTH, np.int32))
        self.size += len(words)

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate(self.codes)
        starts = np.flatnonzero(codes)
        rows = np.zeros((len(starts), DEPTH), np.int32)
        rows[:, 0] = codes[starts]
        for k in range(1, DEPTH):
            rows[:, k] = np.where(rows[:, k - 1] > 0, codes[starts + k], 0)
        return merged(rows, np.ones(len(rows), np.int64))

    def prefixes(self, lang: str | None, leaves: np.ndarray) -> np.ndarray:
        """Fingerprints of each leaf's prefixes of one word, two words and so on."""
        word = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.numbers), np.uint64,
                           len(self.numbers))
        out = np.zeros(leaves.shape, np.uint64)
        path = np.full(len(leaves), xxhash.xxh64_intdigest(repr(lang)), np.uint64)
        for k in range(leaves.shape[1]):
            path = (path ^ word[leaves[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
            path ^= path >> np.uint64(32)
            out[:, k] = path
        return out


def merged(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are equal in their words as one, in order, with the sum of their
    counts.  The words of a row nearly always fit one number, which sorts faster."""
    words = rows[:, :DEPTH]
    bits = int(words.max(initial=1)).bit_length()
    if DEPTH * bits < 64:
        order = np.argsort(words.astype(np.int64) @ (1 << bits * np.arange(DEPTH)[::-1]))
    else:
        order = np.lexsort(words.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.any(np.diff(rows[:, :DEPTH], axis=0, prepend=-1), axis=1))
    return rows[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """The suffixes of rows (lang, text), handed on whenever a task holds enough."""
    held: dict[str, Suffixes] = defaultdict(Suffixes)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary()), strict=True):
            suffixes = held[lang.as_py()]
            size -= suffixes.size
            suffixes.add(text.as_py() or b"")
            size += suffixes.size
            if size >= TASK_WORDS:
                yield from held.items()
                held, size = defaultdict(Suffixes), 0
    yield from held.items()


def prefix_lengths(prefixes: np.ndarray, large: np.ndarray) -> np.ndarray:
    """How many words choose the part of each leaf: one more than its large prefixes."""
    return 1 + np.isin(prefixes[:, :-1], large).cumprod(axis=1).sum(axis=1)


def large_prefixes(texts: DataFrame, parts: int) -> np.ndarray:
    """The prefixes below which lies more than half a part's share of all leaves: at most
    two for each part and length.  A task leaves out prefixes below a sixteenth of that
    in its own texts, so all such rests together stay small."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in grown(batches):
            leaves, _ = suffixes.leaves()
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()),
                                              pa.array([len(leaves)])], ["prefix", "n"])
            for paths in suffixes.prefixes(lang, leaves).T[:-1]:
                prefix, n = np.unique(paths, return_counts=True)
                use = n * 32 * parts >= len(leaves)
                yield pa.RecordBatch.from_arrays([pa.array(prefix[use].view(np.int64)),
                                                  pa.array(n[use])], ["prefix", "n"])

    weights = materialize(texts.mapInArrow(weigh, "prefix bigint, n bigint")
                          .groupBy("prefix").agg(F.sum("n").alias("n")), "prefixes")
    leaves = weights.where("prefix is null").agg(F.sum("n")).first()[0] or 0
    large = weights.where(F.col("prefix").isNotNull() & (F.col("n") > leaves / parts / 2))
    return np.array([r[0] for r in large.select("prefix").collect()], np.int64).view(np.uint64)


def send_branches(batches: Iterator[pa.RecordBatch], parts: int,
                  large: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Turn texts into the leaves that each part of the tree gets from here, with the
    words they use and the length of the prefix that chose the part."""
    for lang, suffixes in grown(batches):
        leaves, n = suffixes.leaves()
        prefixes = suffixes.prefixes(lang, leaves)
        length = prefix_lengths(prefixes, large)
        part = (prefixes[np.arange(len(leaves)), length - 1] % np.uint64(parts)).astype(np.int64)
        words = np.array(list(suffixes.numbers), object)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            mine = order[a:b]
            used, number = np.unique(np.append(leaves[mine].T.ravel(), 0), return_inverse=True)
            rows = np.concatenate([number[:-1], length[mine]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[mine[0]])]), pa.array([lang], pa.string()),
                 pa.array([words[used].tolist()], pa.list_(pa.binary())),
                 pa.array([rows.tobytes()], pa.binary()), pa.array([n[mine].tobytes()], pa.binary())],
                ["part", "lang", "words", "leaves", "n"])


def branch_counts(sent: pa.Table, min_count: int) -> pa.Table:
    """Build one part of the tree and return its nodes with their leaf totals.  A node
    above the prefix that chose the part continues in other parts, so it is returned
    however small it is; others only from ``min_count`` on."""
    return pa.concat_tables([nodes_of(lang, sent.filter(pc.equal(sent["lang"], lang)), min_count)
                             for lang in sent["lang"].unique()])


def nodes_of(lang: pa.StringScalar, sent: pa.Table, min_count: int) -> pa.Table:
    # Every message numbers its own words; one numbering of all, with the end of a
    # sentence as zero, replaces theirs.
    words = pa.chunked_array([pa.array([END]), *(c.flatten() for c in sent["words"].chunks)])
    words = words.combine_chunks().dictionary_encode()
    number = words.indices.to_numpy()[1:]
    rows, counts, first = [], [], 0
    for size, leaves, n in zip(pc.list_value_length(sent["words"]).to_pylist(), sent["leaves"],
                               sent["n"], strict=True):
        mine = np.frombuffer(leaves.as_py(), np.int32).reshape(DEPTH + 1, -1)
        rows.append(np.concatenate([number[first:first + size][mine[:DEPTH]], mine[DEPTH:]]).T)
        counts.append(np.frombuffer(n.as_py(), np.int64))
        first += size
    leaves, n = merged(np.concatenate(rows), np.concatenate(counts))
    phrases, lengths, totals = [pa.array([b""])], [np.array([0])], [n.sum(keepdims=True)]
    for depth in range(1, DEPTH + 1):
        node = np.flatnonzero(np.any(np.diff(leaves[:, :depth], axis=0, prepend=-1), axis=1))
        total = np.add.reduceat(n, node)
        use = (leaves[node, depth - 1] > 0) & (
            (total >= min_count) | (leaves[node, DEPTH] > depth))
        path = [words.dictionary.take(pa.array(column)) for column in leaves[node[use], :depth].T]
        phrases.append(pc.binary_join_element_wise(*path, b" "))
        lengths.append(np.full(use.sum(), depth))
        totals.append(total[use])
    phrase = pa.concat_arrays(phrases).cast(pa.string())
    return pa.table({"lang": pa.repeat(lang, len(phrase)), "phrase": phrase,
                     "n_words": pa.array(np.concatenate(lengths), pa.int32()),
                     "n": pa.array(np.concatenate(totals), pa.int64())})


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang",
                  min_count: int = MIN_COUNT) -> DataFrame:
    """How often each phrase of one to three words occurs in each language: ``lang``,
    ``phrase``, ``n_words`` and ``n``.  Phrases under ``min_count`` are left out; the
    empty phrase stands for all words."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, math.ceil(size / PART_BYTES))
    large = large_prefixes(texts, parts)
    return (texts.mapInArrow(lambda batches: send_branches(batches, parts, large), BRANCHES)
            .groupBy("part").applyInArrow(lambda sent: branch_counts(sent, min_count), NODES)
            .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("n_words") == 0)))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang",
                 min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Return the strongest phrases of two and three words of each language: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    halves), ``n`` (all words) and ``score``, a million times a * a / (l * r).

    The halves are those with the least score.  Phrases mostly found inside a longer
    one are left out.  Words are cut at spaces and tabs, A-Z count as a-z, and a phrase
    never crosses the end of a sentence.  A NULL language is ``und``, a NULL text is
    empty.  Rows that repeat count as often as they occur; other columns are ignored.
    """
    nodes = materialize(count_phrases(docs, text, lang, min_count), "phrases")
    whole = nodes.where("n_words > 1").withColumn("words", F.split("phrase", " "))

    def piece(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    halves = (whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
              .select("lang", "phrase", "n_words", F.col("n").alias("a"), "cut",
                      piece(F.lit(1), F.col("cut")).alias("left"),
                      piece(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right")))
    counts = nodes.select("lang", "phrase", "n")
    scored = (halves.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", exact_score())
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    inner = (whole.where("n_words > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.expr("n_words - length + 1"))))
             .groupBy("lang", piece(F.col("first"), F.col("length")).alias("phrase"))
             .agg(F.max("n").alias("around")))
    ranked = (scored.join(inner, ["lang", "phrase"], "left")
              .where(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a")))
              .select("lang", "phrase", "a", "best.*")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(
                  F.desc("score"), F.desc("a"), "phrase")).cast("bigint"))
              .where(F.col("rank") <= top))
    return ranked.join(nodes.where("n_words = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def exact_score():
    """SCALE * a * a / (l * r), rounded down; products have up to 38 digits."""
    return F.expr(f"cast(a as decimal(15)) * cast(a as decimal(15)) * cast({SCALE} as decimal(7)) "
                  "div (cast(l as decimal(15)) * cast(r as decimal(15)))")
