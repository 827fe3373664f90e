"""SimHash near-duplicates by meeting in the middle of a Hamming ball.

Two fingerprints that differ in at most ``bits`` bits have a common neighbour
within half that distance of either.  So every distinct fingerprint emits all
values within ``bits / 2`` bits of itself, rows meet on those values, and the
pairs that meet are checked by their true distance.  No pair is missed.

Copies share one fingerprint and become one row before anything is emitted, so
large groups of copies cost nothing more, and a value can only gather the few
distinct fingerprints of its own small ball.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.hot_keys import look_up
from lakeshore.llm.words import words_of
from lakeshore.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes,
    repeats included.  A text shorter than a shingle is hashed whole; a text
    without words has fingerprint zero."""
    words = words_of(text and text.translate(LOWER_ASCII))
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in (
        shingles if len(words) >= shingle_words else [words])], "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 100_000 + 1))
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint as a signed bigint."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        prints = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return hashed(text)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document itself included.

    A NULL text counts as empty, and all texts without words are linked.
    Rows that repeat stay repeated; a NULL ``doc_id`` never names a component
    unless all of its documents have none.  Other columns are ignored.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(
        F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"),
                                                F.count(F.lit(1)).alias("n"))
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that every pair has a middle")
    masks = ball_masks(max_bits // 2)
    meetings = (classes.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("met"))
                .groupBy("met").agg(F.collect_list("fingerprint").alias("near"))
                .where(F.size("near") > 1))
    # All that meet on a value are within max_bits of each other, so links to
    # one of them connect the same documents as links between all pairs would.
    links = (meetings.select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
             .where("a <> b").distinct()
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    groups = connected_components(links)
    named = (classes.join(groups, classes.fingerprint == groups.node, "inner")
             .groupBy("component").agg(F.min("first").alias("linked_first")))
    linked = groups.join(named, "component").select(
        F.col("node").alias("fingerprint"), "linked_first")
    first = materialize(classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_first", "first").alias("component_id"), "n"), "classes")
    return look_up(prints, first, "fingerprint", F.xxhash64("doc_id")).select(
        "doc_id", "fingerprint", "found.component_id")


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` set bits, as signed numbers."""
    masks = [sum(1 << bit for bit in bits)
             for size in range(radius + 1) for bits in combinations(range(64), size)]
    return np.array(masks, np.uint64).view(np.int64).tolist()
