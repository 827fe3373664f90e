"""Exact deduplication: partitions exchange compressed fingerprints, not texts.

Each part of the table sends the sorted fingerprints of its texts to the owners of
the ranges they fall into, as Golomb codes of their gaps, and gets back one bit per
fingerprint: set if another part has it too.  Only texts with a set bit, or with a
repeat inside their part, are moved, and those are compared byte by byte.

Fingerprints are short (seven bits more than it takes to number all rows), so a part
sends two or three bytes a text.  A chance hit, about one text in a hundred, costs a
comparison and changes nothing.

Copies are merged wherever they meet, in a part and in each task that compares texts,
so a text that a third of all rows hold never gathers in one place.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakeshore.session import materialize

#: Rows whose fingerprints a task holds at once, and rows per owner of fingerprints.
PART_ROWS = 1_000_000
OWNER_ROWS = 2_000_000
LEAST_OWNERS = 32
#: A fingerprint has this many values for each row, so this is its rate of chance hits.
VALUES_PER_ROW = 128
#: Groups with at least one in so many rows are few enough to send to every task.
LARGE_GROUPS = 1000

MESSAGES = ("owner int, part bigint, n bigint, low_bits int, high binary, low binary, "
            "places array<array<bigint>>")


def golomb(numbers: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending, distinct numbers from zero up: their gaps are divided by a
    power of two near the mean gap; quotients are written as runs of zeros ended by
    a one, remainders in that many bits."""
    gaps = np.diff(numbers, prepend=-1) - 1
    low_bits = max(0, int(math.log2(gaps.mean() * math.log(2) + 1))) if len(gaps) else 0
    high = np.zeros(int((gaps >> low_bits).sum()) + len(gaps), np.uint8)
    high[np.cumsum((gaps >> low_bits) + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(low_bits)) & 1
    return low_bits, np.packbits(high).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def degolomb(n: int, low_bits: int, high: bytes, low: bytes) -> np.ndarray:
    """The numbers that :func:`golomb` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1) << low_bits
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * low_bits).reshape(n, low_bits)
    return np.cumsum(gaps + bits @ (1 << np.arange(low_bits)) + 1) - 1


@F.arrow_udf(BinaryType())
def plain(texts: pa.Array) -> pa.Array:
    """Texts as they are compared: UTF-8 with A-Z in lower case, NULL as empty.
    ``bytes.lower`` changes exactly these letters."""
    return pa.array([(t.as_py() or b"").lower() for t in texts.cast(pa.binary())], pa.binary())


@F.arrow_udf(BinaryType())
def plain_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each plain text."""
    return pa.array([hashlib.sha256((t.as_py() or b"").lower()).digest()
                     for t in texts.cast(pa.binary())], pa.binary())


def send_fingerprints(batches: Iterator[pa.RecordBatch], bits: int,
                      owners: int) -> Iterator[pa.RecordBatch]:
    """Turn rows (place, digest) into one message per part and owner.  ``places``
    holds, in the order of the coded fingerprints, the rows that have each."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= PART_ROWS:
            yield from messages(pa.Table.from_batches(held), bits, owners)
            held, rows = [], 0
    if rows:
        yield from messages(pa.Table.from_batches(held), bits, owners)


def messages(part: pa.Table, bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    place = part["place"].to_numpy()
    heads = b"".join(d.as_py()[:8] for d in part["digest"])
    prints = (np.frombuffer(heads, ">u8") >> np.uint64(64 - bits)).astype(np.int64)
    owner, number = prints % owners, prints // owners
    order = np.lexsort((number, owner))
    place, owner, number = place[order], owner[order], number[order]
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    ends = np.append(first[1:], len(place))
    cuts = np.flatnonzero(np.diff(owner[first], prepend=-1, append=-1))
    schema = pa.schema([("owner", pa.int32()), ("part", pa.int64()), ("n", pa.int64()),
                        ("low_bits", pa.int32()), ("high", pa.binary()), ("low", pa.binary()),
                        ("places", pa.list_(pa.list_(pa.int64())))])
    for a, b in zip(cuts, cuts[1:], strict=False):
        low_bits, high, low = golomb(number[first[a:b]])
        rows = pa.ListArray.from_arrays(
            pa.array(np.append(first[a:b], ends[b - 1]) - first[a], pa.int32()),
            pa.array(place[first[a]:ends[b - 1]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(owner[first[a]])], pa.int32()), pa.array([int(place.min())]),
             pa.array([int(b - a)]), pa.array([low_bits], pa.int32()),
             pa.array([high], pa.binary()), pa.array([low], pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), rows)], schema=schema)


def mark_shared(sent: pa.Table) -> pa.Table:
    """One owner's answer to every part: a bit per fingerprint, set if another part
    sent the same one."""
    numbers = [degolomb(*(c.as_py() for c in row)) for row in zip(
        *(sent[c] for c in ("n", "low_bits", "high", "low")), strict=True)]
    every = np.sort(np.concatenate(numbers))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    answers = []
    for mine in numbers:
        bits = np.zeros(-(-len(mine) // 64) * 64, np.uint8)
        bits[:len(mine)] = np.isin(mine, shared, assume_unique=True)
        answers.append(np.packbits(bits, bitorder="little").view("<i8"))
    return pa.table({"owner": sent["owner"], "part": sent["part"],
                     "shared": pa.array(answers, pa.list_(pa.int64()))})


def suspects(prints: DataFrame) -> DataFrame:
    """The ``place`` of every row whose fingerprint another row has too."""
    rows = prints.count()
    bits = min(62, math.ceil(math.log2(max(rows, 1) * VALUES_PER_ROW)))
    owners = max(LEAST_OWNERS, math.ceil(rows / OWNER_ROWS))
    sent = materialize(prints.select("place", "digest").mapInArrow(
        lambda batches: send_fingerprints(batches, bits, owners), MESSAGES), "fingerprints")
    answers = sent.drop("places").groupBy("owner").applyInArrow(
        mark_shared, "owner int, part bigint, shared array<bigint>")

    def is_suspect(rows_with_it, i):
        word = F.get("shared", F.floor(i / 64).cast("int"))
        return (F.size(rows_with_it) > 1) | (F.getbit(word, i % 64) == 1)

    return (sent.select("owner", "part", "places").join(answers, ["owner", "part"])
            .select(F.explode(F.flatten(F.filter("places", is_suspect))).alias("place")))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the text as it was compared.

    Texts are equal if they are the same after A-Z are put in lower case; NULL is an
    empty text.  Of each group the row with the greatest id stays, a NULL id being
    the least.  If that row occurs several times, one of its occurrences is kept.
    Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(docs.select("doc_id", plain_digest("text").alias("digest"))
                         .withColumn("place", F.monotonically_increasing_id()), "digests")
    marked = materialize(prints.join(suspects(prints), "place", "left_semi"), "suspects")
    wanted = marked.select(F.col("doc_id").alias("wanted")).distinct()
    groups = (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
              .select("doc_id", plain("text").alias("plain"))
              .groupBy("plain").agg(F.count(F.lit(1)).alias("group_size"),
                                    F.max("doc_id").alias("keep_id"))
              .where("group_size > 1")
              .select(F.sha2("plain", 256).alias("name"), "group_size", "keep_id"))
    # An id may repeat: its first occurrence with this text is the one to keep.
    first = marked.groupBy(F.lower(F.hex("digest")).alias("name"), "doc_id").agg(
        F.min("place").alias("keep_place")).withColumnRenamed("name", "first_name")
    groups = materialize(groups.join(first, (F.col("name") == F.col("first_name")) & F.col(
        "keep_id").eqNullSafe(F.col("doc_id"))).select(
        F.unhex("name").alias("digest"), "group_size", "keep_id", "keep_place"), "groups")
    return with_groups(prints, groups).select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
        .otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("place") == F.col("keep_place"), F.lit(True)).alias("kept"), "digest")


def with_groups(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to its group.  The rows of very large groups, of which there can
    be at most ``LARGE_GROUPS``, are matched where they are."""
    least = prints.count() / LARGE_GROUPS
    large = F.col("group_size") >= least
    placed = prints.join(F.broadcast(groups.where(large)), "digest", "left")
    rest = placed.where("group_size is null").select(prints.columns)
    return placed.where("group_size is not null").unionByName(
        rest.join(groups.where(~large), "digest", "left"))
