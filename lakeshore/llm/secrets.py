"""Secrets in text: known shapes, and strings that are too random to be written text.

Three patterns find assignments, access keys and long hex strings.  Beyond them,
every long run of letters and digits is tested for randomness in the encoding
its characters suggest: a chi-squared test for a uniform alphabet, a runs test
and a test of serial correlation.  The fuller its agreement with random digits,
the higher the run scores.

How high ordinary text scores depends on length, so each candidate is compared
with decoys of its length class: pieces of ordinary text, run together or joined as
compounds are.  One begins at every ordinary word of every document, so that one
secret stands out among thousands of ordinary strings, however many documents there are.
The p-values are cut off by the Benjamini-Hochberg rule, in each length class for
itself with an equal part of ``fdr``.  The share of ordinary strings among the
reported ones then stays below ``fdr``, and strings of other lengths don't matter.
Only histograms of fixed size leave the documents for that.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Encodings from the narrowest alphabet to the widest.
ENCODINGS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: By encoding and byte, the value of a digit, or -1.
CODES = np.array([[chars.find(chr(c)) for c in range(256)] for chars in ENCODINGS.values()])
SCORE_STEPS = 200
#: Beyond this many standard deviations a p-value is less than half a step.
LEAST_SCORE = 2.81
LENGTH_CLASSES = 16
FDR = 0.01
JOINTS = ("", "-")
WORDS_AT_ONCE = 10_000
#: What decoys consist of: digits, lower case, upper case, a joint and the end of a text.
DECOY_CHARS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ-\0"
#: By byte, a one in the field of its character, with eight fields to a number, and in that
#: of its sort, with four fields: digits, lower case, upper case and ends.  Sums of rows
#: count; the difference of two running sums is right as long as the counts between fit.
CHAR_FIELDS = np.zeros((256, 8), dtype=np.uint64)
SORT_FIELDS = np.zeros(256, dtype=np.uint64)
for _place, _char in enumerate(DECOY_CHARS.encode()):
    CHAR_FIELDS[_char, _place // 8] = 1 << 8 * (_place % 8)
    SORT_FIELDS[_char] = (1 if _place < 10 else 1 << 16 if _place < 36 else
                          1 << 32 if _place < 62 else 0 if _place == 62 else 1 << 48)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order; each kind takes its
    leftmost matches that don't overlap, and drops those that are too short."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def randomness(x: np.ndarray, k: int) -> np.ndarray:
    """For each row of digits from 0 to k - 1, the smallest p-value of the three
    tests under "uniform random digits", from 0 to 1."""
    rows, n = x.shape
    counts = np.bincount((x + k * np.arange(rows)[:, None]).ravel(), minlength=rows * k)
    chi2 = k / n * (counts.reshape(rows, k) ** 2).sum(axis=1) - n
    uniform = tail((chi2 - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    upper = x >= k / 2
    a = upper.sum(axis=1)
    runs, mean = 1 + (upper[:, 1:] != upper[:, :-1]).sum(axis=1), 1 + 2 * a * (n - a) / n
    spread = np.sqrt(np.maximum((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    d = x - (k - 1) / 2
    serial = (d[:, 1:] * d[:, :-1]).sum(axis=1) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    least = np.minimum(uniform, 2 * np.minimum(tail(abs(runs - mean) / spread), tail(abs(serial))))
    return np.where((a > 0) & (a < n), np.minimum(least, 1.0), 0.0)


def tail(z: np.ndarray) -> np.ndarray:
    """The share of a normal distribution above z."""
    return np.array([math.erfc(v) for v in (z / math.sqrt(2)).tolist()]) / 2


def scores(chars: np.ndarray) -> np.ndarray:
    """Randomness of each row of bytes in the narrowest encoding that holds it, in
    whole steps, so that scores can be counted; 0 for digits or one case alone."""
    digit, lower = (chars >= 48) & (chars <= 57), (chars >= 97) & (chars <= 122)
    left = np.logical_or.reduce([m.any(axis=1) & ~m.all(axis=1) for m in (digit, lower)])
    out = np.zeros(len(chars), dtype=int)
    for codes, alphabet in zip(CODES, ENCODINGS.values(), strict=True):
        rows = np.flatnonzero(left)
        if not len(rows):
            break
        x = codes[chars[rows]]
        fits = (x >= 0).all(axis=1)
        if fits.any():
            out[rows[fits]] = np.round(
                randomness(x[fits], len(alphabet)) * (SCORE_STEPS - 1)) + 1
            left[rows[fits]] = False
    return out


def length_class(length: int) -> int:
    return min(length // 4 - 5, LENGTH_CLASSES - 1)


def examine(text: str | None) -> dict:
    """The base spans of one text, and its other candidates with their scores."""
    text = text or ""
    base, candidates = base_spans(text), []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(s < end and start < e for s, _, e in base):
            continue
        chars = np.frombuffer(m[0].rstrip("=").encode(), dtype=np.uint8)
        candidates.append({"start": start, "end": end, "size": length_class(end - start),
                           "score": int(scores(chars[None])[0])})
    return {"base": [{"start": s, "kind": k, "end": e} for s, k, e in base],
            "candidates": candidates}


def ordinary_words(text: str) -> list[str]:
    """The words outside everything that could be a secret."""
    for pattern in (ASSIGN, ACCESS, CANDIDATE):
        text = pattern.sub(" ", text)
    return re.findall(r"[A-Za-z0-9]+", text)


def decoy_scores(texts: Iterable[str | None], sizes: Collection[int]) -> np.ndarray:
    """Count decoys by length class, joint and score.  One of each class in ``sizes``
    begins at every word, and has the least length of its class."""
    counts = np.zeros((LENGTH_CLASSES, len(JOINTS), SCORE_STEPS + 1), dtype=np.int64)
    words = []

    def count() -> None:
        for j, joint in enumerate(JOINTS):
            chars = np.frombuffer(joint.join(words).encode(), dtype=np.uint8)
            ends = np.cumsum([len(w) + len(joint) for w in words])
            begins = np.concatenate([[0], ends[:-1]])
            by_char, by_sort = (np.concatenate([fields[:1] * 0, np.cumsum(fields[chars], axis=0)])
                                for fields in (CHAR_FIELDS, SORT_FIELDS))
            for size in sizes:
                length = 4 * (size + 5)
                at = begins[begins + length <= len(chars)]
                counts[size, j] += count_scores(chars, by_char, by_sort, at, length)

    for text in texts:
        # A zero byte keeps decoys from running on into the next text.
        words += [*ordinary_words(text or ""), "\0"]
        if len(words) >= WORDS_AT_ONCE:
            count()
            words.clear()
    if words:
        count()
    return counts


def count_scores(chars: np.ndarray, by_char: np.ndarray, by_sort: np.ndarray, at: np.ndarray,
                 length: int) -> np.ndarray:
    """Count the :func:`scores` of the pieces of ``chars`` that begin ``at`` these places and
    don't reach into another text.  Running sums of the fields of ``chars`` tell most of them."""
    counts = np.zeros(SCORE_STEPS + 1, dtype=np.int64)
    for i in range(0, len(at), 4096):
        begin = at[i:i + 4096]
        sorts = by_sort.take(begin + length) - by_sort.take(begin)
        begin, sorts = begin[sorts < 1 << 48], sorts[sorts < 1 << 48]
        digits, lower, upper = (sorts >> shift & 0xFFFF for shift in (0, 16, 32))
        mixed = ((digits > 0) & (digits < length)) | ((lower > 0) & (lower < length))
        counts[0] += len(begin) - np.count_nonzero(mixed)
        # These take an alphabet of 62 or 64, and the wider one finds the same counts less even.
        wide = mixed & (((lower > 0) & (upper > 0)) | (digits + lower + upper < length))
        rest, begin = begin[mixed & ~wide], begin[wide]
        held = by_char.take(begin + length, axis=0)
        held -= by_char.take(begin, axis=0)
        held = held.view(np.uint8).astype(np.float32)
        squares = np.einsum("ij,ij->i", held, held)
        uneven = (62 / length * squares - length - 61) / math.sqrt(122 * (length - 1) / length) > LEAST_SCORE
        counts[1] += np.count_nonzero(uneven)
        rest = np.concatenate([rest, begin[~uneven]])
        if len(rest):
            counts += np.bincount(scores(chars[rest[:, None] + np.arange(length)]), minlength=SCORE_STEPS + 1)
    return counts


def decoys_of(texts: DataFrame, sizes: Collection[int]) -> np.ndarray:
    """:func:`decoy_scores` of a table with one column of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = decoy_scores((t.as_py() for batch in batches for t in batch.column(0)), sizes)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["at", "n"])

    counts = np.zeros((LENGTH_CLASSES, len(JOINTS), SCORE_STEPS + 1), dtype=np.int64)
    for at, n in texts.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(
            F.sum("n")).collect():
        counts.ravel()[at] = n
    return counts


FOUND = pa.struct([
    ("base", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()),
                                 ("end", pa.int32())]))),
    ("candidates", pa.list_(pa.struct([(name, pa.int32()) for name in (
        "start", "end", "size", "score")])))])
FOUND_DDL = ("base array<struct<start:int,kind:int,end:int>>, candidates "
             "array<struct<start:int,end:int,size:int,score:int>>")


def examined(text: Column) -> Column:
    @F.arrow_udf(FOUND_DDL)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([examine(t.as_py()) for t in texts], FOUND)

    return found(text)


def random_cutoffs(found: np.ndarray, decoys: np.ndarray, fdr: float) -> dict[int, int]:
    """The least score per length class that counts as random, from the numbers of
    candidates by length class and score, and of decoys by joint as well."""
    cutoffs = {}
    for size in range(LENGTH_CLASSES):
        passed = found[size, ::-1].cumsum()[::-1]
        above = decoys[size, :, ::-1].cumsum(axis=1)[:, ::-1]
        p = ((1 + above) / (1 + above[:, :1])).max(axis=0)
        good = np.flatnonzero((found[size] > 0) & (
            p * passed[0] <= fdr / LENGTH_CLASSES * passed))
        if len(good) and good[good > 0].size:
            cutoffs[size] = int(good[good > 0][0])
    return cutoffs


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 fdr: float = FDR) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``spans``, an array of
    (start, kind, end) in code points with the end excluded, ordered by start
    and then by kind; kind counts through :data:`KINDS`.

    A NULL text counts as empty and has no spans.  Rows and NULL ids are kept
    as they are; other columns are ignored.
    """
    found = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), examined(F.col(text)).alias("found")), "secrets")
    # At most LENGTH_CLASSES * (SCORE_STEPS + 1) rows, whatever the input.
    counts = np.zeros((LENGTH_CLASSES, SCORE_STEPS + 1), dtype=np.int64)
    for size, value, n in (found.select(F.explode("found.candidates").alias("c"))
                           .groupBy("c.size", "c.score").count().collect()):
        counts[size, value] = n
    cutoffs = {}
    if counts[:, 1:].any():
        sizes = [size for size in range(LENGTH_CLASSES) if counts[size, 1:].any()]
        cutoffs = random_cutoffs(counts, decoys_of(docs.select(text), sizes), fdr)
    least = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair]) if cutoffs else None
    random = (F.array().cast("array<struct<start:int,kind:int,end:int>>") if least is None else
              F.transform(F.filter("found.candidates", lambda c: c["score"] >= least[c["size"]]),
                          lambda c: F.struct(c["start"].alias("start"),
                                             F.lit(KINDS.index("random")).alias("kind"),
                                             c["end"].alias("end"))))
    return found.select("doc_id", F.sort_array(F.concat("found.base", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
