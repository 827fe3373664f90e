"""Line deduplication by content-defined chunks of lines.

A rolling hash over every two neighbouring lines chooses where chunks begin: where it
is lower than at both neighbours.  So chunks hold two lines or more, and lines put in
or left out elsewhere do not shift them.  A chunk whose text occurs before is removed;
all texts with an equal hash are compared byte by byte first.

A repeated run seldom begins and ends with a chunk.  What chunks leave is therefore
looked up by every two neighbouring lines, across cuts as well, so a run of two lines
or more goes wherever it begins and ends.  A single line that repeats between others
stays.  Blank lines are not compared; they go with the line before them.  The line pairs
are compared by 128 bits of hashes.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.hot_keys import look_up
from lakeshore.llm.words import SPACES
from lakeshore.session import materialize

#: A line end before a line that is not blank.
LINE_START = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value that a lambda uses many times, so that it is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lines_of(text: Column) -> Column:
    """The lines that are not blank, each with the blank lines after it; blank
    lines at the start of the text come first, as one more."""
    return F.split(text, LINE_START, -1)


def chunks_of(text: Column) -> Column:
    """The chunks of a text: ``start``, the number of its first line in :func:`lines_of`;
    ``text``, its lines without blank ones; and ``pairs``, two hashes for each of its lines
    and the one before it, NULL where there is none to compare with."""
    def coded(line: Column, k: Column) -> Column:
        return let(F.substring_index(line, "\n", 1), lambda words: F.struct(
            words.alias("words"),
            F.when((k > 0) | (F.ltrim(words, F.lit(SPACES)) != ""), F.xxhash64(words)).alias("a"),
            F.xxhash64(F.lit(1), words).alias("b")))

    def pair(lines: Column, line: Column, k: Column) -> Column:
        return let(F.get(lines, k - 1), lambda before: F.when(before["a"].isNotNull(), F.struct(
            F.xxhash64(before["a"], line["a"]).alias("a"),
            F.xxhash64(before["b"], line["b"]).alias("b"))))

    def starts(pairs: Column) -> Column:
        def lowest(pair: Column, k: Column) -> Column:
            return (pair["a"] < F.get(pairs, k - 1)["a"]) & (pair["a"] < F.get(pairs, k + 1)["a"])

        return F.filter(F.transform(pairs, lambda pair, k: F.when(
            pair.isNull() | lowest(pair, k), k)), lambda k: k.isNotNull())

    def cut(lines: Column, pairs: Column, starts: Column) -> Column:
        def chunk(start: Column, i: Column) -> Column:
            length = F.coalesce(F.get(starts, i + 1), F.size(lines)) - start
            return F.struct(
                start.alias("start"),
                F.array_join(F.transform(F.slice(lines, start + 1, length), lambda x: x["words"]),
                             "\n").alias("text"),
                F.slice(pairs, start + 1, length).alias("pairs"))

        return F.transform(starts, chunk)

    return let(F.transform(lines_of(text), coded), lambda lines: let(
        F.transform(lines, lambda line, k: pair(lines, line, k)), lambda pairs: let(
            starts(pairs), lambda begun: cut(lines, pairs, begun))))


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """``code``, ``first``, the earliest place, and the number ``n`` of the chunks that occur
    at several places.  Copies are reduced where they are read, and a code counts only if the least
    and the greatest of its texts, and so all of them, are equal."""
    return (chunks.where(F.size("pairs") > 1)
            .groupBy("code").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                 F.min("text").alias("least"), F.max("text").alias("greatest"),
                                 F.count(F.lit(1)).alias("n"))
            .where("first < last AND least = greatest").select("code", "first", "n"))


def clean_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    n_chars: str = "n_chars") -> DataFrame:
    """The documents with all their columns, their text without repeated lines,
    and its new length in ``n_chars`` if there is such a column.  A NULL text stays
    NULL, and rows that repeat keep or lose the same lines."""
    # The documents travel as one column, so theirs may have any names.
    cleaned = _without_repeats(docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("doc_id"),
                                           F.col(text).alias("text")))
    new = {text: F.col("_text")}
    if n_chars in docs.columns:
        new[n_chars] = F.when(F.col("_lines") > 0, F.length("_text").cast(
            docs.schema[n_chars].dataType)).otherwise(F.col("document")[n_chars])
    return cleaned.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_removed_lines`` and ``text``
    without the runs of two or more lines that occur in an earlier document or
    earlier in it.  Documents are ordered by ``doc_id``, NULL first.

    A NULL text stays NULL.  Rows that repeat whole count as one document and
    keep or lose the same lines.  Other columns are ignored.
    """
    return _without_repeats(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                            ).select("doc_id", F.col("_lines").alias("n_removed_lines"),
                                     F.col("_text").alias("text"))


def _without_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, which have a ``doc_id`` and a ``text``, with ``_lines``, the number of
    removed lines, and ``_text``, what is left."""
    chunks = (docs.select("doc_id", F.xxhash64("text").alias("text_code"),
                          F.inline(chunks_of(F.col("text"))))
              .select(F.struct("doc_id", "text_code", "start").alias("place"),
                      F.xxhash64("text").alias("code"), "text", "pairs"))
    # The first pair of a chunk reaches over its cut, so it never goes with the chunk.
    pairs = materialize(
        look_up(chunks.drop("text"), materialize(repeated_chunks(chunks), "line-chunks"), "code",
                F.xxhash64("place"))
        .select("place", F.coalesce(F.col("found.first") < F.col("place"), F.lit(False)).alias("copied"),
                F.posexplode("pairs").alias("k", "pair"))
        .where("pair IS NOT NULL")
        .select(F.struct("place.doc_id", "place.text_code", (F.col("place.start") + F.col("k")).alias("at"))
                .alias("where"), (F.col("copied") & (F.col("k") > 0)).alias("copied"), "pair.a", "pair.b"),
        "line-pairs")
    left = pairs.where("NOT copied")
    repeated = (left.groupBy("a", "b").agg(F.min("where").alias("first"), F.max("where").alias("last"))
                .where("first < last").select("a", "b", "first"))
    # In three equal lines, the second pair shares a line with the first.
    apart = (~F.col("where.doc_id").eqNullSafe(F.col("first.doc_id"))
             | (F.col("where.text_code") != F.col("first.text_code"))
             | (F.col("where.at") > F.col("first.at") + 1))
    remove = (left.join(repeated, ["a", "b"]).where(apart).select("where")
              .unionAll(pairs.where("copied").select("where"))
              .groupBy("where.doc_id", "where.text_code")
              .agg(F.collect_set("where.at").alias("_gone"))
              .withColumnsRenamed({"doc_id": "_id", "text_code": "_code"}))
    gone = F.array_union("_gone", F.transform("_gone", lambda at: at - 1))
    kept = let(lines_of(F.col("text")), lambda lines: F.struct(
        F.size(gone).alias("lines"),
        F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone),
            lambda at: F.get(lines, at)), "\n").alias("text")))
    return (docs.join(remove, docs.doc_id.eqNullSafe(F.col("_id"))
                      & (F.xxhash64(docs.text) == F.col("_code")), "left")
            .withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
            .withColumn("_lines", F.coalesce("_kept.lines", F.lit(0)))
            .withColumn("_text", F.coalesce("_kept.text", "text")))
