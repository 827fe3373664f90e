"""Quality rules that clean lines first and then judge what is left.

A document that loses most of its text with its bad lines was not worth keeping;
one that only carries a menu or a footer keeps the rest.  Everything is decided
per document, so nothing is shuffled.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.words import SPACES, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_PERCENT = 50
#: A line that has one symbol or exclamation mark per so many words is not prose.
WORDS_PER_MARK = 4
MAX_BULLET_WORDS = 3
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy"
    r"|subscribe to our|click here|powered by|log ?in to (?:comment|reply)", re.IGNORECASE)
MARKS = re.compile(r"[#*$%&|<>{}~^=!?]+")


def line_failure(line: str) -> str | None:
    """The rule that a line breaks: ``punctuation`` (symbols or shouting marks
    all over it), ``navigation`` (a row of links parted by bars or arrows) or
    ``boilerplate`` (a phrase of site furniture in a short line)."""
    words = line.split()
    if not words:
        return None
    bars = sum(word in ("|", "»", ">", "·", "•") for word in words)
    if bars >= 2 and (len(words) - bars) <= (MAX_BULLET_WORDS + 1) * (bars + 1):
        return "navigation"
    if len(words) >= WORDS_PER_MARK and len(MARKS.findall(line)) * WORDS_PER_MARK > len(words):
        return "punctuation"
    if len(words) <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a run of ``size`` words found twice or more."""
    runs = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen, twice = set(), set()
    for run in runs:
        (twice if run in seen else seen).add(run)
    covered, until = 0, 0
    for i, run in enumerate(runs):
        if run in twice:
            covered += i + size - max(i, until)
            until = i + size
    return covered


def judge(text: str | None) -> tuple:
    text = text or ""
    words = words_of(text)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(SPACES)]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    failures = [line_failure(line) for line in lines]
    cleaned = "\n".join(line for line, why in zip(lines, failures, strict=True) if not why)
    word_chars = len(text) - sum(map(text.count, SPACES))
    left = len(cleaned) - sum(map(cleaned.count, SPACES))
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled)),
            repeated, failed, not failed and 100 * left >= MIN_KEPT_PERCENT * word_chars,
            sum(why is not None for why in failures), cleaned)


def apply_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per document: ``doc_id``, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too short, or mostly repeated), ``kept``, and the cleaning
    itself: ``n_bad_lines`` and ``cleaned``, the text without them.

    A document is kept if it passes the base rules and at least half of its
    characters outside white space survive the line rules.  A NULL text counts
    as empty, which is too short.  Rows and NULL ids are kept as they are; other
    columns are ignored.
    """
    return docs.select(F.col(doc_id).alias("doc_id"),
                       judged(F.col(text)).alias("found")).select("doc_id", "found.*")


def judged(text: Column) -> Column:
    types = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
             "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(),
             "kept": pa.bool_(), "n_bad_lines": pa.int64(), "cleaned": pa.string()}

    @F.arrow_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                 "n_repeat_words bigint, base_failed boolean, kept boolean, "
                 "n_bad_lines bigint, cleaned string")
    def found(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(judge(t.as_py()) for t in texts), strict=True)) or [()] * len(types)
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    return found(text)
