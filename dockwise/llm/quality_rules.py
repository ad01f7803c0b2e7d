"""Line-first cleaning: judge every line, drop the failing ones, then reject documents that lose too much.

Everything runs in built-in functions, one row per document, so no text is
shuffled and a very long or very common text costs no more than its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.text import count_words, whole_text, words

# Characters that close a sentence, or a quotation or bracket after it.
SENTENCE_ENDS = list(".!?…:;\"'”’»)]。！？؟।")
SYMBOLS = r"[#*$%&|<>]"
# Separators of menus and bread crumbs.
NAVIGATION = r"[|»›•·>]"
# Phrases of page furniture.
BOILERPLATE = [
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "terms of service",
    "terms of use",
]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_LOST_SHARE = 0.3


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, symbol, navigation or boilerplate rule; blank lines pass."""
    size = count_words(line)
    unfinished = ~F.substring(F.rtrim(line, F.lit(" \t\r\v\f")), -1, 1).isin(SENTENCE_ENDS)
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > MAX_SYMBOLS_PER_WORD * size
    menu = F.regexp_count(line, F.lit(NAVIGATION)) >= 3
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))
    return (size > 0) & (unfinished | symbols | menu | furniture)


def _repeated_words(grams: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``grams`` is sorted by (hash, position)."""
    same = lambda gram, other: F.coalesce(gram["hash"] == F.get(grams, other)["hash"], F.lit(False))
    starts = F.filter(grams, lambda gram, i: same(gram, i + 1) | same(gram, i - 1))
    covered = F.flatten(F.transform(starts, lambda gram: F.array(*[gram["at"] + F.lit(k) for k in range(3)])))
    return F.size(F.array_distinct(covered)).cast("long")


def _judged(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Measures, verdict and cleaned text of every document beside its ``columns``, held together as ``row``."""
    carried = F.struct(*[F.col(c) for c in columns]).alias("row")
    value = whole_text()
    # Each array is a column of its own before a later step looks into it by
    # position; otherwise it would be built anew for every element.
    base = docs.select(carried, value.alias("text"), words(value).alias("words"), F.split(value, "\n", -1).alias("lines"))
    windows = F.transform(
        F.col("words"),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")
        ),
    )
    worded = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = base.select(
        "row",
        "text",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        worded.alias("worded"),
        F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("grams"),
        F.filter("lines", lambda line: ~line_fails(line)).alias("good"),
    )
    judged = measured.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("grams")).alias("n_repeat_words"),
        F.array_join("good", "\n").alias("cleaned_text"),
        F.length("text").alias("chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.when(F.col("chars") > 0, 1 - F.length("cleaned_text") / F.col("chars")).otherwise(F.lit(0.0))
    return judged.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        lost.alias("lost_share"),
        failed.alias("base_failed"),
        (~failed & (lost <= MAX_LOST_SHARE)).alias("kept"),
        "cleaned_text",
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, lost_share, base_failed, kept and cleaned_text.  A null or
    empty text has no words and is rejected; repeated rows are judged one by
    one; other columns are not read, so their names cannot clash.
    """
    judged = _judged(docs, ["doc_id"])
    columns = F.struct(F.col("row.doc_id"), *[F.col(c) for c in judged.columns if c != "row"])
    # A filter on the result stays above a generator; otherwise it would be pushed down and repeat all the work in every step.
    return judged.select(F.inline(F.array(columns)))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, with their own columns and without their failing lines.

    ``n_chars``, where the documents have it, follows the cleaned text.
    """
    changed = {"text": F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    columns = F.struct(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    # A rejected document yields no row.  A filter would be pushed below the
    # steps that build its condition and repeat all of their work.
    return _judged(docs, docs.columns).select(F.inline(F.when(F.col("kept"), F.array(columns))))
