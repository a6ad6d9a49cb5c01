"""Line-first cleaning: judge every line, drop those that fail, then reject texts that lost too much.

Lines are judged by punctuation, navigation and boilerplate rules. All work is done by built-in
functions over arrays of a text's own words and lines, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?~=_^{}\\"
SEPARATORS = [" | ", " > ", " » ", " · ", " • ", " / "]

# Phrases of page furniture: consent notes, licences, sign-up prompts and script warnings.
BOILERPLATE = [
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "uses cookies", "accept cookies", "enable javascript", "sign up for", "subscribe to our", "log in to",
    "click here", "read more", "share this", "powered by", "lorem ipsum",
]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Spark moves a filter on an ordinary column below it by repeating the column's expression, which is
    ruinous for work on lists. A filter on a generated column stays above.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def occurrences(text: Column, parts: Iterable[str]) -> Column:
    """How often any of ``parts`` occurs in a text, without a regular expression."""
    return sum(((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part) for part in parts), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but space, tab and line breaks; none for null."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines_of(text: Column) -> Column:
    """Lines of a text that hold a word; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of each text as a struct ``counts``.

    ``words``; ``word_chars``, the characters in words; ``symbols``, characters that mark up rather
    than write; ``dup_lines``, lines with a word that equal an earlier line; ``repeat_words``, words
    inside three-word windows found twice or more in the text. All are 0 for null and empty texts.
    A column named ``counts`` is replaced.
    """
    words, windows, placed, at = (F.col(f"__{name}") for name in ("words", "windows", "placed", "at"))
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    # Most texts repeat no window and are done here; others sort theirs to bring equal ones together.
    unlike = F.size(F.array_distinct(windows)) == F.size(windows)
    sort = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    pairs = F.zip_with(placed, F.slice(placed, F.lit(2), F.size(placed)), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    # A repeated window covers three words, or as many as there are up to the next one.
    steps = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    # Each step is a column of its own, so that no list is computed twice.
    df = (df.drop("counts").select("*", words_of(F.col(text)).alias("__words"), lines_of(F.col(text)).alias("__lines"))
          .select("*", F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))).alias("__windows"))
          .select("*", F.when(~unlike, sort).alias("__placed"))
          .select("*", F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs)))).alias("__at")))
    return with_computed(df, counts=F.struct(
        F.size(words).cast("long").alias("words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(occurrences(F.col(text), SYMBOLS), F.lit(0)).cast("long").alias("symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("repeat_words"),
    )).drop("__words", "__lines", "__windows", "__placed", "__at")


def _any_of(text: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, (F.contains(text, F.lit(part)) for part in parts))


def line_fails(line: Column) -> Column:
    """Whether a line reads as furniture or noise instead of prose."""
    words = occurrences(line, [" "]) + 1
    punctuation = 2 * occurrences(line, MARKS) > words + 4
    navigation = occurrences(line, SEPARATORS) >= 3
    boilerplate = (words <= 40) & _any_of(F.lower(line), BOILERPLATE)
    return punctuation | navigation | boilerplate


def clean_lines(df: DataFrame, text: str = "text", least_kept: float = 0.5) -> DataFrame:
    """Add ``clean_text``, the lines that pass every rule, and ``lines_kept``, the verdict on the text.

    A text is rejected (``lines_kept`` false) if less than ``least_kept`` of its characters in lines
    remain. Lines without a word are neither judged nor counted. Null, empty and blank texts have
    nothing to keep and are rejected with an empty ``clean_text``. Columns of these names are replaced.
    """
    df = df.drop("clean_text", "lines_kept").select("*", lines_of(F.col(text)).alias("__lines"))
    # Lines can only fail where the text holds a mark, separator or phrase at all.
    df = df.select("*", F.lower(F.coalesce(F.col(text), F.lit(""))).alias("__low"))
    suspect = _any_of(F.col("__low"), [*MARKS, *SEPARATORS, *BOILERPLATE])
    passed = F.when(suspect, F.filter("__lines", lambda line: ~line_fails(line))).otherwise(F.col("__lines"))
    df = df.select("*", passed.alias("__passed"), F.length(F.array_join("__lines", "\n")).alias("__whole"))
    # A text of which every line passes stays exactly as it is.
    same = (F.col("__whole") > 0) & (F.size("__passed") == F.size("__lines"))
    df = df.select("*", F.when(same, F.col(text)).otherwise(F.array_join("__passed", "\n")).alias("clean_text"))
    kept = (F.col("__whole") > 0) & (F.length("clean_text") >= F.lit(least_kept) * F.col("__whole"))
    return with_computed(df, lines_kept=kept).drop("__lines", "__low", "__whole", "__passed")


def judge_quality(df: DataFrame, text: str = "text", least_words: int = 50, most_repeated: float = 0.5,
                  least_kept: float = 0.5) -> DataFrame:
    """Add ``counts``, ``clean_text``, ``base_failed`` and ``kept`` to each row.

    ``base_failed`` marks texts that are too short (under ``least_words`` words) or mostly repetition
    (over ``most_repeated`` of the words lie in repeated windows). ``kept`` is true for texts that pass
    this and keep enough of their lines. Columns of these names are replaced.
    """
    judged = clean_lines(text_counts(df.drop("base_failed", "kept"), text), text, least_kept)
    failed = (F.col("counts.words") < least_words) | (
        F.col("counts.repeat_words") > F.lit(most_repeated) * F.col("counts.words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("lines_kept")).drop("lines_kept"))
