"""Toxicity from a weighted lexicon that is matched over folded text.

Folding undoes disguises: letters of other scripts that look Latin, digits and signs that stand for
letters, accents and case. The lexicon holds word beginnings and short words that labelled texts show to be
toxic, each with its log odds. One Aho-Corasick automaton finds all of them, and the phrases that excuse them, in a
single pass over each text.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.anchored_dedup import remove_repeats
from quarry.llm.staging import settle
from quarry.session import ship_package

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "ß": "ss",
}
# Digits and signs written for letters; i and l can't be told apart then, so both become i.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}

# Phrases in which a word from the lexicon does no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "sore loser", "scum line")


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {code: " " for code in range(128) if not chr(code).isalnum()}
    table |= dict.fromkeys(range(0x300, 0x370))  # accents that follow their letter
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:  # accented and wide letters
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain != chr(code):
            table[code] = STAND_INS.get(plain, plain if plain.isalnum() else " ")
    for letter, plain in HOMOGLYPHS.items():
        table[ord(letter)] = STAND_INS.get(plain, plain)
    return table | {ord(sign): letter for sign, letter in STAND_INS.items()}


_FOLDS = _fold_table()


def fold(text: str | None) -> str:
    """The words of a text in plain lower-case letters, each after one space; a space for null."""
    return " ".join(["", *(text or "").lower().translate(_FOLDS).split(), ""])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words once, with its label."""
    for batch in batches:
        held = [list(dict.fromkeys(fold(text.as_py()).split())) for text in batch["text"]]
        row = pa.array([i for i, words in enumerate(held) for _ in words], pa.int64())
        yield pa.record_batch([pa.array([word for words in held for word in words], pa.string()), batch["toxic"].take(row)],
                              names=["word", "toxic"])


def learn_lexicon(labelled: DataFrame, shortest: int = 4, longest: int = 12, least_texts: int = 5,
                  least_share: float = 0.98, passage: int = 8) -> dict[str, float]:
    """Weights of word beginnings from texts labelled ``toxic`` 0 or 1.

    A beginning of ``shortest`` to ``longest`` letters, or a whole shorter word (with a space after it), counts
    if at least ``least_texts`` toxic texts hold it outside passages of ``passage`` words copied from another,
    if ``least_share`` of the texts that hold it would be toxic at equal numbers of toxic and clean
    texts, and if chance alone would not bring this about for any of the beginnings. Of nested
    beginnings the best proven one stays. Tasks receive the whole lexicon, so give a bounded number of labelled
    texts. Texts with a null label are not used; without both labels the lexicon is empty.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    total = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    if not total.toxic or not total.clean:
        return {}
    # Copies of a toxic text or passage make all its words look toxic, so only the first of them counts.
    toxic = labelled.where("toxic = 1").select(F.xxhash64("text").alias("id"), "text").dropDuplicates(["id"])
    fresh = remove_repeats(toxic, doc_id="id", window=passage).select(F.col("kept_text").alias("text"), F.lit(1).alias("toxic"))
    sums = [F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")]
    words = (fresh.unionByName(labelled.where("toxic = 0")).mapInArrow(_distinct_words, "word string, toxic int")
             .withColumn("texts", F.lit(1)).groupBy("word").agg(*sums))
    lengths = F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(longest)))
    beginnings = F.when(F.length("word") < shortest, F.array(F.concat("word", F.lit(" ")))).otherwise(
        F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
    starts = settle(words.select("*", F.explode(beginnings).alias("start")).groupBy("start").agg(*sums).where("toxic > 0"))
    number = starts.count()
    # Log likelihood ratio of the share found against the share of toxic texts among all.
    base, share = total.toxic / (total.toxic + total.clean), F.col("toxic") / F.col("texts")
    proof = F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("texts") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    odds = (F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5) * (total.clean / total.toxic)
    chosen = (starts.where((F.col("toxic") >= least_texts) & (proof >= math.log(100 * number + 1))).select("start", F.log(odds).alias("weight"), proof.alias("proof"))
              .where(F.col("weight") >= math.log(least_share / (1 - least_share)))
              .orderBy(F.desc("proof"), F.length("start"), "start").collect())
    lexicon, within = {}, set()
    for row in chosen:
        parts = {row.start[:n] for n in range(shortest, len(row.start) + 1)}
        if row.start not in within and not parts & lexicon.keys():
            lexicon[row.start] = row.weight
            within |= parts
    return lexicon


def _automaton(lexicon: dict[str, float], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for start, weight in lexicon.items():
        automaton.add_word(" " + start, (len(start) + 1, start.strip(), weight))
    for phrase in exceptions:
        folded = fold(phrase)
        automaton.add_word(folded, (len(folded), None, 0.0))
    automaton.make_automaton()
    return automaton


def _score(text: str, automaton: ahocorasick.Automaton, patience: float) -> tuple[float, list[str]]:
    """Score and matches of a folded text."""
    hits, excused = [], []
    for end, (size, start, weight) in automaton.iter(text):
        if start is None:
            excused.append((end - size + 1, end))
        else:
            hits.append((end - size + 1, start, weight))
    held = {start: weight for at, start, weight in hits if not any(a <= at < b for a, b in excused)}
    weight = sum(held.values())
    words = text.count(" ")
    return weight / (weight + patience * (1 + math.log1p(words / 1000))) if held else 0.0, sorted(held)


def score_toxicity(df: DataFrame, lexicon: dict[str, float], text: str = "text", doc_id: str = "doc_id",
                   exceptions: tuple[str, ...] = EXCEPTIONS, patience: float = 0.5) -> DataFrame:
    """Toxicity of every text from 0 to 1 and the lexicon entries found: ``doc_id, score, matches``.

    The weights of distinct entries are summed and set against the text's length, which asks for more
    evidence (``patience`` sets how much) the longer a text is. Entries inside an excusing phrase do not
    count. Null and empty texts score 0. Rows are scored one by one, repeated ids included.
    """
    ship_package(df.sparkSession)
    kind = df.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon, exceptions) if lexicon else None
        for batch in batches:
            found = [_score(fold(text.as_py()), automaton, patience) if automaton else (0.0, []) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()),
                                   pa.array([m for _, m in found], pa.list_(pa.string()))], names=["doc_id", "score", "matches"])

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, matches array<string>")
