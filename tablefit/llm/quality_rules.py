"""Threshold rules on text statistics, compiled into one Spark projection.

:func:`measure` turns each text into counts with built-in functions only, so
they run inside the JVM and never shuffle.  A :class:`Rule` bounds one ratio of
those counts; :func:`compile_rules` folds a whole threshold table into a single
boolean column.  Changing the policy means changing the table, not the code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.text import WHITE, read_table

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "it", "with", "was", "as", "on", "be",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "von", "zu", "mit", "den", "auf",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "que", "pour", "dans", "qui",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "del", "no",
)
#: Codes of other languages than these; labels that name no language don't count.
OTHER_LANGUAGE = (r"(?i)^(?!(?:en|eng|de|deu|ger|fr|fra|fre|es|spa|und|mul|mis|zxx)(?![a-z]))"
                  r"[a-z]{2,3}(?![a-z])")
#: Letters that these languages don't use.
OTHER_LETTER = r"[\p{L}&&[^a-zA-ZäöüßàâæçéèêëîïôœùûÿáíñóúÄÖÜẞÀÂÆÇÉÈÊËÎÏÔŒÙÛŸÁÍÑÓÚªº]]"


@dataclass(frozen=True)
class Rule:
    """``low <= numerator / denominator <= high``, for texts with ``min_words`` or more.

    A null bound is open.  A text whose denominator is 0 passes the rule.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: The default threshold table.
RULES = (
    Rule("mean word length", "word_chars", "n_words", low=2.0, high=25.0),
    Rule("symbols per word", "n_symbols", "n_words", high=0.3),
    Rule("shouted words", "n_shouted", "n_words", high=0.3),
    Rule("stop words", "n_stop_words", "n_listed_words", low=0.01, min_words=100),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that rules refer to, one row per input row.

    Added columns (long): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` (lines holding a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_stop_words``, ``n_listed_words`` (all words, or 0 for a text in
    a language without listed stop words), ``n_shouted`` (words ending in a doubled
    exclamation mark) and ``n_repeat_words`` (words inside a three-word window
    that the text holds twice or more).  A null text counts as empty: all
    counts are 0.  Input columns with the name of a count are replaced.

    A text is in another language if its ``lang``, where there is such a column, says so
    or if over 1 % of its characters are letters that the listed languages don't use.

    Words are compared by 64-bit hashes.  Windows that repeat are found by sorting
    their hashes with their positions, only in texts that repeat one at all, so
    the cost of one text grows as n log n.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
             "n_listed_words", "n_shouted", "n_repeat_words")
    kept = F.struct(*[docs[c] for c in docs.columns if c.lower() not in names]).alias("_row")
    body = F.coalesce(docs[text], F.lit(""))
    lang = next((docs[c].cast("string") for c in docs.columns if c.lower() == "lang"), F.lit(None))
    other = F.coalesce(lang.rlike(OTHER_LANGUAGE), F.lit(False)) \
        | (100 * F.regexp_count(body, F.lit(OTHER_LETTER)) > F.length(body))
    pieces = F.split(F.translate(body, "\t\n\x0b\x0c\r", " " * 5), " ")
    parts = docs.select(
        kept,
        pieces.alias("_pieces"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{WHITE}]")).alias("_lines"),
        F.length(body).alias("_length"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).alias("_symbols"),
        F.regexp_count(body, F.lit(f"!!(?![^{WHITE}])")).alias("_shouted"),
        other.alias("_other"),
    )
    parts = parts.withColumn("_words", F.transform(F.array_remove("_pieces", ""),
                                                   lambda word: F.xxhash64(word)))
    n = F.size("_words")
    mixed = F.zip_with("_words", F.slice("_words", 2, n),
                       lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))
    windows = F.zip_with(mixed, F.slice("_words", 3, n), lambda ab, c: F.xxhash64(ab, c))
    parts = parts.withColumn("_windows", F.slice(windows, 1, F.greatest(n - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    parts = parts.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    same = lambda a, i: F.coalesce(F.get("_sorted", i)["hash"] == a["hash"], F.lit(False))
    repeated = F.filter("_sorted", lambda a, i: same(a, i - 1) | same(a, i + 1))
    parts = parts.withColumn("_at", F.sort_array(F.transform(repeated, lambda a: a["at"])))
    # each repeated window covers three words, less what the next one covers too
    covered = F.aggregate(
        F.zip_with("_at", F.slice("_at", 2, n),
                   lambda at, following: F.least(F.lit(3), following - at)),
        F.lit(0), lambda total, x: total + x)
    stop_hashes = [F.xxhash64(F.lit(word)) for word in STOP_WORDS]
    counts = {
        "n_words": n,
        "word_chars": F.col("_length") - (F.size("_pieces") - 1),
        "n_symbols": F.col("_symbols"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.size(F.filter("_words", lambda word: word.isin(*stop_hashes))),
        "n_listed_words": F.when(F.col("_other"), 0).otherwise(n),
        "n_shouted": F.col("_shouted"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # a generator keeps later filters on the counts above it; pushed below, they would repeat
    # the expressions of every step
    row = F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])
    return parts.select("_row", F.inline(F.array(row))).select("_row.*", *counts)


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean column: true when every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.col(rule.numerator) / F.nullif(F.col(rule.denominator), F.lit(0))
        holds = F.lit(True)
        if rule.low is not None:
            holds &= ratio >= F.lit(rule.low)
        if rule.high is not None:
            holds &= ratio <= F.lit(rule.high)
        verdict &= F.coalesce(holds, F.lit(True)) | (F.col("n_words") < F.lit(rule.min_words))
    return verdict


def too_short_or_repetitive() -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept`` (see :func:`measure`)."""
    measured = measure(docs.drop("base_failed", "kept"), text)
    return measured.withColumn("base_failed", too_short_or_repetitive()) \
        .withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words",
                              "n_shouted")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    lang = [c for c in docs.columns if c.lower() == "lang"]
    verdicts = judge(docs.select(F.struct(*docs.columns).alias("_row"), docs["text"].alias("text"), *lang),
                     rules)
    return verdicts.where("kept").select("_row.*")
