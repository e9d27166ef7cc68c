"""Quality rules for training texts, compiled into one projection.

:data:`RULES` is a table of measures and their limits. :func:`judge` turns it into
plain column expressions, so that the whole judgement is one projection over the
texts: no user function, no shuffle and no second reading.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Very common words of English, French, German and Spanish. Running text holds
# some of them; lists of names, tables and code hold few.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "be",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "en", "du", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "auf",
    "el", "los", "las", "y", "del", "por", "con", "se", "no", "su", "para",
]


class Rule(NamedTuple):
    """A text passes if ``low`` <= measure <= ``high``; None leaves a side open."""
    measure: str
    low: float | None
    high: float | None


RULES = [
    Rule("n_words", 20, None),
    Rule("repeat_ratio", None, 0.30),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.10),
    Rule("duplicate_line_ratio", None, 0.30),
    Rule("stop_word_ratio", 0.01, None),
]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words that lie in runs of ``window`` words which occur twice or more.

    Runs are compared by a 64-bit hash. Texts without repeated runs, nearly all,
    need no more than the distinct count.
    """
    last = F.size(words) - window
    runs = F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(window))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _bind(ordered, lambda o: F.filter(o, lambda x, k: (
            (k > 0) & (F.get(o, k - 1)["h"] == x["h"])) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda seen, at: F.struct(
            (seen["n"] + at + window - F.greatest(at, seen["end"])).alias("n"),
            (at + window).alias("end")), lambda seen: seen["n"])

    return F.when(last < 1, F.lit(0).cast("long")).otherwise(_bind(runs, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found))))


def measures(text: str) -> dict[str, Column]:
    """Counts of a text, from its words (``_words``) and lines."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
    }


# Ratios that rules may limit, from the counts above. A ratio over nothing is 0.
RATIOS = {
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "word_chars"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
}


def _passes(rule: Rule) -> Column:
    """Compares products instead of quotients, so that limits are met exactly."""
    value, unit = (F.col(c) for c in RATIOS[rule.measure]) if rule.measure in RATIOS else (
        F.col(rule.measure), F.lit(1))
    passes = F.lit(True)
    if rule.low is not None:
        passes &= 1000 * value >= round(1000 * rule.low) * unit
    if rule.high is not None:
        passes &= 1000 * value <= round(1000 * rule.high) * unit
    return passes


def judge(documents: DataFrame, *, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``documents`` with the counts of :func:`measures` and ``failed_rules``, the
    measures whose limits a text breaks; a text without any is good.

    A NULL or empty text has no words and counts of 0. Repeated rows are judged
    alike. Columns with the names of the counts are replaced.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    counted = documents.withColumn("_words", words)
    # A filter on the judgement would be moved below this projection and repeat the
    # counting for every use of a count. It cannot pass a row number it refers to.
    counted = counted.withColumns({**measures(text), "_counted": F.monotonically_increasing_id()}).drop("_words")
    broken = [F.when(~_passes(rule), F.lit(rule.measure)) for rule in rules]
    return counted.withColumn("failed_rules", F.array_compact(F.array(*broken)))


def good_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that break no rule, with their own columns only.

    Options are those of :func:`judge`.
    """
    names = [F.col(c) for c in documents.columns]
    judged = judge(documents.select(F.struct(*names).alias("_row"), F.col(options.pop("text", "text"))
                                    .alias("text")), **options)
    return judged.filter((F.size("failed_rules") == 0) & (F.col("_counted") >= 0)).select("_row.*")
