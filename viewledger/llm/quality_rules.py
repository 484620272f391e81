"""Cleaning documents line by line, and rejecting those that lose too much.

Built-in expressions only, and no shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.frames import let, text_or_empty, with_struct_fields

LineRule = Callable[[Column], Column]

# Marks that end a sentence, symbols that prose hardly uses, and what separates the entries of a menu.
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*"""
SYMBOL = "[#*$%&|<>]"
MENU_SEPARATOR = r"\s[|>»›·•/]\s"
# Lines that are a single menu entry, and the phrases of notices.
MENU_ENTRIES = (
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "back to top",
    "read more",
)
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# A longer line that has such a phrase is taken for prose about the subject.
MAX_NOTICE_CHARS = 200
# A line without a mark at its end is still prose if it has a sentence end in every so many characters.
SENTENCE_CHARS = 400
REPEAT_WINDOW = 5


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lacks_punctuation(line: Column) -> Column:
    few_sentences = SENTENCE_CHARS * _count_matches(
        line, rf"{SENTENCE_END}\s"
    ) < F.length(line)
    return ~line.rlike(rf"{SENTENCE_END}\s*\z") & few_sentences


def overuses_punctuation(line: Column) -> Column:
    return let(
        _count_matches(line, f"{SYMBOL}|[!?]"),
        lambda marks: (marks > 2) & (10 * marks > F.length(line)),
    )


def is_navigation(line: Column) -> Column:
    is_list = let(
        _count_matches(line, MENU_SEPARATOR),
        lambda parts: (parts >= 2) & (25 * (parts + 1) >= F.length(line)),
    )
    return is_list | line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_ENTRIES)})\W*$")


def is_boilerplate(line: Column) -> Column:
    return (F.length(line) <= MAX_NOTICE_CHARS) & line.rlike(f"(?i){'|'.join(NOTICES)}")


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "too_much_punctuation": overuses_punctuation,
    "no_punctuation": lacks_punctuation,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_percent: int = 50,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove the lines that break a rule, then judge the document. Words lie between ASCII white space.

    Adds the measures of the uncleaned text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that
    equal an earlier one), `n_repeat_words` (words in five-word windows that occur twice or more) and `base_failed`
    (under `min_words`, or over `max_repeat_percent` repeated words). Then `clean_text`, `broken_rules` (the first that
    each removed line broke, distinct and sorted), `n_removed_lines`, `lost_chars` (in them) and `kept`: the base didn't
    fail, and no more than `max_lost_percent` of the characters were lost.

    A null text is empty, and fails. Lines without words stay. A share exactly at a limit passes. Every row is judged on
    its own, repeated or not. Columns of the added names are replaced, and an empty table gives no rows.
    """

    def first_broken(line: Column) -> Column:
        broken = (F.when(rule(line), name) for name, rule in rules.items())
        return F.when(
            line.rlike(r"\S"), F.coalesce(*broken, F.lit(None).cast("string"))
        )

    def cleaning(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line.rule.isNotNull())
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line.rule.isNull()).text, "\n"
            ).alias("clean_text"),
            F.sort_array(F.array_distinct(removed.rule)).alias("broken_rules"),
            F.size(removed).cast("long").alias("n_removed_lines"),
            _array_sum(F.transform(removed.text, lambda line: F.length(line))).alias(
                "lost_chars"
            ),
        )

    text = text_or_empty()
    judged = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(line.alias("text"), first_broken(line).alias("rule")),
    )
    measured = with_struct_fields(
        docs,
        let(
            F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            lambda words: _text_metrics(text, words),
        ),
    )
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    lost_little = 100 * F.col("lost_chars") <= max_lost_percent * F.length(text).cast(
        "long"
    )
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < min_words) | repetitive
    )
    return with_struct_fields(measured, let(judged, cleaning)).withColumn(
        "kept", ~F.col("base_failed") & lost_little
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )


def _text_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        _count_matches(text, SYMBOL).alias("n_symbols"),
        let(lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. Each repeated window then covers the words up to the next such window."""

    def starts_of_repeats(windows: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (window.words == F.get(windows, i - 1).words) | (
                window.words == F.get(windows, i + 1).words
            )

        return F.sort_array(F.filter(windows, has_twin).start)

    def covered(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def if_any(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                windows,
                lambda window, i: F.struct(window.alias("words"), i.alias("start")),
            )
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            let(let(ordered, starts_of_repeats), covered)
        )

    firsts = F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))
    return let(
        F.transform(
            firsts,
            lambda _, i: F.concat_ws(
                " ", *(words[i + k] for k in range(REPEAT_WINDOW))
            ),
        ),
        if_any,
    )
