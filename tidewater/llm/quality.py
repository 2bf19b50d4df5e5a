"""Line-first quality rules, in DataFrame expressions only.

Lines are judged one by one: punctuation (sentences end in a mark, few
symbols), navigation (menus, separators, lines in capitals) and boilerplate
(cookie, login and legal notices). A line may be a whole document, so one
phrase or separator in long prose fails nothing. Failing lines are removed, and a document
that loses too much of its text with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import bind, split_words, word_chars

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

# A sentence mark, then closing quotes or brackets, ends the line; or the line
# holds two whole sentences and was cut off in the next.
_CLOSING = r"[\"'”“’»›)\]」』）】 \xA0\u202F\x09-\x0D]*$"
TERMINAL = rf"[.!?:;…。！？]{_CLOSING}|[.!?] .*[.!?] |[。！？].*[。！？]"
# The same for Greek, Armenian, Arabic, Urdu, Hindi and its neighbours, Tibetan,
# Burmese, Ethiopic, Khmer, Mongolian and wide or narrow East Asian marks.
_MARKS = r"[\u037E\u0589\u061B\u061F\u06D4\u0964\u0965\u0F0D\u0F0E\u104B\u1362\u1367\u17D4\u17D5\u1803\u1809\uFF0E\uFF1A\uFF1B\uFF61]"
# Thai and Lao sentences end without a mark.
_UNMARKED = r"[\u0E01-\u0EDF]"
OTHER_TERMINAL = rf"(?:{_MARKS}|{_UNMARKED}){_CLOSING}|{_MARKS} .*{_MARKS} "
CLUTTER = r"[^#*$%&|<>]+"
MAX_CLUTTER_PERCENT = 5
# Menu separators between words, other than the end of a quotation in « ».
NAVIGATION = r"(?:^|[ \x09-\x0D])(?:\||>|>>|»|•|·)(?=[ \x09-\x0D]|$)"
_QUOTATION = "«[^«»]*»"
# Lines with capital letters but no lower-case ones: menus and banners.
LOWER_CASE = r"[\p{Ll}\p{Lo}]"
TWO_CAPITALS = r"\p{Lu}[^\p{Lu}]*\p{Lu}"
BOILERPLATE = (r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
               r"|all rights reserved|enable javascript|sign in|log in|subscribe to our|share this"
               r"|read more|click here|back to top|lorem ipsum)\b")
# Prose may name a privacy policy or hold a separator. Only lines with at most
# so many words for each such phrase or separator are notices and menus.
WORDS_PER_NOTICE = 8


def _is_notice(line: Column) -> Column:
    """Whether separators and boilerplate phrases make up much of the line."""
    found = (F.regexp_count(line, F.lit(BOILERPLATE))
             + F.regexp_count(F.regexp_replace(line, _QUOTATION, ""), F.lit(NAVIGATION)))
    return ((line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)) & (found > 0)
            & (F.size(split_words(line)) <= WORDS_PER_NOTICE * found))


def line_passes(line: Column) -> Column:
    """Whether one line passes every rule. Blank lines pass."""
    blank = ~line.rlike(r"[^ \x09-\x0D]")
    clutter = F.length(F.regexp_replace(line, CLUTTER, ""))
    return blank | ((line.rlike(TERMINAL) | line.rlike(OTHER_TERMINAL))
                    & (100 * clutter <= MAX_CLUTTER_PERCENT * F.length(line))
                    & (line.rlike(LOWER_CASE) | ~line.rlike(TWO_CAPITALS)) & ~_is_notice(line))


def clean_text(text: Column) -> Column:
    """``text`` without its failing lines."""
    return F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return bind(lines, lambda seen: F.size(seen) - F.size(F.array_distinct(seen))).cast("long")


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window``-word run found twice or more in ``words``.

    Runs are compared by 64-bit hash; sorting (hash, position) puts equal runs
    side by side, so the cost stays near-linear in the length of the text.
    """
    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda at, k: F.least(
            F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(runs: Column) -> Column:
        repeated = F.filter(runs, lambda run, k: (
            F.coalesce(F.get(runs, k - 1)["hash"] == run["hash"], F.lit(False))
            | F.coalesce(F.get(runs, k + 1)["hash"] == run["hash"], F.lit(False))))
        return F.sort_array(F.transform(repeated, lambda run: run["at"]))

    def count(tokens: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(tokens) - window), lambda at: F.struct(
            F.xxhash64(*[tokens[at + k] for k in range(window)]).alias("hash"), at.alias("at")))
        return bind(bind(F.sort_array(runs), starts_of_repeats), covered)

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(words, count)).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Word, symbol and repetition counts of ``text`` (null counts as empty)."""
    whole = F.coalesce(text, F.lit(""))
    words = split_words(text)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": F.length(F.regexp_replace(whole, CLUTTER, "")).cast("long"),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_window_words(words),
    }


def judge(docs: DataFrame, text: str = "text", max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """``row`` (the input row as a struct), its statistics, ``base_failed``,
    ``clean_text``, ``lost_chars`` and ``kept``.

    A document is kept when it has at least ``MIN_WORDS`` words, at most
    ``MAX_REPEATED_PERCENT`` of them in repeated runs, and loses at most
    ``max_lost_percent`` of its word characters with failing lines. Null and
    blank texts are not kept. Wrapping the row in a struct keeps extra columns
    of any name apart from the added ones.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    body = F.col("row").getField(text)
    judged = rows.select("row", *[c.alias(name) for name, c in text_statistics(body).items()],
                         clean_text(F.coalesce(body, F.lit(""))).alias("clean_text"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (judged.withColumn("base_failed", failed)
            .withColumn("lost_chars", F.col("word_chars") - word_chars(F.col("clean_text")))
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars"))))


def keep_clean(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The kept documents with their failing lines removed, in the columns of ``docs``;
    ``length``, where present, is the new text's length."""
    kept = judge(docs, text).where("kept")
    changed = {text: F.col("clean_text"), length: F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
