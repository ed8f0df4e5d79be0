"""Line-first document cleaning.

Every line is judged by itself first: navigation bars and other runs of
separators, shouting punctuation and boilerplate phrases remove a line.  A document that
loses too much of its text this way is rejected as a whole; the others keep
their good lines.  Base limits on the number of words and on repeated
three-word windows apply to the text as it came.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lines made of these are page furniture, not text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the line rules and of the document verdict.

    A line fails when it has more than ``max_symbols_per_word`` markup
    symbols a word, more than ``max_emphasis_per_word`` doubled exclamation
    or question marks a word, or a boilerplate phrase among fewer than
    ``boilerplate_words`` words.  Documents that lose more than ``max_lost`` of their non-blank
    characters are rejected.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_emphasis_per_word: float = 0.25
    boilerplate_words: int = 20
    max_lost: float = 0.5


def words_of(text: Column) -> Column:
    """White-space separated words of a text as an array; empty for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES_PATTERN)).otherwise(F.array().cast("array<string>"))


def _settled(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later lambdas read, computed once a row.

    A generator keeps the optimizer from copying their expressions into the
    lambdas, where they would run again for every array element.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


# Words of each text inside a three-word window that occurs at least twice.  Windows are
# sorted by hash with their positions, so equal ones are neighbours; then each repeated
# position, in order, adds the words that the one before does not cover.
REPEATED_WORDS = """
    if(size(array_distinct(windows)) = size(windows), 0L,
        aggregate(
            sort_array(element_at(transform(
                array(sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))),
                s -> filter(
                    transform(s, (x, k) ->
                        if(x.h = get(s, k - 1).h or x.h = get(s, k + 1).h, x.i, cast(null as int))),
                    i -> i is not null)), 1)),
            named_struct('covered', 0, 'words', 0L),
            (t, i) -> named_struct('covered', i + 3, 'words', t.words + least(3, i + 3 - t.covered)),
            t -> t.words))"""


def _keeps_line(rules: QualityRules):
    phrases = "(?i)" + "|".join(BOILERPLATE_PHRASES)

    def keeps(line: Column) -> Column:
        words = F.regexp_count(line, F.lit(WORD_PATTERN))
        navigation = F.regexp_count(line, F.lit(SYMBOL_PATTERN)) > words * rules.max_symbols_per_word
        punctuation = F.regexp_count(line, F.lit(r"[!?]{2,}")) > words * rules.max_emphasis_per_word
        boilerplate = (words < rules.boilerplate_words) & line.rlike(phrases)
        return ~(navigation | punctuation | boilerplate)

    return keeps


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge every line and document of ``docs``, which has a ``text`` column.

    Adds, or puts in place of a column of that name, the struct ``quality``: ``n_words, word_chars, n_symbols,
    n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in repeated three-word windows),
    ``base_failed``, ``kept`` and ``clean_text`` (the lines that passed).
    Null, empty and blank texts have no words and fail the base limits.
    No row is dropped and no text is cut before it is judged.
    """
    columns = [F.col(f"_row.`{name}`") for name in docs.columns if name.lower() != "quality"]
    return _judged(docs, rules).select(*columns, "quality")


def _judged(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Rows of ``docs`` as the struct ``_row``, and what :func:`clean_lines` finds."""
    text = F.coalesce("text", F.lit(""))
    judged = _settled(
        docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"), text.alias("_text")),
        words=words_of(F.col("_text")),
        lines=F.split("_text", "\n"),
    )
    windows = """if(size(words) < 3, cast(array() as array<bigint>),
        transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""
    judged = _settled(
        judged,
        windows=F.expr(windows),
        full_lines=F.filter("lines", lambda line: line.rlike(WORD_CHAR_PATTERN)),
        good_lines=F.filter("lines", _keeps_line(rules)),
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
    )
    judged = _settled(
        judged,
        clean_text=F.array_join("good_lines", "\n"),
        n_symbols=F.regexp_count("_text", F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
        n_repeat_words=F.expr(REPEATED_WORDS),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeated_percent
    )
    left = F.length(F.regexp_replace("clean_text", SPACES_PATTERN, ""))
    kept = ~base_failed & (left >= F.col("word_chars") * (1 - rules.max_lost))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality = F.struct(*measures, base_failed.alias("base_failed"), kept.alias("kept"), "clean_text")
    return judged.select("_row", quality.alias("quality"))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Documents that pass, with their good lines as ``text`` and ``n_chars`` to match.

    Keeps the columns of ``docs``.
    """
    kept = _judged(docs, rules).where("quality.kept")
    changed = {"text": F.col("quality.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("quality.clean_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[changed.get(name, F.col(f"_row.`{name}`")).alias(name) for name in docs.columns])
