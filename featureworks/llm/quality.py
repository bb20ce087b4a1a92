"""Heuristic quality filtering: a table of thresholds, compiled into one projection of SQL functions.

The signals follow those of the Gopher and C4 corpora (Rae et al., 2021; Raffel et al., 2020). Words are separated by
ASCII white space, and lines, which count only if they hold a word, by line feeds.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, share
from featureworks.llm.expressions import WORD, find_all, let

REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it was with as on be by at this from are have not or an
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les du un une en que qui est dans pour avec sur pas au ce il
    el los las y del se por con no para lo es una su al
""".split()

# Each ratio is a count divided by another. The counts are signals too.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutter_words", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """A text of ``from_words`` words or more fails if ``signal`` is below ``lowest`` or above ``highest``."""

    name: str
    signal: str
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0


DEFAULT_RULES = (
    Rule("too_short", "n_words", lowest=10),
    Rule("odd_word_length", "mean_word_length", lowest=2.5, highest=12),
    Rule("symbols", "symbol_ratio", highest=0.1),
    Rule("few_stop_words", "stop_word_ratio", lowest=0.03, from_words=40),
    Rule("repeated_phrases", "repeat_ratio", highest=0.2),
    Rule("repeated_words", "stutter_ratio", highest=0.3),
    Rule("few_letters", "letter_ratio", lowest=0.5),
    Rule("shouting", "capital_ratio", highest=0.5),
    Rule("repeated_lines", "dup_line_ratio", highest=0.4),
    Rule("bullets", "bullet_line_ratio", highest=0.9),
    Rule("ellipses", "ellipsis_line_ratio", highest=0.3),
)


def assess_quality(
    documents: DataFrame,
    rules: Iterable[tuple] = DEFAULT_RULES,
    text: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``quality``, a struct of the ``counts``, the names of the ``failed_rules`` and the verdict, ``kept``.

    ``rules`` are rows in the form of :class:`Rule`, such as those collected from a stored table. Every document is
    judged alone, with no shuffle. A null text is an empty one: its counts are 0, as is any ratio to a count of 0.
    """
    table = [Rule(*rule) for rule in rules]

    def judge(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(*(F.when(_fails_rule(rule, counts), rule.name) for rule in table))
        )
        failed = failed.cast("array<string>")
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    whole = F.coalesce(column(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    measured = let(
        find_all(whole, WORD),
        lambda words: let(
            lines, lambda own: _compute_text_counts(whole, words, own, stop_words)
        ),
    )
    return documents.withColumn("quality", let(measured, judge))


def _fails_rule(rule: Rule, counts: Column) -> Column:
    """Null, which does not fail a text, stands for an open bound."""
    value = (
        share(*(counts[name] for name in RATIOS[rule.signal]))
        if rule.signal in RATIOS
        else counts[rule.signal]
    )
    outside = (value < F.lit(rule.lowest)) | (value > F.lit(rule.highest))
    return outside & (counts["n_words"] >= (rule.from_words or 0))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    def characters(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_letters": characters(r"[\p{L}\p{M}]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"[.…](?<=\.\.\.|…)\s*+\z"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """The number of words that lie in a run of ``REPEAT_WINDOW`` words that the text holds more than once."""

    def window_at(word: Column, i: Column) -> Column:
        # Near the end this gives shorter runs, each of another length, which equal nothing.
        return F.concat_ws(
            " ", word, *(F.get(words, i + ahead) for ahead in range(1, REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)

    return let(F.transform(words, window_at), count)
