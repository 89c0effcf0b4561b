"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules are per-row Spark SQL expressions, so they run in a single scan without a shuffle.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.rows import with_columns_evaluated_once, pack_row, unpack_row
from pricewright.llm.words import WHITE_SPACE, split_into_words

SYMBOL = "[#*$%&|<>]"
# Matches a pipe anywhere, or an arrow or bullet surrounded by spaces.
MENU_SEPARATOR = r"[|>»›·•](?:(?<=\|)|(?<= .)(?= ))"
# Lowercase phrases typical of legal notices and site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_TERMINAL_PUNCTUATION = "[.!?…。！？؟।]"


@dataclass(frozen=True)
class QualityRules:
    """Line and document thresholds. Shares are fractions of a line's characters unless the name says otherwise."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_lost_share: float = 0.4
    max_symbol_share: float = 0.1
    max_capital_share: float = 0.5
    min_menu_items: int = 3
    max_menu_item_chars: int = 25
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the line and document quality rules, and add the results with their underlying metrics.

    A line is removed by the first rule it fails:

    - `navigation`: it is a list of short items with separators such as `|`;
    - `boilerplate`: it is short and contains a boilerplate phrase;
    - `symbols`, `capitals`: too many of its characters are symbols or uppercase letters;
    - `punctuation`: it has no sentence-ending punctuation and does not end with a colon.

    Adds `clean_text` (the remaining lines, unchanged), `removed_lines` (zero-based `line_no` and `rule`) and
    `lost_share` (fraction of characters removed from non-blank lines). `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank duplicates of an earlier line) and `n_repeat_words` (words in a repeated
    trigram) are computed on the original text. `base_failed` flags too few words or too many repeated
    words, and `kept` is true if `base_failed` is false and `lost_share` is within the limit.

    Blank lines are preserved. Null text is treated as empty: all metrics are 0 and `kept` is false. Each row is
    evaluated independently, regardless of length, so duplicate rows get the same result.
    """
    text = F.col("text")
    df = pack_row(docs, text="coalesce(text, '')")
    df = with_columns_evaluated_once(
        df, words=split_into_words(text), lines=F.split(text, "\n")
    )
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    df = with_columns_evaluated_once(df, trimmed=trimmed, hashed=_HASHED_TRIPLES)
    df = with_columns_evaluated_once(df, suspects=_SUSPECT_TRIPLES)
    df = with_columns_evaluated_once(
        df,
        failed=F.transform("trimmed", lambda line: _first_failed_rule(line, rules)),
        worded="filter(lines, (line, i) -> trimmed[i] != '')",
        repeats=_REPEATED_TRIPLE_STARTS,
    )
    df = with_columns_evaluated_once(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=_count_matches(text, SYMBOL).cast("long"),
        n_dup_lines="bigint(size(worded) - size(array_distinct(worded)))",
        n_repeat_words=_array_sum(
            "transform(repeats, (start, i) -> least(3, start - get(repeats, i - 1)))"
        ),
        line_chars=_array_sum("transform(trimmed, line -> length(line))"),
        lost_chars=_array_sum(
            "transform(trimmed, (line, i) -> if(failed[i] IS NULL, 0, length(line)))"
        ),
    )
    df = df.selectExpr(
        "*",
        "lost_chars / greatest(line_chars, 1) AS lost_share",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_word_percent} * n_words"
        " AS base_failed",
    )
    return unpack_row(
        df,
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "lost_share",
        ),
        kept=~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        removed_lines="filter(transform(failed, (rule, i) -> named_struct('line_no', i, 'rule', rule)),"
        " line -> line.rule IS NOT NULL)",
        clean_text=F.array_join(
            F.expr("filter(lines, (line, i) -> failed[i] IS NULL)"), "\n"
        ),
    )


# Sorting makes duplicate word trigrams adjacent, so they can be found within the row. Integers sort fastest, so pack
# a 32-bit hash above the position. This rules out most trigrams, and only the rest are compared as strings.
_HASHED_TRIPLES = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))
"""
_SUSPECT_TRIPLES = """
    sort_array(transform(
        transform(
            filter(hashed, (h, i) -> (h ^ get(hashed, i - 1)) >> 32 = 0 OR (h ^ get(hashed, i + 1)) >> 32 = 0),
            h -> int(h & 4294967295)),
        i -> named_struct('triple', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'start', i)))
"""
_REPEATED_TRIPLE_STARTS = """
    sort_array(filter(
        suspects, (s, i) -> s.triple = get(suspects, i - 1).triple OR s.triple = get(suspects, i + 1).triple
    ).start)
"""


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a trimmed line fails, or null if it passes all of them."""
    n_chars = F.length(line)
    n_items = _count_matches(line, MENU_SEPARATOR) + 1
    has_phrase = F.exists(
        F.array(F.lower(line)),
        lambda lowered: _contains_any(lowered, rules.boilerplate_phrases),
    )
    failure_conditions = {
        "navigation": n_items
        >= F.greatest(F.lit(rules.min_menu_items), n_chars / rules.max_menu_item_chars),
        "boilerplate": (n_chars <= rules.max_notice_chars) & has_phrase,
        "symbols": _count_matches(line, SYMBOL) > rules.max_symbol_share * n_chars,
        "capitals": _count_matches(line, r"\p{Lu}")
        > rules.max_capital_share * n_chars + 1,
        "punctuation": ~(
            line.endswith(".")
            | line.endswith(":")
            | line.rlike(rf"{_TERMINAL_PUNCTUATION}(?![0-9A-Za-z])")
        ),
    }
    failed_rule = F.when(line == "", F.lit(None).cast("string"))
    for name, condition in failure_conditions.items():
        failed_rule = failed_rule.when(condition, name)
    return failed_rule


def _contains_any(text: Column, phrases: tuple[str, ...]) -> Column:
    return reduce(operator.or_, map(text.contains, phrases), F.lit(False))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_sum(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (total, n) -> total + n)"
