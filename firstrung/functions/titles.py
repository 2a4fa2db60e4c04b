"""Turn free-text job titles into comparable role names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    regexp_replace,
    replace,
    split,
    trim,
)

from firstrung.rules import SLOGANS

# White space is the codes 9-13 and 28-32; Java's own \s leaves out 28-31.
_SPACE = r"\t-\r\x1c-\x20"

ROLE_SEPARATOR = "/"


def _noise_patterns(slogans: Sequence[str]) -> list[tuple[str, str]]:
    """The kinds of noise in a title, each with its replacement, in the order they are removed."""
    any_slogan = "|".join(re.escape(slogan) for slogan in slogans) or "(?!)"
    agency_code = rf"[A-Z]{{1,5}}\d{{1,5}}[{_SPACE}]*-[{_SPACE}]*"
    ad_number = rf"\d+[{_SPACE}]*/[{_SPACE}]*"
    # The look-behind keeps the search linear in titles with long runs of dashes or spaces.
    loose_end = rf"(?<![-{_SPACE}])[-{_SPACE}]++\z"
    working_days = rf"(?i)\b\d++(?:\.\d++)?[{_SPACE}]*+days?\b"
    return [
        (r"\P{ASCII}+", " "),
        (r"\([^)\n]*+\)", " "),
        (r"\[[^\]\n]*+\]", " "),
        (rf"\A(?:{agency_code})?(?:{ad_number})?", ""),
        (r"#\w+", " "),
        (rf"\A\W++|{loose_end}", ""),
        (rf"(?i)\b(?:{any_slogan})\b", " "),
        (working_days, " "),
        (rf"[*|{_SPACE}]+", " "),
    ]


def capitalize_letter_runs(text: Column) -> Column:
    """Capitalise every run of letters in tab-free ASCII text: ``r&d`` becomes ``R&D``.

    ``initcap`` starts words only after a space, so a marked space is put before the other runs
    and taken out again. Unlike splitting into an array, this stays in generated code.
    """
    marker = "\t "
    marked = regexp_replace(text, "([^A-Za-z ])(?=[A-Za-z])", f"$1{marker}")
    return replace(initcap(marked), lit(marker), lit(""))


def normalized_title(title: Column, slogans: Sequence[str] = SLOGANS) -> Column:
    """The title without codes, brackets, hashtags, slogans and symbols; empty for a null title."""
    text = coalesce(title, lit(""))
    for pattern, replacement in _noise_patterns(slogans):
        text = regexp_replace(text, pattern, replacement)
    return capitalize_letter_runs(trim(text))


def split_title(title_clean: Column) -> Column:
    """The trimmed pieces of a normalised title, empty ones included."""
    return split(title_clean, f" ?{ROLE_SEPARATOR} ?")


def mentions_senior(piece: Column) -> Column:
    """Whether the piece holds "senior" in any case, even inside a longer word."""
    return piece.rlike("(?i)senior")


def is_role(piece: Column) -> Column:
    """Whether a title piece names a junior role: not senior, and only letters, spaces, & + -."""
    return piece.rlike(r"\A[A-Za-z &+-]+\z") & ~mentions_senior(piece)
