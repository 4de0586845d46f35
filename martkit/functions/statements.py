"""The pattern of an SQL statement: its text without comments, values and letter case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:"|\z)'
_PARTS = "|".join(
    [
        r"(?s)/\*.*?(?:\*/|\z)",
        r"--[^\n]*+",
        r"'[^']*+(?:''[^']*+)*+(?:'|\z)",
        _QUOTED,
        r"[\p{L}0-9_.]++",
        r"[^\p{L}0-9_.'\"/-]++",
        ".",
    ]
)
_LISTS = rf'{_QUOTED}|\?(?:\s*+,\s*+\?)*+|\s++|[^"?\s]++'
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def statement_pattern(text: Column) -> Column:
    """``text`` with each number, quoted string and list of them as ``?``, comments and
    runs of white space as one space, and A to Z in lower case.  Names in double quotes
    stay as they are; what is not closed reaches to the end.  NULL stays NULL.
    """

    def plain(part: Column) -> Column:
        return (
            F.when(part.startswith("/*") | part.startswith("--"), " ")
            .when(part.startswith("'") | part.rlike("^[0-9]"), "?")
            .when(part.startswith('"'), part)
            .otherwise(F.translate(part, _UPPER, _UPPER.lower()))
        )

    def short(part: Column) -> Column:
        return F.when(part.startswith("?"), "?").when(part.rlike(r"^\s"), " ").otherwise(part)

    parts = lambda whole, pattern: F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
    values = F.array_join(F.transform(parts(text, _PARTS), plain), "")
    return F.trim(F.array_join(F.transform(parts(values, _LISTS), short), ""))
