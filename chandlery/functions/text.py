"""Column expressions for raw CSV text and value shapes.

Values of the export are tested by shape with anchored regular expressions
over ASCII digits, never by casting alone: Spark's casts trim spaces and
accept forms (``+1``, ``1e3``, ``yes``) the export's type rules reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# While a quoted line is split, a comma between fields is a NUL and a 1, and a NUL of the text is one and a 0.
_NUL, _KEPT_NUL, _FIELD_END = "\u0000", "\u00000", "\u00001"

# Value shapes of the type rules.
BOOLEAN_WORDS = ("true", "false")
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_SHAPE = r"^-?[0-9]+$"
NUMBER_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"
DECIMAL_POINT_SHAPE = r"^-?[0-9]+\.[0-9]+$"


def split_csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split on commas outside double quotes; quotes
    enclosing a field are removed and a doubled quote inside becomes one. An
    unquoted empty field is null, a quoted empty field an empty string.
    Lines without a quote take the plain split. Others are cut at every quote:
    only the pieces at even places lie outside quotes, so only their commas end
    a field. The work grows with the line's length, whatever it holds."""
    pieces = F.transform(
        F.split(F.replace(line, F.lit(_NUL), F.lit(_KEPT_NUL)), '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_FIELD_END))).otherwise(piece),
    )
    raw = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.transform(
            F.split(F.array_join(pieces, '"'), _FIELD_END, -1), lambda f: F.replace(f, F.lit(_KEPT_NUL), F.lit(_NUL))
        )
    )

    return F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        )
        .otherwise(f),
    )


def is_blank(value: Column) -> Column:
    """Null, empty or whitespace only."""
    return value.isNull() | value.rlike(r"^\s*$")


def strip(value: Column) -> Column:
    """Remove surrounding whitespace (tabs included, unlike ``trim``)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def contains_any(text: Column, words) -> Column:
    """Case-insensitive substring test against a list of words."""
    low = F.lower(text)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w)
    return out
