"""Column expressions for delimited text: splitting lines and trimming fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020 (controls and the plain space): the
# set a delimited-file loader strips from both ends of each field.
LOW_CHARACTERS = "".join(chr(code) for code in range(0x21))

TAB = "\t"


def trim_low(column: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020.

    Wider white space such as U+00A0 or U+3000 stays; null stays null.
    """
    return F.btrim(column, F.lit(LOW_CHARACTERS))


def split_fields(line: Column, separator: str = TAB) -> Column:
    """Split a line at every separator, then drop the empty pieces at its end.

    An empty line is one empty field; a line made only of separators has no
    fields at all.  Middle empty fields stay as empty strings.
    """
    quoted = f"\\Q{separator}\\E"
    if len(separator) == 1:
        stripped = F.rtrim(line, F.lit(separator))
    else:
        stripped = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return (
        F.when((F.length(stripped) == 0) & (F.length(line) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def field_count(line: Column, separator: str = TAB) -> Column:
    """Number of fields of a line, counted as :func:`split_fields` splits it."""
    return F.size(split_fields(line, separator))


def join_fields(columns: list[Column], separator: str = TAB) -> Column:
    """Join values with a separator, writing each null as the text ``null``.

    Values are not quoted or escaped, so every output line keeps one field
    per column.
    """
    return F.concat_ws(separator, *[F.coalesce(c.cast("string"), F.lit("null")) for c in columns])
