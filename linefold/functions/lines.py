"""Column expressions for raw feed lines.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so the work stays in the JVM and inside whole-stage codegen.

A delivered line is meant to hold one ``index_code,ticker`` pair.  The
validation rule:

* strip one leading U+FEFF, then leading and trailing space, TAB and CR;
* nothing left: ``blank``;
* three ASCII digits, optional spaces, a comma, optional spaces, 1 to 5 ASCII
  letters optionally followed by ``.`` and one ASCII letter, nothing more:
  ``valid`` when the digits are a known index code, else ``unknown_index``;
* anything else: ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line statuses, in the order reports list them.
VALID = "valid"
BLANK = "blank"
MALFORMED = "malformed"
UNKNOWN_INDEX = "unknown_index"
STATUSES = (VALID, BLANK, MALFORMED, UNKNOWN_INDEX)

# The well-formed pair: three ASCII digits, spaces, comma, spaces, ticker.
# \z, not $, so that a trailing U+2028 or U+0085 is not taken as the end.
PAIR_PATTERN = r"^([0-9]{3}) *, *([A-Za-z]{1,5}(?:\.[A-Za-z])?)\z"
# Leading byte-order mark, then the outer characters that stripping removes.
BOM_PATTERN = "^\ufeff"
OUTER_BLANKS_PATTERN = r"^[ \t\r]+|[ \t\r]+\z"
# The byte-order mark and the characters stripped from both ends of a line.
BOM = "\ufeff"
OUTER_BLANKS = " \t\r"
# Longer than any line (substring length argument).
MAX_LINE = 2 ** 31 - 1


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_line(line: Column | str) -> Column:
    """The line without one leading BOM and without outer space, TAB, CR."""
    c = col_(line)
    no_bom = F.when(c.startswith(BOM), F.substring(c, 2, MAX_LINE)).otherwise(c)
    return F.btrim(no_bom, F.lit(OUTER_BLANKS))


def pair_parts_unchecked(stripped: Column | str) -> tuple[Column, Column]:
    """(digits, upper-cased ticker) of a stripped line known to be well formed."""
    s = col_(stripped)
    return F.substring(s, 1, 3), F.upper(F.ltrim(F.substring_index(s, ",", -1)))


def is_well_formed(stripped: Column | str) -> Column:
    return col_(stripped).rlike(PAIR_PATTERN)


def pair_parts(stripped: Column | str) -> tuple[Column, Column]:
    """(index digits, upper-cased ticker) of a well-formed stripped line.

    Both are NULL when the line does not have the pair form.
    """
    # A well-formed line starts with the three digits and has one comma,
    # followed by optional spaces and the ticker.
    well_formed = is_well_formed(stripped)
    code, ticker = pair_parts_unchecked(stripped)
    return (F.when(well_formed, code), F.when(well_formed, ticker))


def line_status(stripped: Column | str, code: Column | str,
                code_known: Column | str) -> Column:
    """Status of a line from its stripped text, parsed code and code lookup."""
    s, c, k = col_(stripped), col_(code), col_(code_known)
    return (F.when(s == F.lit(""), F.lit(BLANK))
            .when(c.isNull(), F.lit(MALFORMED))
            .when(k, F.lit(VALID))
            .otherwise(F.lit(UNKNOWN_INDEX)))


def first_comma_split(line: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after or NULL).

    Nothing is trimmed; a line without the separator gives the whole line and
    a NULL member; the member may be empty or hold further separators.  The
    separator is matched literally, never as a pattern.
    """
    s = col_(line)
    pos = F.instr(s, sep)
    group_id = F.when(pos > 0, F.substring(s, F.lit(1), pos - 1)).otherwise(s)
    member = F.when(pos > 0, F.substring(s, pos + F.lit(len(sep)), F.length(s)))
    return group_id, member


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.element_at(F.split(col_(path), "/"), -1)


def is_visible_path(path: Column | str) -> Column:
    """True unless the file name starts with '.' or '_' (hidden or marker)."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


MICROS_PER_DAY = 86_400 * 1_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
