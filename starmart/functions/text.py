"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._col import as_col

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def str_trim(c: "str | Column") -> Column:
    """Strip leading and trailing white space of every Unicode kind.

    Case and inner characters are kept; a blank value becomes '' and NULL
    stays NULL. Spark's plain ``trim`` only strips the ASCII space.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def str_normalize(c: "str | Column") -> Column:
    """Unicode upper case of the trimmed value; accents are kept."""
    return F.upper(str_trim(c))


def str_zero_pad(c: "str | Column", width: int = 5) -> Column:
    """Write an integer code in decimal, left-padded with '0' to ``width``.

    Longer values keep their first ``width`` characters. The input must be an
    integral column: a double would be written with a fraction.
    """
    return F.lpad(as_col(c).cast("string"), width, "0")


def str_display_label(c: "str | Column") -> Column:
    """Turn a snake_case code into a label: 'bed_bath_table' -> 'Bed Bath Table'.

    Underscores become spaces, then every space-separated word gets an upper
    case first letter and lower case other letters.
    """
    return F.initcap(F.translate(as_col(c), "_", " "))


def id_pack(c: "str | Column") -> Column:
    """The id as binary, for shuffles: lower-case hexadecimal digits take half their length.

    Any other text is kept as it is. Equal ids, and only these, have equal results;
    ``id_unpack`` gives the id back.
    """
    text = as_col(c)
    raw = F.unhex(text)
    return F.when(F.lower(F.hex(raw)) == text, F.concat(F.expr("X'01'"), raw)) \
        .otherwise(F.concat(F.expr("X'00'"), text.cast("binary")))


def id_unpack(c: "str | Column") -> Column:
    """The id that ``id_pack`` packed."""
    packed = as_col(c)
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.expr("X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def str_length(c: "str | Column") -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(as_col(c)).cast("bigint")
