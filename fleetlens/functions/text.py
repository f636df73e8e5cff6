"""Expressions that read the layout of service-report text, row by row on the executors.

Lines end at LF and a trailing CR is dropped. Everything here is built from Spark's
string, regex and higher-order array functions, so parsing a report never leaves the JVM
and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trailer labels that close a section.
TRAILER_LABELS = (
    "Total Service Time",
    "Next Scheduled Maintenance",
    "Warranty Status",
    "Technician Signature",
    "Report Filed",
)
HEADING_PATTERN = r"^[A-Z0-9 /&-]+:$"
TRAILER_PATTERN = "^(" + "|".join(TRAILER_LABELS) + "):"



def labelled_value(content: Column, label: str) -> Column:
    """Text after ``label:`` on the first line that starts with it, trimmed; null if absent or empty."""
    pattern = "(?m)^" + label.replace(" ", "\\ ") + ":([^\\n]*)$"
    # UNIX_LINES mode makes LF the only line terminator, as the report layout defines.
    raw = F.regexp_extract(content, "(?d)" + pattern, 1)
    value = F.trim(F.regexp_replace(raw, "\r$", ""))
    found = F.regexp_like(content, F.lit("(?d)" + pattern))
    return F.when(found & (value != ""), value)


def first_date(value: Column) -> Column:
    """First yyyy-MM-dd in the text if it is a real date, else null."""
    text = F.regexp_extract(value, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def first_timestamp(value: Column) -> Column:
    """First yyyy-MM-dd HH:mm:ss in the text if it is a real time, else null."""
    text = F.regexp_extract(value, r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    return F.when(text != "", text.try_cast("timestamp_ntz"))


def first_number(value: Column) -> Column:
    """First decimal number in the text."""
    text = F.regexp_extract(value, r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(text != "", text.try_cast("double"))


def _strip_blank_lines(body: Column) -> Column:
    """Drop leading and trailing blank lines; a body of only blank lines becomes empty."""
    lead = F.regexp_replace(body, r"^(?:[^\S\n]*\n)+", "")
    trail = F.regexp_replace(lead, r"(?:\n[^\S\n]*)+\z", "")
    return F.when(F.regexp_like(body, F.lit(r"^\s*\z")), F.lit("")).otherwise(trail)


HEADING_LINE = r"[A-Z0-9 /&-]+: *\r?"
TRAILER_LINE = r"(?:" + "|".join(TRAILER_LABELS) + r"):"


def sections(content: Column) -> Column:
    """Array of structs (position, section, body), one per heading, in order.

    A heading is a line that, without its trailing CR and spaces, is upper-case letters,
    digits, spaces, hyphens, slashes or ampersands ending in a colon. A body runs to the
    next heading, trailer line or the end; leading and trailing blank lines are dropped.
    The text is split once just before each heading line, and each piece is cut at its
    first trailer line, so the work is linear in the length of the report.
    """
    pieces = F.split(F.coalesce(content, F.lit("")), r"(?dm)(?=^" + HEADING_LINE + r"$)")
    headed = F.filter(pieces, lambda p: F.regexp_like(p, F.lit(r"(?d)\A" + HEADING_LINE + r"(?:\n|\z)")))

    def section(piece: Column, k: Column) -> Column:
        first_line = F.regexp_replace(F.substring_index(piece, "\n", 1), "\r$", "")
        rest = F.when(F.instr(piece, "\n") > 0, F.substring(piece, F.instr(piece, "\n") + 1, 1 << 30)).otherwise(F.lit(""))
        before_trailer = F.regexp_replace(rest, r"(?dms)^" + TRAILER_LINE + r".*\z", "")
        without_cr = F.regexp_replace(before_trailer, r"\r(?=\n|\z)", "")
        return F.struct(
            (k + 1).cast("int").alias("position"),
            F.substring_index(F.rtrim(first_line), ":", 1).alias("section"),
            _strip_blank_lines(without_cr).alias("body"),
        )

    return F.transform(headed, section)


def with_sections(df: DataFrame, content: str = "content", name: str = "sections") -> DataFrame:
    """Add the :func:`sections` array of a report column."""
    return df.withColumn(name, sections(F.col(content)))


def normalised(text: Column) -> Column:
    """Lower-cased, with every run of white space (line breaks included) turned into one space."""
    return F.regexp_replace(F.lower(text), r"\s+", " ")
