"""Column expressions for revision records.

Every helper returns a JVM-side ``Column`` so that parsing stays inside whole-stage
code generation; nothing here runs Python per row.

A record is thirteen tagged lines. Line 0 is the header
``REVISION <article_id> <rev_id> <title> <yyyy-MM-ddTHH:mm:ssZ> <editor> [<editor_id>]``
and line 1 carries the categories after its ``CATEGORY`` tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of header tokens of a well-formed record (tag, ids, title, time, editor).
MIN_HEADER_TOKENS = 6

# Editor names of anonymous edits start with this prefix.
ANONYMOUS_PREFIX = "ip:"

# Upper edges of the edit-count bands; editors above the last edge fall in the open band.
ACTIVITY_BOUNDS = (5, 10, 15, 20, 25, 30)

_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_carriage_return(line: Column | str) -> Column:
    """The line without the carriage return of a CRLF line end."""
    text = _col(line)
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def without_leading_newlines(record: Column | str) -> Column:
    """The record without leading LF or CRLF line ends.

    Only the few records that start with a line end pay for the regular expression; the
    test is a byte comparison.
    """
    r = _col(record)
    return F.when(
        r.startswith("\n") | r.startswith("\r\n"), F.regexp_replace(r, "^(\r?\n)+", "")
    ).otherwise(r)


def first_lines(record: Column | str) -> tuple[Column, Column]:
    """Lines 0 and 1 of a record whose leading line ends are already removed.

    CRLF counts as LF. Only the bytes up to the second line end are scanned, so a record
    with a long comment or link list costs no more than a short one. Line 1 is NULL when
    the record has a single line.
    """
    rec = _col(record)
    two = F.substring_index(rec, "\n", 2)
    raw0 = F.substring_index(two, "\n", 1)
    ended0 = F.instr(two, "\n") > 0
    raw1 = F.substring_index(two, "\n", -1)
    ended1 = F.octet_length(two) < F.octet_length(rec)
    line0 = F.when(ended0, without_carriage_return(raw0)).otherwise(raw0)
    line1 = F.when(ended1, without_carriage_return(raw1)).when(ended0, raw1)
    return line0, line1


def record_lines(record: Column | str, limit: int = -1) -> Column:
    """The lines of a normalized record; with ``limit`` the last element keeps the rest."""
    return F.split(_col(record), "\n", limit)


def header_tokens(header: Column | str) -> Column:
    """Header tokens: trailing spaces removed, then split on single spaces (empties kept)."""
    return F.split(F.rtrim(_col(header)), " ")


def well_formed(tokens: Column | str) -> Column:
    """True when the header has enough tokens to name an editor."""
    return F.size(_col(tokens)) >= MIN_HEADER_TOKENS


def tag_tokens(line: Column | str) -> Column:
    """Tokens of a tagged line after its first token, empty tokens dropped, order kept.

    A missing line gives an empty array.
    """
    parts = F.split(F.coalesce(_col(line), F.lit("")), " ")
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.array_remove(rest, "")


def parse_timestamp(token: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC wall-clock ``timestamp_ntz``; NULL otherwise."""
    tok = _col(token)
    return F.when(tok.rlike(_TIMESTAMP_RE), tok.try_cast("timestamp_ntz"))


def parse_edit_date(token: Column | str) -> Column:
    """The calendar date written before the first ``T``; NULL when it is not ``yyyy-MM-dd``.

    The text is read directly, so the session time zone never shifts the day.
    """
    day = F.substring_index(_col(token), "T", 1)
    return F.when(day.rlike(_DATE_RE), F.try_to_date(day, "yyyy-MM-dd"))


def is_anonymous(editor: Column | str, prefix: str = ANONYMOUS_PREFIX) -> Column:
    return _col(editor).startswith(prefix)


def carries_needle(categories: Column | str, needle: str) -> Column:
    """True when some category contains ``needle`` as a case-sensitive substring.

    Categories hold no spaces, so for a needle without spaces the test runs on the
    space-joined categories, which stays in generated code; other needles test each
    category with a lambda.
    """
    cats = _col(categories)
    if needle == "":
        return F.size(cats) > 0
    if " " in needle:
        return F.exists(cats, lambda c: c.contains(needle))
    return F.array_join(cats, " ").contains(needle)


def band_labels(bounds: Sequence[int] = ACTIVITY_BOUNDS) -> list[str]:
    """Labels of the bands cut at ``bounds``: ``1-5``, ``6-10``, ..., ``31+``."""
    labels, low = [], 1
    for high in bounds:
        labels.append(f"{low}-{high}")
        low = high + 1
    labels.append(f"{low}+")
    return labels


def activity_band(n_edits: Column | str, bounds: Sequence[int] = ACTIVITY_BOUNDS) -> Column:
    """The band label of an edit count; band edges are inclusive."""
    n = _col(n_edits)
    labels = band_labels(bounds)
    expr = F.when(n <= bounds[0], F.lit(labels[0]))
    for high, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(n <= high, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
