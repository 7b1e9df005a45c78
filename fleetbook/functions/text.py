"""Text keys, snapshot value formats and XML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# Equality that ignores letter case and trailing spaces but respects accents,
# the string comparison of the bookkeeping database.
NAME_COLLATION = "UTF8_LCASE_RTRIM"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def name_key(x) -> Column:
    """The text under the database's case-insensitive collation, for joins."""
    return F.collate(_c(x), NAME_COLLATION)


def name_match(left, right) -> Column:
    """Join condition for names equal under the database collation.

    The plain lower-cased, right-trimmed text is the equi-join key, so the
    planner can hash or broadcast on it; the collated equality on top keeps
    the exact semantics."""
    a, b = _c(left), _c(right)
    # Wrapped so that it stays a residual condition rather than a second join key.
    exact = F.coalesce(name_key(a) == name_key(b), F.lit(False))
    return (F.lower(F.rtrim(a)) == F.lower(F.rtrim(b))) & exact


def folded(x) -> Column:
    """Trimmed and lower-cased text, for grouping equal names."""
    return F.lower(F.trim(_c(x)))


def timestamp_text(x) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with fractional seconds only when non-zero."""
    ts = _c(x)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    # The trailing-zero strip only runs for the rare non-zero fraction.
    return F.when(micros == "000000", base).otherwise(
        F.concat(base, F.lit("."), F.regexp_replace(micros, "0+$", "")))


def value_text(x, data_type: DataType) -> Column:
    """A column value as snapshot text: timestamps as above, dates ISO,
    decimals with all their scale digits, everything else as cast to string."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return timestamp_text(x)
    if isinstance(data_type, DateType):
        return F.date_format(_c(x), "yyyy-MM-dd")
    return _c(x).cast("string")


def xml_escape(x, breaks: bool = False) -> Column:
    """Escape ``& < > "`` as entities for an attribute value; with ``breaks``
    tabs and line breaks too, which a parser would otherwise read as spaces."""
    c = _c(x)
    signs = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]
    for raw, entity in signs + ([("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")] if breaks else []):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def json_ready(df, columns=None):
    """Columns with timestamps turned into snapshot text, so that ``to_json``
    and the JSON writer print them in the snapshot format."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    out = []
    for n in names:
        t = fields[n]
        if isinstance(t, (TimestampNTZType, TimestampType)):
            out.append(timestamp_text(n).alias(n))
        else:
            out.append(F.col(n))
    return df.select(*out)
