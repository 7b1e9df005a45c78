"""Well-formedness of XML payloads.

Spark's XML reader is lenient (it accepts two root elements), so the check
runs the standard-library parser inside an Arrow-batched pandas UDF: one
parser call per value, no rows leave the executors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def is_well_formed(text: str | None) -> bool | None:
    """True when ``text`` is one XML document: a single root element, all
    elements closed and nested, quoted attributes, known entities. Leading
    and trailing whitespace and a prolog are allowed."""
    if text is None:
        return None
    from xml.parsers import expat

    parser = expat.ParserCreate()
    try:
        parser.Parse(text.strip(" \t\r\n"), True)
    except expat.ExpatError:
        return False
    return True


@F.pandas_udf(BooleanType())
def _well_formed(texts: pd.Series) -> pd.Series:
    return texts.map(is_well_formed)


def well_formed(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _well_formed(c)
