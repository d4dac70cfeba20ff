"""Scalar column expressions over lineages.

Every helper returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbory.constants import CYCLE, ROOTED, UNDEF_STATUS, UNDEFINED


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lineage_status(lineage) -> Column:
    """'cycle' for a null lineage, 'undefined' when it starts with the
    unknown-ancestry sentinel, otherwise 'rooted'."""
    lin = _col(lineage)
    return (F.when(lin.isNull(), F.lit(CYCLE))
            .when(F.get(lin, 0) == F.lit(UNDEFINED), F.lit(UNDEF_STATUS))
            .otherwise(F.lit(ROOTED)))


def lineage_depth(lineage) -> Column:
    """Number of elements of the lineage, the sentinel included; null for a
    null lineage."""
    lin = _col(lineage)
    return F.when(lin.isNotNull(), F.size(lin)).cast("int")


def lineage_path(lineage) -> Column:
    """The lineage as one slash-separated string, top first; '' for []."""
    return F.array_join(_col(lineage), "/")


def format_lineage_line(id_col, lineage) -> Column:
    """The console rendering ``ID <id> has parents [<a>, <b>]``; a null
    lineage renders as ``null`` without brackets."""
    lin = _col(lineage)
    body = F.when(lin.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(lin, ", "), F.lit("]")))
    return F.concat(F.lit("ID "), _col(id_col), F.lit(" has parents "), body)
