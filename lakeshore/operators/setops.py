"""Set operations on whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rejected_by_difference(all_rows: DataFrame, valid: DataFrame) -> DataFrame:
    """Rows of ``all_rows`` not in ``valid``, compared as whole rows with
    NULLs equal, duplicates removed (``EXCEPT DISTINCT``).  Catalyst plans
    it as a null-safe anti join after a distinct aggregation."""
    return all_rows.subtract(valid)
