"""Every query with reference SQL returns exactly the reference rows.

The odd tables carry NULLs, repeated rows and repeated keys; sf0.01 is a
regular sample. Doubles are compared to nine significant digits.
"""

from __future__ import annotations

import pytest

from reviewlens.plans import queries as batch
from reviewlens.plans.reference_sql import REFERENCE_SQL
from reviewlens.streaming import queries as streaming
from reviewlens.testing import duckdb_rows, first_difference, spark_rows


def _query(name: str):
    return getattr(batch, name, None) or getattr(streaming, name)


def _check(spark, folder: str, name: str) -> None:
    df = _query(name)(spark, folder)
    columns, expected = duckdb_rows(REFERENCE_SQL[name], folder)
    assert df.columns == columns
    difference = first_difference(spark_rows(df), expected)
    assert difference is None, difference


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
