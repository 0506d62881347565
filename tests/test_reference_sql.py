"""Every job with a ``<NAME>_SQL`` statement beside it must return the same bag of rows as that SQL.

The SQL runs in DuckDB over views of the same Parquet tables, an engine independent of Spark.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import marketlens.plans as plans_pkg
from tests.conftest import assert_same_bag, duck, rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"marketlens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), folder)
    df = job(spark, root)
    cols = df.columns
    assert_same_bag(rows_of_spark(df, cols), rows_of_duck(duck(root), sql, cols))
