"""Every library job runs on the small copy of the tables with nulls and repeated keys."""

import inspect
import os

import pytest

from monthcast.plans import runs

JOBS = [name for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", [j for j in JOBS if j != "brand_market_series"])
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(runs, name)(spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()


def test_strict_job_refuses_odd_tables(spark, odd_dir):
    from monthcast.plans.profile_job import ParseErrorsFound
    with pytest.raises(ParseErrorsFound):
        runs.brand_market_series(spark, odd_dir)
