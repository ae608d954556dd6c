"""The command line lists every job that takes (spark, landing_dir)."""

from __future__ import annotations

from brewline.__main__ import jobs


def test_every_listed_job_takes_spark_and_a_landing_folder():
    import inspect

    found = jobs()
    assert len(found) >= 80
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "landing_dir"]
