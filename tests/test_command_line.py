import pytest

from admart.__main__ import _jobs, job_parameters


def test_jobs_take_dates_from_the_command_line():
    jobs = _jobs()
    assert job_parameters(jobs["budget_pacing"], ["as_of=2025-03-31"]) == {"as_of": "2025-03-31"}
    assert job_parameters(jobs["processing_latency"], ["n=3"]) == {"n": 3}
    with pytest.raises(ValueError, match="takes none"):
        job_parameters(jobs["check_unique"], ["as_of=2025-03-31"])


def test_a_later_run_date_changes_a_campaigns_state(spark, data_dir):
    enriched = _jobs()["campaigns_enriched"]
    ended = lambda day: enriched(spark, f"{data_dir}/sf0.001", as_of=day).filter("has_ended").count()
    assert ended("2023-01-01") == 0 < ended("2030-01-01")
