"""Physical plan shapes that the jobs rely on for speed at scale."""

from __future__ import annotations

import contextlib
import io

from tripforge.plans import dataset_jobs as jobs


def executed_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_report_from_raw_prunes_columns(spark, sf_small):
    plan = executed_plan(jobs.feed_weekday_report(spark, sf_small))
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("pickup_zip", "dropoff_zip", "ingested_at", "trip_id"):
        assert unused not in scan
    assert "partial_count" in plan


def test_cleaning_is_one_stage_without_python(spark, sf_small):
    for job in (jobs.cleaned_feed, jobs.cleaned_typed_feed, jobs.enriched_feed, jobs.feed_quality_flags):
        plan = executed_plan(job(spark, sf_small))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_weekday_report_sorts_its_few_rows_without_a_range_shuffle(spark, sf_small):
    plan = executed_plan(jobs.clean_trips_weekday_report(spark, sf_small))
    assert "rangepartitioning" not in plan
    final = plan.index("SinglePartition") if "SinglePartition" in plan else plan.index("REPARTITION_BY_NUM")
    assert plan.index("partial_count") < final


def test_global_sort_ranges_on_weekday_and_position(spark, sf_small):
    plan = executed_plan(jobs.trips_sorted_by_weekday(spark, sf_small))
    assert "rangepartitioning(pickup_day_of_week" in plan
    assert "__input_position" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf_small):
    for job in (jobs.trips_by_pickup_zip, jobs.trips_by_zone_pair, jobs.feed_rejection_counts,
                jobs.feed_repeated_deliveries):
        plan = executed_plan(job(spark, sf_small))
        assert "partial_" in plan
