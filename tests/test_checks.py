import json

import pytest

from docklake.jobs import checks
from docklake.sources.reports import ReportStore
from tests.builders import at, read_data_files, status_row, status_table, values


def check(spark, reports_dir, rows, as_of):
    result = checks.check_status(status_table(spark, rows), str(reports_dir), as_of)
    return result.passed, {
        name: rest
        for name, *rest in values(result.findings, "name", "observed", "passed")
    }


@pytest.mark.parametrize(
    ("as_of", "age", "fresh"),
    [(at(120, seconds=59), 120, True), (at(121), 121, False), (at(-5), -5, True)],
)
def test_freshness_counts_minute_boundaries_and_only_warns(
    spark, tmp_path, as_of, age, fresh
):
    passed, findings = check(spark, tmp_path, [status_row(at(seconds=59))], as_of)
    assert findings["raw_freshness"] == [age, fresh]
    assert passed


def test_duplicate_keys_and_null_ids_fail_checks_and_report_is_still_written(
    spark, tmp_path
):
    rows = [status_row(at())] * 3 + [
        status_row(at(minute), station=None, feed_last_updated=None)
        for minute in (0, 1)
    ]
    passed, findings = check(spark, tmp_path, rows, at(1))
    assert not passed
    assert (
        findings["status_grain_unique"] == findings["station_id_not_null"] == [2, False]
    )

    ((path, text),) = read_data_files(tmp_path).items()
    report = json.loads(text)
    assert path.parent.name == "report=20260302T000100Z"
    assert (report["generated_at"], report["passed"]) == (
        "2026-03-02T00:01:00.000000+00:00",
        False,
    )
    assert [entry["position"] for entry in report["checks"]] == [1, 2, 3, 4, 5]


def test_missing_lake_fails_only_the_not_empty_check(spark, tmp_path):
    result = checks.check_lake(
        spark, str(tmp_path / "absent"), str(tmp_path / "reports")
    )
    assert not result.passed
    assert values(result.findings, "name", "observed") == [("status_not_empty", 0)]


def test_latest_report_is_selected_by_timestamp_and_rerun_supersedes_without_overwriting(
    spark, tmp_path
):
    store = ReportStore(spark, str(tmp_path))
    assert store.latest_json() is None
    check(spark, tmp_path, [], at(60))
    files_before = read_data_files(tmp_path)
    check(spark, tmp_path, [status_row(at())], at(60))
    check(spark, tmp_path, [], at(30))
    assert files_before.items() < read_data_files(tmp_path).items()
    assert values(store.history(), "generated_at", "passed") == [
        (at(30), False),
        (at(60), True),
    ]
    assert values(store.latest(), "generated_at", "passed") == [(at(60), True)]


def test_failing_system_fails_overall_result_but_not_other_systems(spark):
    rows = [
        status_row(at(200), station=None, system="broken"),
        status_row(at(), system="stale"),
    ]
    result = checks.check_systems(status_table(spark, rows), at(200))
    assert not result.passed
    assert values(result.findings, "system_key", "failed_checks", "passed") == [
        (None, "station_id_not_null", False),
        ("broken", "station_id_not_null", False),
        ("stale", "raw_freshness", True),
    ]
