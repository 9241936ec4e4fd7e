from docklake.jobs import ingest
from docklake.operators import admission, joins
from docklake.sources.lake import Lake
from tests.builders import at, payload_table, registry_table, run


def test_late_run_does_not_reparse_its_day_when_runs_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, settings
):
    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    original_examine = admission.examine
    parsed_counts = []
    late_rows = [row | {"landed_ts": at(days=1)} for row in run(at(30), 99)]
    payloads_df = payload_table(
        spark,
        [row for minute in range(5) for row in run(at(minute), minute + 1)] + late_rows,
    )

    def spy_examine(pending_df):
        parsed_counts.append(pending_df.count())
        return original_examine(pending_df)

    monkeypatch.setattr(admission, "examine", spy_examine)
    lake = Lake(spark, str(tmp_path))
    registry_df = registry_table(spark, town=None)
    load_results = ingest.backfill_by_day(
        lake, payloads_df, registry_df, ingest.build_load_schedule(payloads_df)
    )
    assert [result.status_rows for result in load_results.values()] == [5, 1]
    assert parsed_counts == [15, 3]
