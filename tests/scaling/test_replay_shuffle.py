from docklake.jobs import ingest, repairs
from docklake.operators import joins
from docklake.schemas import REPAIR_SCHEMA, STATUS
from docklake.sources.lake import Lake
from docklake.sources.scratch import materialize
from tests.builders import (
    ABSENT,
    at,
    payload,
    payload_table,
    registry_table,
    run,
    station_body,
    table,
)
from tests.scaling.measures import count_shuffled_rows


def test_successful_run_payloads_are_not_shuffled_when_runs_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, settings
):
    valid_rows = [row for minute in range(1, 100) for row in run(at(minute), minute)]
    payloads_df = payload_table(spark, valid_rows + run(at(), station_status=ABSENT))
    lake = Lake(spark, str(tmp_path))
    ingest.load(lake, payloads_df, registry_table(spark, town=None))
    repair_row = payload(
        STATUS, station_body({"station_id": "a"}, tick=100), repaired_ts=at(days=1)
    )
    shuffled_row_counts = []

    def spy_materialize(df, folder):
        if "fetch_error" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, folder)

    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    monkeypatch.setattr(repairs, "materialize", spy_materialize)
    result = repairs.replay(
        lake, payloads_df, table(spark, REPAIR_SCHEMA, [repair_row])
    )
    assert (result.loaded.status_rows, result.open_failures) == (1, 0)
    assert shuffled_row_counts[0] < len(valid_rows) / 10
