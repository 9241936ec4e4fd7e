from threading import Barrier

from pyspark.sql.functions import col

from docklake.jobs import ingest
from docklake.operators import admission
from docklake.schemas import INFORMATION, STATUS
from docklake.sources.lake import Lake
from tests.builders import at, payload_table, registry_table, run, values


def test_loading_many_systems_avoids_large_isin_lists(spark, tmp_path, monkeypatch):
    system_keys = sorted(["", 'é "\\', *map(str, range(300))])
    rows = [
        row
        for key in [*system_keys, "unregistered"]
        for row in run(at(), 1, key, **{STATUS: "{}", INFORMATION: "{}"})
    ]
    column_class = type(col("system_key"))
    original_isin, isin_sizes = column_class.isin, []

    def spy_isin(self, *args):
        isin_sizes.append(len(args[0] if args and isinstance(args[0], list) else args))
        return original_isin(self, *args)

    monkeypatch.setattr(column_class, "isin", spy_isin)
    lake = Lake(spark, str(tmp_path))
    ingest.load(
        lake,
        payload_table(spark, rows),
        registry_table(spark, **dict.fromkeys(system_keys)),
    )
    assert values(ingest.summarize_runs(lake), "system_key", "failed_step") == [
        (key, None) for key in system_keys
    ]
    assert max(isin_sizes) < 10


def test_lake_file_listing_runs_concurrently_with_parsing(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=60)
    original_examine = admission.examine

    class BlockingLake(Lake):
        def read(self, table, *args, **kwargs):
            if table == STATUS:
                barrier.wait()
            return super().read(table, *args, **kwargs)

    def examine_after_barrier(payloads_df):
        barrier.wait()
        return original_examine(payloads_df)

    monkeypatch.setattr(admission, "examine", examine_after_barrier)
    lake = BlockingLake(spark, str(tmp_path))
    assert (
        ingest.load(
            lake, payload_table(spark, run(at(), 1)), registry_table(spark, town=None)
        ).status_rows
        == 1
    )
