from docklake.operators import proximity
from tests.builders import info_row, info_table, north, values
from tests.scaling.measures import get_final_plan


def test_clustering_does_not_broadcast_stations_or_grid_cells(spark, monkeypatch):
    captured_dfs = []
    original_materialize = proximity.materialize
    monkeypatch.setattr(
        proximity,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    station_chain = [info_row(str(i), **north(499 * i)) for i in range(20)]
    clusters_df = proximity.cluster_service_areas(
        info_table(spark, [*station_chain, info_row("apart", **north(-501))])
    )
    assert values(clusters_df, "cluster_size") == [1] + [20] * 20
    assert not any(
        "BroadcastHashJoin Inner" in get_final_plan(df)
        for df in [*captured_dfs, clusters_df]
    )
