from docklake.operators import trips
from tests.builders import info_row, info_table, north, status_table, values
from tests.comparison import assert_same_rows
from tests.scaling.measures import history


def test_scaling_factors_are_sent_once_per_tile_and_flows_are_independent_of_tile_size(
    spark, monkeypatch
):
    status_df = status_table(spark, history(20, 9))
    info_df = info_table(spark, [info_row(str(i), **north(i**2)) for i in range(20)])
    sent_factor_counts = []
    original_rescale = trips._rescale

    def rescale_spy(stations, partners, partitions):
        sent_factor_counts.append(sum(map(len, values(partners, "partner_tiles"))))
        return original_rescale(stations, partners, partitions)

    with monkeypatch.context() as patched:
        patched.setattr(trips, "_rescale", rescale_spy)
        single_tile_flows = trips.flow_matrix(status_df, info_df, sweeps=2).toArrow()
    assert single_tile_flows.num_rows == 20 * 19
    assert max(sent_factor_counts) <= 2 * 20
    monkeypatch.setattr(trips, "STATIONS_PER_TILE", 3)
    assert_same_rows(trips.flow_matrix(status_df, info_df, sweeps=2), single_tile_flows)
