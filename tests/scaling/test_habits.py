from docklake.models import forecast
from docklake.operators import joins
from docklake.sources.scratch import materialize
from tests.builders import registry_table, status_table
from tests.scaling.measures import history, count_shuffled_rows


def test_seasonal_profiles_are_shuffled_as_one_row_per_station(
    spark, settings, tmp_path
):
    settings({joins.BROADCAST_LIMIT_SETTING: "1"})
    status_df = status_table(spark, history(10, 2 * 48))
    registry_df = registry_table(spark, town="UTC")
    model = forecast.StockForecast(spark, str(tmp_path))
    model.fit(materialize(forecast.build_examples(status_df, registry_df)))
    assert (
        count_shuffled_rows(
            model.score(
                materialize(forecast.build_forecast_inputs(status_df, registry_df))
            )
        )
        == 10 + 10
    )
