"""Month states after each landing.  Landings and trips are made up for the test."""

import datetime as dt
import math

from ridelake.operators.history import monthly_totals_history
from tests.test_lake import DECLARED, DELIVERY, _trip


def test_totals_that_are_no_numbers_count_while_a_file_holds_them(spark):
    names = ["a_2023-05", "b_2023-05", "a_2023-05", "b_2023-05", "a_2023-05"]
    landings = [
        (i, "trip-landing-3f9a2c", f"yellow_tripdata/{name}.parquet", dt.datetime(2023, 6, i), 10) for i, name in enumerate(names, 1)
    ]
    trips = [
        _trip(1, 1, 10.0), _trip(1, 1, 10.0), _trip(1, 2, 20.0),
        _trip(2, 2, 20.0), _trip(2, 3, math.inf), _trip(2, 4, None),
        _trip(3, 5, math.nan),
        _trip(4, 2, 20.0),
    ]
    found = monthly_totals_history(spark.createDataFrame(landings, DELIVERY), [spark.createDataFrame(trips, DECLARED)])
    states = [(r.rides, r.media_total_mes) for r in found.orderBy("delivery_id").collect()]
    assert states[:2] == [(2, 15.0), (4, math.inf)]
    assert states[2][0] == 4 and math.isnan(states[2][1])
    assert states[3][0] == 2 and math.isnan(states[3][1])
    assert states[4] == (1, 20.0)
