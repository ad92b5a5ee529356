import datetime as dt
import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from tendero.plans import models as M


def test_forecast_starts_after_the_last_week_of_the_data(spark):
    # One category stopped selling early in these made-up weeks.
    monday = dt.date(2024, 1, 1)
    rows = [("on", monday + dt.timedelta(weeks=i), 10.0) for i in range(12)]
    rows += [("ended", monday + dt.timedelta(weeks=i), 10.0) for i in range(4)]
    fc = M.forecast_weekly_demand(spark.createDataFrame(rows, "category string, week date, units double"), horizon=2).collect()
    after = [monday + dt.timedelta(weeks=i) for i in (12, 13)]
    assert sorted((r.category, r.week) for r in fc) == [(c, w) for c in ("ended", "on") for w in after]
    assert max(r.forecast_units for r in fc if r.category == "ended") < 10
