"""Each job with a reference statement returns exactly what DuckDB computes.

The statements live beside the jobs (``panelcast/plans/<job>.sql``).  Runs on
the smallest scale and on the copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from panelcast.plans import (baseline, calendar, enrichment, features, hierarchy, ingest, profiles,
                             scoring, series)
from panelcast.plans.common import reference_sql, reference_sql_names

from .oracle import assert_same

MODULES = (baseline, calendar, enrichment, features, hierarchy, ingest, profiles, scoring, series)


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_small(spark, sf0001, name):
    assert_same(job(name)(spark, sf0001), sf0001, reference_sql(name))


ODD = ["ingest_sales_history", "seasonal_naive_year_back", "seasonal_naive_fold_wmae",
       "duplicate_cells", "ingest_scoring_rows", "prepare_store_covariates",
       "imputed_series_statistics", "top_down_allocation", "training_windows",
       "point_in_time_training_sets", "multi_lag_features",
       "scale_histogram", "grid_seasonal_naive_forecast", "window_patches"]
