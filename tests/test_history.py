"""Past states of the history and the import of plain files, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.plans import features, ingest
from panelcast.plans.common import Inputs
from panelcast.sources.history import histories_as_of
from panelcast.sources.tables import WEEKLY_SALES, MissingColumnError

D = dt.date.fromisoformat


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_training_sets_ignore_later_deliveries(spark):
    starts = [D("2012-02-03"), D("2012-05-04")]
    rows = [
        (1, 1, D("2012-01-06"), 10.0, False, at("2012-01-09 00:00:00")),
        # Restated just before and just at the first start, and again after the second.
        (1, 1, D("2012-01-06"), 11.0, False, at("2012-02-02 23:59:59")),
        (1, 1, D("2012-01-06"), 12.0, False, at("2012-02-03 00:00:00")),
        (1, 1, D("2012-01-06"), 13.0, False, at("2012-06-01 00:00:00")),
        # First delivered after the first start; on a start date; unusable rows.
        (1, 2, D("2012-01-13"), 20.0, True, at("2012-03-01 00:00:00")),
        (1, 2, D("2012-02-03"), 30.0, False, at("2012-02-06 00:00:00")),
        (1, 3, D("2012-01-13"), float("nan"), False, at("2012-01-16 00:00:00")),
        (1, 3, D("2012-01-14"), 5.0, False, at("2012-01-16 00:00:00")),
        (1, 4, D("2012-01-13"), 7.0, False, at("2012-01-16 00:00:00")),
        (1, 4, D("2012-01-13"), 8.0, False, at("2012-01-16 00:00:00")),
    ]
    want = [(starts[0], 1, 1, D("2012-01-06"), 11.0, False), (starts[0], 1, 4, D("2012-01-13"), 8.0, False),
            (starts[1], 1, 1, D("2012-01-06"), 12.0, False), (starts[1], 1, 2, D("2012-01-13"), 20.0, True),
            (starts[1], 1, 2, D("2012-02-03"), 30.0, False), (starts[1], 1, 4, D("2012-01-13"), 8.0, False)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = histories_as_of(spark.createDataFrame(rows + rows[:2], WEEKLY_SALES), starts)
            assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_import_plain_files(spark, tmp_path):
    files = {"weekly_sales": "Store,Dept,Date,Weekly_Sales,IsHoliday\r\n1,2,2010-02-05,24924.5,FALSE\r\n1,2,2010-02-05,NA,TRUE\r\n1,2,2010-02-05,,TRUE\r\n",
             "score_rows": "Store,Dept,Date,IsHoliday\n1,2,2012-11-02,FALSE\n",
             "store_weeks": "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday\n"
                            "1,2010-02-05,42.31,2.572,NA,NA,NA,NA,NA,211.09,8.106,FALSE\n",
             "store_info": "Store,Type,Size\r1,A,151315\r2, b ,NA\r"}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    day = D("2010-02-05")
    got = ingest.import_csv_dataset(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 2, day, 24924.5, False), (1, 2, day, None, True), (1, 2, day, None, True)]
    stores = spark.read.parquet(got.inputFiles()[0].rsplit("/", 2)[0] + "/store_info.parquet")
    assert sorted(map(tuple, stores.collect())) == [(1, "A", 151315), (2, " b ", None)]

    (tmp_path / "store_info.csv").write_text("Store,Type\n1,A\n")
    with pytest.raises(MissingColumnError):
        ingest.import_csv_dataset(spark, str(tmp_path))


def test_matrix_with_two_lags_has_no_markdowns(spark, odd):
    inp = Inputs(spark, odd)
    matrix = features.scoring_matrix(inp, features.feature_state(inp, inp.history), features.SEASONAL_LAGS, markdowns=False)
    columns = [c for c in matrix.columns if c not in ("Date", "scale")]
    assert len(columns) == 29 and "IsHoliday" in columns and "lag_104_missing" in columns
    assert not any(c.startswith(("MarkDown", "md_", "has_markdown")) for c in columns)
    assert matrix.count() == inp.score_rows.count()
