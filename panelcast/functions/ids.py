"""Identifier columns: submission ids and series ids, and parsing them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _require(c: Column, name: str) -> Column:
    # concat_ws skips NULLs, which would build a shorter, wrong id.
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {name} in an id"))).otherwise(c)


def series_id(store="Store", dept="Dept") -> Column:
    """``Store_Dept`` in plain decimal, e.g. ``1_2``."""
    return F.concat_ws("_", _require(_c(store).cast("string"), "Store"),
                       _require(_c(dept).cast("string"), "Dept"))


def submission_id(store="Store", dept="Dept", date="Date") -> Column:
    """``Store_Dept_YYYY-MM-DD``, e.g. ``1_2_2011-11-18``."""
    return F.concat_ws("_", series_id(store, dept),
                       _require(F.date_format(_c(date), "yyyy-MM-dd"), "Date"))


def store_of(series="unique_id") -> Column:
    return F.split(_c(series), "_", 2).getItem(0).cast("bigint")


def dept_of(series="unique_id") -> Column:
    return F.split(_c(series), "_", 2).getItem(1).cast("int")
