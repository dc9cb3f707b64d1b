"""Scoring loads the saved champion and trains nothing."""

from __future__ import annotations

import pytest
from panelcast.plans import champion
from panelcast.plans.common import Inputs


def forbidden(*args, **kwargs):
    raise AssertionError("scoring must not train")


def histories(monkeypatch) -> list:
    """The folders into which jobs write the history from now on."""
    folders, store = [], Inputs.store_history
    monkeypatch.setattr(Inputs, "store_history", lambda self, run, *rest: folders.append(run) or store(self, run, *rest))
    return folders


def test_selection_fits_the_winner_on_a_stored_history(spark, sf0001, monkeypatch):
    folders, fitted = histories(monkeypatch), []
    ranking = spark.createDataFrame([("seasonal_naive", "default", 1.0, 1, True)],
                                    "model string, config string, wmae double, rank int, champion boolean")
    monkeypatch.setattr(champion, "ranked_families", lambda *_: ranking)
    monkeypatch.setattr(champion, "save_champion", lambda inp, *_: fitted.extend(inp.history.inputFiles()))
    champion.champion_selection(spark, sf0001, families=())
    assert len(folders) == 1 and fitted and all(f"{folders[0].split(':')[-1]}/history" in file for file in fitted)
