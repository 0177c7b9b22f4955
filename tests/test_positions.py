"""Test that selecting rows by file and row position avoids shuffling response bodies."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from tierlens.operators.collection import Grid
from tierlens.operators.fetches import extract_new_replays
from tierlens.plans.collect import collect_replays
from tierlens.queries.corpus import create_store


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    """Return a DataFrame backed by three Parquet files of two blocks each."""
    spark.range(0, 150_000, 1, 3).write.parquet(
        path := f"{tmp_path_factory.mktemp('numbers')}/a table"
    )
    return spark.read.parquet(path)


def test_bodies_are_not_shuffled_when_broadcast_is_disabled(
    odd, as_if_large, monkeypatch, capsys
):
    def with_explain(action, get_df):
        return lambda self, *args, **kwargs: get_df(self).explain(
            "formatted"
        ) or action(self, *args, **kwargs)

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_explain(DataFrame.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_explain(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    store = create_store(odd)
    fetches = odd["replay_fetches"]
    extract_new_replays(fetches.union(fetches), odd["replays"]).explain("formatted")
    collect_replays(odd["search_pages"], fetches, store, Grid())
    assert store.merge(fetches) == 2

    plans = capsys.readouterr().out
    exchange_inputs = re.findall(r"^\(\d+\) \w*Exchange\nInput.*", plans, re.MULTILINE)
    assert "body#" in plans and exchange_inputs
    assert not [
        columns for columns in exchange_inputs if re.search("body#|blue#", columns)
    ]
