"""Typed CSV reads, first-available sources, materialization, column selection and basket encoding."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T
from sluice.operators.relational import star
from sluice.operators.stats import nunique


def test_star_and_nunique(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", "x")], "ID int, v string, w string")
    assert star(df, ["id"], prefix="p_").columns == ["p_v", "p_w"]
    assert tuple(nunique(df, ["v", "w"]).first()) == (1, 1)
