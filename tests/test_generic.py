"""The general operators with caller functions reproduce the dedicated plans."""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pulsefold.plans import text, userfolds, windows
from sequential_fold import rows_to_state


def test_fold_by_key_equals_windowed_health(spark, odd_dir):
    got = {(r["component_id"], r["window_start"]): rows_to_state(r) for r in userfolds.windowed_health_by_fold(spark, odd_dir).collect()}
    expect = {(r["component_id"], r["window_start"]): rows_to_state(r) for r in windows.windowed_health(spark, odd_dir).collect()}
    assert got == expect


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
