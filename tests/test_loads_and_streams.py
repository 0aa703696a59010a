"""What loads leave behind when they are repeated, and streams that stop and resume."""

import pandas as pd
import pytest

from larkspur.plans import accent, edits, patients


@pytest.mark.parametrize("job,key", [(edits.ingest_edit_ratings, "rating_id"), (patients.patient_feature_table, "measure_id")])
def test_repeated_loads_quarantine_each_row_once(spark, small, scratch, job, key):
    job(spark, small, out=scratch)
    once = sorted(r[key] for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    job(spark, small, out=scratch)
    assert sorted(r[key] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == once


def test_dictionary_is_stored(spark, small, scratch):
    rows = accent.parse_variant_dictionary(spark, small, out=scratch)
    stored = spark.read.parquet(f"{scratch}/dictionary")
    assert stored.count() == rows.count() > 0
    assert stored.select("plain").distinct().count() == stored.count()
