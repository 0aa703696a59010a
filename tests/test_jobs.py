"""Jobs on the smallest tables, checked against DuckDB SQL over the same files where SQL can state the result."""

import os

import pytest
from pyspark.sql import functions as F
from larkspur.oracle import compare, duckdb_rows
from larkspur.plans import accent, blobs, edits, patients

ORACLES = [
    (edits.edit_confusion_totals, edits.EDIT_CONFUSION_TOTALS_SQL),
    (edits.edit_fbeta_by_annotator, edits.EDIT_FBETA_BY_ANNOTATOR_SQL),
    (edits.annotator_agreement, edits.ANNOTATOR_AGREEMENT_SQL),
    (edits.edit_rating_value_counts, edits.EDIT_RATING_VALUE_COUNTS_SQL),
    (edits.edit_rating_percentiles, edits.EDIT_RATING_PERCENTILES_SQL),
    (edits.edit_rating_histogram, edits.EDIT_RATING_HISTOGRAM_SQL),
    (patients.patient_polynomial_features, patients.PATIENT_POLYNOMIAL_FEATURES_SQL),
    (patients.patient_train_test_split, patients.PATIENT_TRAIN_TEST_SPLIT_SQL),
    (accent.strip_diacritics, accent.STRIP_DIACRITICS_SQL),
    (accent.parse_variant_dictionary, accent.PARSE_VARIANT_DICTIONARY_SQL),
    (accent.corpus_variant_dictionary, accent.CORPUS_VARIANT_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_sql(spark, small, job, sql):
    df = job(spark, small)
    cols, rows = duckdb_rows(small, sql)
    assert cols == df.columns
    assert compare(df.collect(), rows) == []


def test_apply_marks_inverts_labelling(spark, small):
    restored = accent.apply_marks(spark, small)
    target = accent.strip_diacritics(spark, small).select("para_id", "target")
    assert restored.join(target, "para_id").where(F.col("restored") != F.col("target")).count() == 0
    assert restored.count() == target.count()


def test_gated_restoration_has_only_plain_or_listed_words(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    listed = {r["plain"]: set(r["variants"]) for r in accent.parse_variant_dictionary(spark, root).collect()}
    plain = {r["para_id"]: r["plain"] for r in accent.strip_diacritics(spark, root).collect()}
    rows = accent.restore_with_dictionary(spark, root, out=scratch).collect()
    changed = 0
    for r in rows:
        words, bare = r["restored"].split(), plain[r["para_id"]].split()
        assert len(words) == len(bare)
        assert all(w == b or w in listed.get(b, ()) for w, b in zip(words, bare, strict=True))
        changed += words != bare
    assert changed > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_documents_read_back_identically(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    want = {r["doc_id"]: r["content"] for r in accent.documents_of_test_split(spark, root).collect()}
    got = {r["doc_id"]: r["content"] for r in accent.write_restored_text(spark, root, out=os.path.join(scratch, "docs")).collect()}
    assert got == want
    assert folder != "odd" or len(want) > 0


def test_ridge_path_best_is_first_minimum(spark, small):
    rows = sorted(patients.patient_ridge_path(spark, small).collect())
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and len(rows) == 500
    assert best[0]["test_rmse"] == min(r["test_rmse"] for r in rows)


def test_degree_sweep_training_error_never_increases(spark, small):
    rows = sorted(patients.patient_degree_sweep(spark, small).collect())
    assert all(b["train_rmse"] <= a["train_rmse"] + 1e-6 for a, b in zip(rows, rows[1:]))


def test_clustering_recovers_known_centres(spark, data_dir):
    rows = blobs.blob_kmeans(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {(r["seeding"], r["centre"]) for r in rows} == {(s, c) for s in ("random", "kmeans++") for c in range(5)}
    for r in rows:
        assert r["distance"] == pytest.approx(sum((a - b) ** 2 for a, b in zip(r["known"], r["found"], strict=True)) ** 0.5)
        assert r["seeding"] == "random" or r["found_cost"] <= 1.05 * r["known_cost"]
    assert len({r["known_cost"] for r in rows}) == 1


def test_parity_search_picks_the_first_best_setting(spark, data_dir, scratch):
    from larkspur.plans import digits

    grid = sorted(digits.digit_parity_grid_search(spark, os.path.join(data_dir, "odd"), out=scratch).collect(),
                  key=lambda r: (r["degree"], r["c"]))
    assert [(r["degree"], r["c"]) for r in grid] == [(1, 0.01), (1, 1.0), (1, 100.0), (2, 0.01), (2, 1.0), (2, 100.0)]
    best = max(r["mean_accuracy"] for r in grid)
    chosen = [r for r in grid if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["mean_accuracy"] == best
    assert chosen[0] == next(r for r in grid if r["mean_accuracy"] == best)
    assert best >= 0.8
    assert spark.read.parquet(os.path.join(scratch, "model", "weights")).count() > 0
