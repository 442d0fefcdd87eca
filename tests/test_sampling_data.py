"""Laws of the stratified split and folds on the shipped tables."""

import os
from collections import Counter

import pytest

from lakeforge.plans import model_jobs


@pytest.fixture
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_split_and_folds_follow_their_counts(spark, folder):
    quotas = {r.label: r for r in model_jobs.split_quotas(spark, folder).collect()}
    split = model_jobs.stratified_holdout_split(spark, folder).collect()
    assert len({r.row_id for r in split}) == len(split) == sum(q.n_rows for q in quotas.values())
    tests = Counter(r.label for r in split if r.is_test)
    assert {k: tests.get(k, 0) for k in quotas} == {k: q.n_test for k, q in quotas.items()}
    again = {r.row_id: r.is_test for r in model_jobs.stratified_holdout_split(spark, folder).collect()}
    assert again == {r.row_id: r.is_test for r in split}
    folds = model_jobs.stratified_folds(spark, folder).collect()
    per = Counter((r.label, r.fold) for r in folds)
    expected = {(r.label, r.fold): r.n_rows
                for r in model_jobs.fold_class_counts(spark, folder).collect()}
    assert {k: per.get(k, 0) for k in expected} == expected
    sizes = Counter(r.fold for r in folds).values()
    assert max(sizes) - min(sizes) <= 1
