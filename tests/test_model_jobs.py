"""Every model job over the smallest tables, against plain Python or the rules its rows must keep."""

from __future__ import annotations

from collections import Counter

import pytest

from churnwise import schemas
from churnwise.operators import features
from churnwise.plans import model_runs as R
from churnwise.plans import runs


@pytest.fixture(scope="module")
def train(spark, tables):
    return runs.training_sample(spark, tables).collect()


@pytest.fixture(scope="module")
def feats(spark, tables):
    return runs.churn_features(spark, tables).collect()


def _levels(train, column):
    return sorted({r[column] for r in train if r[column] is not None})


def test_factors(spark, tables, train, feats):
    got = {(r.column_name, r.level): r["rows"] for r in R.factor_levels(spark, tables).collect()}
    columns = [*schemas.CATEGORICAL_COLUMNS, "churn"]
    assert got == Counter((c, str(r[c])) for r in train for c in columns if r[c] is not None)
    decisions = {r.column_name: (r.levels, r.kept) for r in R.drop_constant_factors(spark, tables).collect()}
    assert decisions == {c: (len(_levels(train, c)), len(_levels(train, c)) != 1) for c in schemas.CATEGORICAL_COLUMNS}
    places = {c: {level: i for i, level in enumerate(_levels(train, c))} for c in schemas.CATEGORICAL_COLUMNS}
    coded = Counter(tuple(r) for r in R.encode_factors(spark, tables).collect())
    assert coded == Counter((r.user_id, *[places[c].get(r[c], len(places[c])) for c in schemas.CATEGORICAL_COLUMNS]) for r in feats)


def test_numbers(spark, tables, train):
    for name, median in R.approx_feature_medians(spark, tables).collect():
        values = sorted(r[name] for r in train if r[name] is not None)
        assert values[(len(values) - 1) // 2] <= median <= values[len(values) // 2]
    frame = R.model_frame(spark, tables).collect()
    assert len(frame) == len(train) and all(None not in r for r in frame)
    assert sum(r.avg_gap_days_missing for r in frame) == sum(r.avg_gap_days is None for r in train)


def test_trees(spark, tables, train, feats):
    fitted = R.fit_tree(spark, tables).collect()
    assert Counter(r.user_id for r in fitted) == Counter(r.user_id for r in train)
    path = sorted((tuple(r) for r in R.cost_complexity_path(spark, tables).collect()), reverse=True)
    assert path[0][0] == len({r.leaf for r in fitted}) and path[-1][0] == 1
    assert path[0][1] == sum(r.pred != r.churn for r in fitted)
    assert all(a[0] > b[0] and a[1] <= b[1] and a[2] <= b[2] for a, b in zip(path, path[1:]))
    (chosen,) = [r for r in R.select_complexity(spark, tables).collect() if r.chosen]
    pruned = R.prune_tree(spark, tables).collect()
    assert len(pruned) == len(feats) and len({r.leaf for r in pruned}) <= chosen.leaves
    assert len({(r.leaf, r.pred) for r in pruned}) == len({r.leaf for r in pruned})
    report = R.train_churn_model(spark, tables).collect()
    assert len(report) == chosen.leaves and sum(r["rows"] for r in report) == len(train)
    assert all(r.pred == (2 * r.churners > r["rows"]) for r in report)
    assert sum(r.importance for r in R.feature_importance(spark, tables).collect()) == pytest.approx(float(chosen.leaves > 1))


def test_scores(spark, tables, train, feats):
    users = Counter(r.user_id for r in feats)
    scored = {(r.user_id, r.pred) for r in R.score_users(spark, tables).collect()}
    for job in (R.score_churn_model, R.rerun_scoring_alone, R.churn_end_to_end):
        rows = job(spark, tables).collect()
        assert Counter(r.user_id for r in rows) == users and {(r.user_id, r.pred) for r in rows} == scored, job.__name__
    reloaded = R.save_and_load_model(spark, tables).collect()
    assert len(reloaded) == len(feats) and all(r.pred == r.pred_before for r in reloaded)
    held_out = R.holdout_evaluation(spark, tables).first()
    assert held_out["rows"] == len(feats) - len(train) and held_out.accuracy >= held_out.majority_share - 0.1


def test_the_full_run_declares_its_tables(spark, tables, train, feats):
    R.churn_end_to_end(spark, tables)
    names = {t.name for t in spark.catalog.listTables("churn")}
    assert names >= {"activities", "users", "age_bands", "region_codes", "training_features", "scoring_features", "churn_predictions"}
    assert spark.table("churn.age_bands").count() == 11
    counts = {r.table_name: r.row_count for r in R.register_feature_tables(spark, tables).collect()}
    assert counts == {"training_features": len(train), "scoring_features": len(feats)}


@pytest.mark.parametrize("job", [R.prune_tree, R.score_users, R.save_and_load_model])
def test_training_and_scoring_share_one_feature_pass(spark, tables, feats, monkeypatch, job):
    passes, build = [], features.churn_features

    def record(*args, **kw):
        passes.append(args)
        return build(*args, **kw)

    monkeypatch.setattr(features, "churn_features", record)
    scored = job(spark, tables).collect()
    assert len(passes) == 1
    assert Counter(r.user_id for r in scored) == Counter(r.user_id for r in feats)
