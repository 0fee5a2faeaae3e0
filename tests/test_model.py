"""Model invariants on a generated feature table with a planted churn rule.

The rows are made up for this test: churn is 1 exactly when recency exceeds
30 days, with about 10% of labels flipped; the other features are noise.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import levels as L
from churnwise.operators import model as M


def _planted(spark, n: int, seed: int):
    def noise(i):
        return F.rand(seed + i)

    df = spark.range(n).select(
        F.concat(F.lit(f"g{seed}-"), F.col("id").cast("string")).alias("user_id"),
        (noise(1) * 100).cast("long").alias("total_quantity"),
        noise(2) * 500,
        noise(3),
        noise(4),
        F.when(noise(5) < 0.1, F.lit(None)).otherwise(noise(6) * 20).alias("avg_gap_days"),
        (noise(7) * 100).cast("int").alias("recency"),
        *[(noise(10 + i) * 20).cast("long") for i in range(4)],
        *[noise(20 + i) for i in range(8)],
        F.element_at(F.array(*[F.lit(c) for c in "ABCDEFGHIJK"]), (noise(30) * 11).cast("int") + 1),
        F.when(noise(31) < 0.05, F.lit(None)).otherwise(F.lit("B")),
        F.lit("U"),
        F.lit("retail"),
        F.lit(0),
        (noise(40) * 50).cast("long"),
        (noise(41) * 60).cast("long"),
    )
    df = df.toDF(*schemas.FEATURE_COLUMNS)
    flip = F.rand(seed + 99) < 0.1
    label = (F.col("recency") > 30).cast("int")
    return df.withColumn("churn", F.when(flip, 1 - label).otherwise(label))


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    train = _planted(spark, 3000, 1)
    scratch = str(tmp_path_factory.mktemp("model"))
    return M.train_churn_tree(spark, train, scratch, M.TreeSettings(folds=4)), scratch


def test_planted_rule_is_learned(spark, trained):
    result, _ = trained
    test = _planted(spark, 2000, 7)
    scored = result.model.transform(test)
    acc = scored.select(F.avg((F.col("pred") == F.col("churn")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_subtrees_are_nested(trained):
    result, _ = trained
    path = result.grown.path.subtrees
    assert path[0].cp == 0.0
    assert path[-1].leaves == 1
    for a, b in zip(path, path[1:]):
        assert b.leaves < a.leaves
        assert b.cp >= a.cp
        assert b.training_errors >= a.training_errors
        assert a.collapsed <= b.collapsed


def test_one_row_chosen_by_one_se_rule(trained):
    result, _ = trained
    table = result.cv_table
    chosen = [r for r in table if r["chosen"]]
    assert len(chosen) == 1
    best = min(table, key=lambda r: r["cv_error"])
    ok = [r for r in table if r["cv_error"] <= best["cv_error"] + best["cv_se"] + 1e-12]
    assert chosen[0]["cp"] == max(r["cp"] for r in ok)


def test_pred_is_majority_of_pruned_leaf(spark, trained):
    result, _ = trained
    train = _planted(spark, 3000, 1)
    per_leaf = (
        result.model.transform(train)
        .groupBy("pruned_leaf")
        .agg(F.countDistinct("pred").alias("classes"), F.avg("churn").alias("rate"), F.first("pred").alias("pred"))
        .collect()
    )
    for r in per_leaf:
        assert r["classes"] == 1
        assert r["pred"] == (1 if r["rate"] > 0.5 else 0) or r["rate"] == 0.5


def test_reloaded_model_predicts_the_same(spark, trained):
    result, scratch = trained
    result.model.save(spark, f"{scratch}/saved")
    loaded = M.ChurnModel.load(spark.newSession(), f"{scratch}/saved")
    test = _planted(spark, 500, 11)
    a = result.model.transform(test).select("user_id", "pred")
    b = loaded.transform(test).select("user_id", F.col("pred").alias("pred2"))
    assert a.join(b, "user_id").where(F.col("pred") != F.col("pred2")).count() == 0
    assert loaded.info["dropped_factors"] == ["address", "gender", "user_type"]


def test_nulls_and_unseen_levels_lose_no_rows(spark, trained):
    result, _ = trained
    test = _planted(spark, 300, 13)
    odd = test.withColumn("age", F.lit("ZZ")).withColumn("address", F.lit(None).cast("string"))
    odd = odd.withColumn("recency", F.lit(None).cast("int"))
    scored = result.model.transform(odd)
    assert scored.count() == 300
    assert scored.where(F.col("pred").isNull()).count() == 0


def test_factor_codes_follow_code_point_order(spark, tmp_path):
    # Made-up levels, including a non-ASCII one.
    rows = [("a", "é"), ("b", "Z"), ("c", "a"), ("d", None)]
    df = spark.createDataFrame(rows, "user_id string, age string")
    factors = L.store_levels(df.withColumn("churn", F.lit(1)), str(tmp_path / "levels"), ("age",), "churn", F.lit(0), 0)
    levels = L.read_levels(df, str(tmp_path / "levels"))
    assert [r.level for r in levels.orderBy("code").collect()] == ["Z", "a", "é"] and factors["age"].levels == 3
    coded = {r["user_id"]: r["age_code"] for r in L.encode_factors(df, levels, factors, ("age",)).collect()}
    assert coded == {"a": 2, "b": 0, "c": 1, "d": 3}


def test_levels_keep_their_order_and_rates_over_many_tasks(spark, tmp_path):
    # Made-up rows: level i has i % 40 + 1 rows, of which the first i % 7 churned; every fifth row is in fold 0.
    rows = [(f"L{i}", None if i % 100 == 99 else "b", int(k < i % 7), k % 5) for i in range(3000) for k in range(i % 40 + 1)]
    df = spark.createDataFrame(rows, "age string, address string, churn int, fold int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        factors = L.store_levels(df, str(tmp_path / "levels"), ("age", "address"), "churn", F.col("fold"), 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = {(r.column_name, r.level): r for r in L.read_levels(df, str(tmp_path / "levels")).collect()}
    names = sorted(r[0] for r in {(row[0],) for row in rows})
    assert [table["age", n].code for n in names] == list(range(3000)) and table["address", "b"].code == 0
    assert {c: f.levels for c, f in factors.items()} == {"age": 3000, "address": 1}

    def rate(chosen):
        chosen = list(chosen)
        return sum(r[2] for r in chosen) / len(chosen)

    own = {n: [r for r in rows if r[0] == n] for n in ("L39", "L18", "L25")}
    assert table["age", "L18"].rates[0] is None  # 19 rows
    assert table["age", "L39"].rates[0] == rate(own["L39"]) and table["age", "L39"].rates[1] == rate(r for r in own["L39"] if r[3] != 0)
    assert table["age", "L25"].rates[1] == rate(r for r in own["L25"] if r[3] != 0) and len(own["L25"]) == 26
    rare = [r for r in rows if int(r[0][1:]) % 40 + 1 < L.LEAST_ROWS]
    assert factors["age"].other_rates[0] == pytest.approx(rate(rare))
    assert factors["address"].other_rates[0] == pytest.approx(rate(r for r in rows if r[1] is None))


def test_pruning_path_on_a_hand_built_tree():
    # root 0 -> (1, 4); 1 -> (2, 3); leaves 2, 3, 4 numbered 0, 1, 2.
    shape = M.TreeShape(left={0: 1, 1: 2, 2: -1, 3: -1, 4: -1}, right={0: 4, 1: 3, 2: -1, 3: -1, 4: -1})
    counts = {0: (10, 2), 1: (3, 5), 2: (1, 20)}
    path = M.pruning_path(shape, counts)
    # Root: 14 of 41 rows misclassified as a leaf; node 1: 7 of 20.
    assert [(s.leaves, s.training_errors) for s in path.subtrees] == [(3, 6), (2, 8), (1, 14)]
    assert path.subtrees[1].cp == pytest.approx(2 / 14)
    assert path.subtrees[2].cp == pytest.approx(6 / 14)
    assert path.leaf_map(path.subtrees[1]) == {0: (1, 0), 1: (1, 0), 2: (4, 1)}


def test_feature_importance_names_the_planted_predictor(trained):
    result, _ = trained
    shares = dict(M.feature_importance(result.model))
    assert "recency" in shares and "recency_missing" in shares and "age" in shares
    assert max(shares, key=shares.get) == "recency"
    assert sum(shares.values()) == pytest.approx(1.0)


def test_every_row_of_the_table_prunes_to_its_own_leaf_count(spark, trained):
    result, _ = trained
    rows = _planted(spark, 3000, 1).cache()
    for row in result.cv_table:
        model = M.prune(result.grown, result.spec, row["subtree"], M.TreeSettings())
        assert model.info["leaves"] == row["leaves"]
        assert model.transform(rows).select("pruned_leaf").distinct().count() == row["leaves"]
    chosen = next(r for r in result.cv_table if r["chosen"])
    assert result.model.info["leaves"] == chosen["leaves"]


def test_a_root_only_model_names_no_drivers(trained):
    result, _ = trained
    root = M.prune(result.grown, result.spec, result.grown.path.subtrees[-1], M.TreeSettings())
    assert all(share == 0 for _, share in M.feature_importance(root))


def test_many_factor_levels_and_nan_train_and_score(spark, tmp_path):
    many = _planted(spark, 12000, 3).withColumn("address", F.concat(F.lit("r"), F.pmod(F.xxhash64("user_id"), F.lit(5000)).cast("string")))
    many = many.withColumn("total_value", F.when(F.col("recency") == 7, float("nan")).otherwise(F.col("total_value")))
    result = M.train_churn_tree(spark, many, str(tmp_path), M.TreeSettings(folds=2, max_depth=3))
    assert result.spec.factors["address"].levels > 4000
    assert result.model.transform(many).where("pred IS NOT NULL").count() == 12000


@pytest.mark.parametrize("rows", [300, 5000])
def test_a_factor_with_one_level_for_each_row_trains_and_hides_no_rule(spark, tmp_path, rows):
    own = _planted(spark, rows, 5).withColumn("address", F.col("user_id"))
    result = M.train_churn_tree(spark, own, str(tmp_path), M.TreeSettings(folds=3, max_depth=4))
    assert result.spec.factors["address"].levels == rows
    test = result.model.transform(_planted(spark, 2000, 6))
    assert test.select(F.avg((F.col("pred") == F.col("churn")).cast("double"))).first()[0] >= 0.85
    assert test.where("risk IS NULL OR risk NOT BETWEEN 0 AND 1 OR (risk > 0.5) <> (pred = 1)").count() == 0
