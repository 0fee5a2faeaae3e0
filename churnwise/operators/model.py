"""The churn classification tree: model frame, fit, cost-complexity pruning, scoring.

Learning runs on Spark MLlib; only model metadata ever reaches the driver:
per-column medians, the node table of a fitted tree (at most
``2^(max_depth+1) - 1`` nodes, whatever the data size) and per-leaf class
counts.

* Factors are read as the churn rate of their level, joined from the level
  table that is stored with the model (:mod:`churnwise.operators.levels`).
  A factor with a single training level is dropped, and that decision is
  stored with the model.
* Missing numbers are filled with the training median and flagged, because
  MLlib trees reject NaN.
* ``DecisionTreeClassifier`` grows a large tree. Weakest-link
  (cost-complexity) pruning after Breiman et al., *Classification and
  Regression Trees* (1984), is computed on the node table: each step
  collapses the inner node(s) with the least
  ``(errors as a leaf - errors of its subtree) / (leaves of its subtree - 1)``;
  that value over the root's errors is the subtree's ``cp``.
* The complexity is chosen by k-fold cross-validation on user-id folds with
  the one-standard-error rule; each fold's held-out errors are counted on
  Spark by ``(leaf, label)``.
* The pruned tree is the grown tree plus a leaf-to-class map, applied as a
  final ``SQLTransformer`` stage. The model is that ``PipelineModel`` and its
  level table, saved to and loaded from shared storage together.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.sampling import fold_of
from churnwise.operators import levels as L
from churnwise.schemas import CATEGORICAL_COLUMNS, NUMERIC_PREDICTORS

LABEL = "churn"
MEDIAN_ACCURACY = 10000  # percentile_approx accuracy: rank error at most 1/10000 of n

_FEATURES = "_m_features"
_NUMBERS = "_m_numbers"
_LABEL = "_m_label"
_LEAF = "_m_leaf"
_FOLD = "_m_fold"
_CLASSES = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}  # so that rows of one class alone can be learned, too


def _rate(c: str) -> str:
    return f"_m_{c}_rate"


def _filled(c: str) -> str:
    return f"_m_{c}_filled"


def _missing(c: str) -> str:
    return f"_m_{c}_missing"


# -- factors -------------------------------------------------------------------------


def factor_levels(train: DataFrame, cols=CATEGORICAL_COLUMNS + (LABEL,)) -> DataFrame:
    """Each categorical column's non-null levels with their row counts."""
    return L.factor_levels(train, cols)


def factor_decisions(train: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """Per categorical predictor: its number of levels, and whether it is kept.

    A predictor with exactly one level cannot split the data and is
    dropped; a predictor without any value is kept (the model frame codes
    it as all-unknown). The label is never listed.
    """
    agg = train.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    stacked = agg.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, levels)"))
    return stacked.withColumn("kept", F.col("levels") != 1)


# -- numbers ----------------------------------------------------------------------------


def median_table(train: DataFrame, cols=NUMERIC_PREDICTORS, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median of each numeric predictor over its non-null values.

    One aggregation of Greenwald-Khanna sketches; the returned value's rank
    is within ``n / accuracy`` of the middle rank. NULL for an all-NULL
    column.
    """
    agg = train.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, median)"))


def fill_statement(medians: dict[str, float | None], cols=NUMERIC_PREDICTORS) -> str:
    """SQL of the fill stage: median-filled copies and 0/1 missing flags; NaN counts as missing."""
    parts = ["*"]
    for c in cols:
        m = medians.get(c)
        fill = 0.0 if m is None or (isinstance(m, float) and math.isnan(m)) else float(m)
        known = f"`{c}` IS NOT NULL AND NOT isnan(CAST(`{c}` AS DOUBLE))"
        parts.append(f"CASE WHEN {known} THEN CAST(`{c}` AS DOUBLE) ELSE CAST({fill!r} AS DOUBLE) END AS `{_filled(c)}`")
        parts.append(f"CAST(NOT ({known}) AS DOUBLE) AS `{_missing(c)}`")
    return f"SELECT {', '.join(parts)} FROM __THIS__"


# -- tree structure and weakest-link pruning --------------------------------------------


@dataclass
class TreeShape:
    """Node table of a fitted tree: children by node id (preorder), leaves in order."""

    left: dict[int, int]
    right: dict[int, int]
    split: dict[int, tuple[int, float]] = field(default_factory=dict)  # inner node -> (predictor, Gini decrease)

    @property
    def leaves(self) -> list[int]:
        return sorted(n for n, c in self.left.items() if c < 0)

    def leaf_index(self) -> dict[int, int]:
        """Node id of the k-th leaf, as numbered by the model's leaf column."""
        return {k: n for k, n in enumerate(self.leaves)}


def read_tree_shape(spark: SparkSession, tree_model, path: str) -> TreeShape:
    """Saves ``tree_model`` at ``path`` and reads its node table back.

    MLlib stores one row per node with preorder ids and ``leftChild = -1``
    for leaves; the leaf column numbers leaves in the same preorder.
    """
    tree_model.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").select("id", "leftChild", "rightChild", "split.featureIndex", "gain", "rawCount").collect()
    return TreeShape(
        left={r["id"]: r["leftChild"] for r in rows},
        right={r["id"]: r["rightChild"] for r in rows},
        split={r["id"]: (r["featureIndex"], r["gain"] * r["rawCount"]) for r in rows if r["leftChild"] >= 0},
    )


@dataclass
class Subtree:
    """One subtree of the weakest-link sequence."""

    cp: float
    leaves: int
    training_errors: int
    collapsed: frozenset = field(default_factory=frozenset)


@dataclass
class PruningPath:
    """The nested subtrees of a grown tree, from the full tree to the root alone."""

    shape: TreeShape
    counts: dict[int, tuple[int, int]]  # node id -> (label-0 rows, label-1 rows)
    subtrees: list[Subtree]

    def leaf_map(self, sub: Subtree) -> dict[int, tuple[int, int]]:
        """Leaf index of the grown tree -> (pruned leaf node id, predicted class)."""
        parent = {}
        for n in self.shape.left:
            for c in (self.shape.left[n], self.shape.right[n]):
                if c >= 0:
                    parent[c] = n
        out = {}
        for k, node in self.shape.leaf_index().items():
            top, cur = node, node
            while cur in parent:
                cur = parent[cur]
                if cur in sub.collapsed:
                    top = cur
            n0, n1 = self.counts.get(top, (0, 0))
            out[k] = (top, 1 if n1 > n0 else 0)
        return out

    def risks(self) -> dict[int, float]:
        """Share of churners among each node's training rows; half for a node without rows."""
        return {n: (c[1] / sum(c) if sum(c) else 0.5) for n, c in self.counts.items()}

    def kept_decrease(self, sub: Subtree) -> dict[str, float]:
        """Gini decrease of the splits that a subtree keeps, by predictor number."""
        total: dict[str, float] = {}
        open_nodes = [0]
        while open_nodes:
            n = open_nodes.pop()
            if self.shape.left[n] < 0 or n in sub.collapsed:
                continue
            predictor, decrease = self.shape.split[n]
            total[str(predictor)] = total.get(str(predictor), 0.0) + decrease
            open_nodes += [self.shape.left[n], self.shape.right[n]]
        return total

    def at(self, cp: float) -> Subtree:
        """The smallest subtree of the sequence whose cp does not exceed ``cp``."""
        chosen = self.subtrees[0]
        for s in self.subtrees:
            if s.cp <= cp * (1 + 1e-12) + 1e-15:
                chosen = s
        return chosen


def _postorder(shape: TreeShape) -> list[int]:
    order, stack = [], [(0, False)]
    while stack:
        n, expanded = stack.pop()
        if expanded or shape.left[n] < 0:
            order.append(n)
            continue
        stack += [(n, True), (shape.right[n], False), (shape.left[n], False)]
    return order


def pruning_path(shape: TreeShape, leaf_counts: dict[int, tuple[int, int]]) -> PruningPath:
    """Weakest-link pruning sequence from per-leaf ``(label-0, label-1)`` counts.

    ``leaf_counts`` is keyed by the leaf index of the model's leaf column.
    All inner nodes reaching the least cost per removed leaf collapse in one
    step, so cps strictly increase after the full tree. Each step is one
    post-order pass over the node table.
    """
    node_leaf = {n: k for k, n in shape.leaf_index().items()}
    order = _postorder(shape)
    counts: dict[int, tuple[int, int]] = {}
    for n in order:
        if shape.left[n] < 0:
            counts[n] = tuple(leaf_counts.get(node_leaf[n], (0, 0)))
        else:
            a, b = counts[shape.left[n]], counts[shape.right[n]]
            counts[n] = (a[0] + b[0], a[1] + b[1])
    err = {n: min(c) for n, c in counts.items()}
    root_err = err[0]
    collapsed: set[int] = set()

    def current() -> dict[int, tuple[int, int]]:
        sub = {}
        for n in order:
            if shape.left[n] < 0 or n in collapsed:
                sub[n] = (err[n], 1)
            else:
                a, b = sub[shape.left[n]], sub[shape.right[n]]
                sub[n] = (a[0] + b[0], a[1] + b[1])
        return sub

    sub = current()
    subtrees = [Subtree(0.0, sub[0][1], sub[0][0], frozenset())]
    while sub[0][1] > 1:
        best, links, stack = math.inf, [], [0]
        while stack:
            n = stack.pop()
            if shape.left[n] < 0 or n in collapsed:
                continue
            g = (err[n] - sub[n][0]) / (sub[n][1] - 1)
            if g < best - 1e-12:
                best, links = g, [n]
            elif abs(g - best) <= 1e-12:
                links.append(n)
            stack += [shape.left[n], shape.right[n]]
        collapsed.update(links)
        sub = current()
        cp = max(best, 0.0) / root_err if root_err > 0 else 0.0
        subtrees.append(Subtree(cp, sub[0][1], sub[0][0], frozenset(collapsed)))
    return PruningPath(shape, counts, subtrees)


def leaf_label_counts(scored: DataFrame, by: tuple[str, ...] = ()) -> dict:
    """``{(*by, leaf): (label-0 rows, label-1 rows)}``, counted on Spark."""
    keys = [*by, F.col(_LEAF).cast("int").alias("leaf")]
    rows = (
        scored.groupBy(*keys)
        .agg(
            F.count_if(F.col(_LABEL) == 0).alias("n0"),
            F.count_if(F.col(_LABEL) == 1).alias("n1"),
        )
        .collect()
    )
    return {tuple(r[k] for k in (*by, "leaf")): (r["n0"], r["n1"]) for r in rows}


def pruning_statement(leaf_map: dict[int, tuple[int, int]], risks: dict[int, float]) -> str:
    """SQL of the pruning stage: the pruned leaf id, its class and its churn risk for each grown leaf."""
    if not leaf_map:
        raise ValueError("a fitted tree has at least one leaf")
    leaf = f"CAST(`{_LEAF}` AS INT)"

    def looked_up(values: dict[int, float]) -> str:
        return f"element_at(map({', '.join(f'{k}, {v!r}' for k, v in sorted(values.items()))}), {leaf})"

    node = looked_up({k: v[0] for k, v in leaf_map.items()})
    pred = looked_up({k: v[1] for k, v in leaf_map.items()})
    risk = looked_up({k: risks[v[0]] for k, v in leaf_map.items()})
    return f"SELECT *, CAST({node} AS INT) AS pruned_leaf, CAST({pred} AS INT) AS pred, CAST({risk} AS DOUBLE) AS risk FROM __THIS__"


# -- the model -----------------------------------------------------------------------------


@dataclass
class TreeSettings:
    max_depth: int = 10
    min_instances_per_node: int = 5
    max_bins: int = 64
    folds: int = 5
    seed: int = 123


@dataclass
class FrameSpec:
    """How rows become predictor vectors: kept factors and their level table, medians, numeric columns."""

    factors: dict[str, L.Factor]
    kept_factors: list[str]
    medians: dict[str, float | None]
    numeric: list[str]
    levels_path: str

    @property
    def rated(self) -> list[str]:
        """The kept factors that have levels."""
        return [c for c in self.kept_factors if self.factors[c].levels]

    def predictors(self) -> list[str]:
        """Readable names of the places in the predictor vector."""
        return [*self.numeric, *[f"{c}_missing" for c in self.numeric], *self.rated]

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Adds each factor's churn rates: over all training rows, then without each fold."""
        out = L.with_levels(df, L.read_levels(df, self.levels_path), self.rated, rates="_m_{}_rates")
        filled = {f"_m_{c}_rates": [F.coalesce(F.get(f"_m_{c}_rates", F.lit(i)), F.lit(x)) for i, x in enumerate(self.factors[c].other_rates)] for c in self.rated}
        return out.withColumns({name: F.array(*rates) for name, rates in filled.items()})

    def chosen_rates(self, df: DataFrame, without_fold: int | None = None) -> DataFrame:
        """Puts one of the rates in use; without a fold's rows, if one is given."""
        place = F.lit(0 if without_fold is None else without_fold + 1)
        return df.withColumns({_rate(c): F.get(f"_m_{c}_rates", place) for c in self.rated})

    def stages(self) -> list:
        inputs = [_filled(c) for c in self.numeric] + [_missing(c) for c in self.numeric] + [_rate(c) for c in self.rated]
        return [SQLTransformer(statement=fill_statement(self.medians, self.numeric)), VectorAssembler(inputCols=inputs, outputCol=_FEATURES)]


def frame_spec(
    train: DataFrame, levels_path: str, numeric=NUMERIC_PREDICTORS, factors=CATEGORICAL_COLUMNS, folds: int = TreeSettings.folds
) -> FrameSpec:
    """Decides the model frame on the training rows: level table, dropped factors, medians."""
    found = L.store_levels(train, levels_path, factors, LABEL, fold_of(F.col("user_id"), folds), folds)
    kept = [c for c in factors if found[c].levels != 1]
    medians = {r["column_name"]: r["median"] for r in median_table(train, numeric).collect()}
    return FrameSpec(found, kept, medians, list(numeric), levels_path)


@dataclass
class ChurnModel:
    """A pruned churn tree as one MLlib pipeline, plus its level table and metadata."""

    pipeline: PipelineModel
    spec: FrameSpec
    info: dict

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``pred`` (0/1), ``risk`` (0 to 1) and ``pruned_leaf``; keeps every input row and column."""
        out = self.pipeline.transform(self.spec.chosen_rates(self.spec.with_rates(df)))
        return out.select(*df.columns, "pruned_leaf", "pred", "risk")

    def save(self, spark: SparkSession, path: str) -> None:
        """Stores the pipeline, the level table and the metadata (factor decisions, cp, medians) at ``path``."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark.read.parquet(self.spec.levels_path).write.mode("overwrite").parquet(f"{path}/levels")
        facts = {**self.info, "spec": {k: v for k, v in asdict(self.spec).items() if k != "levels_path"}}
        meta = spark.createDataFrame([(json.dumps(facts, sort_keys=True),)], "info string")
        meta.coalesce(1).write.mode("overwrite").text(f"{path}/info")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        info = json.loads(spark.read.text(f"{path}/info").first()["value"])
        spec = info.pop("spec")
        spec["factors"] = {c: L.Factor(**f) for c, f in spec["factors"].items()}
        return cls(PipelineModel.load(f"{path}/pipeline"), FrameSpec(**spec, levels_path=f"{path}/levels"), info)


def model_frame(train: DataFrame, spec: FrameSpec) -> DataFrame:
    """Learner input with readable columns: ``user_id``, the label and every predictor.

    Numeric predictors appear median-filled under their own names, each with
    a ``<name>_missing`` flag, and each factor as ``<name>_rate``, the churn
    rate of its level, beside its ``<name>_code``.
    """
    coded = L.encode_factors(train, L.read_levels(train, spec.levels_path), spec.factors, spec.rated)
    out = PipelineModel(stages=spec.stages()).transform(spec.chosen_rates(spec.with_rates(coded)))
    return out.select(
        "user_id",
        LABEL,
        *[F.col(_filled(c)).alias(c) for c in spec.numeric],
        *[F.col(_missing(c)).cast("int").alias(f"{c}_missing") for c in spec.numeric],
        *[F.col(_rate(c)).alias(f"{c}_rate") for c in spec.rated],
        *[f"{c}_code" for c in spec.rated],
    )


def fitting_frame(train: DataFrame, spec: FrameSpec, folds: int) -> DataFrame:
    """What all fits of one training share: fold, label, the numbers as a vector, and the factors' rates."""
    numbers = [_filled(c) for c in spec.numeric] + [_missing(c) for c in spec.numeric]
    fill, _ = spec.stages()
    out = VectorAssembler(inputCols=numbers, outputCol=_NUMBERS).transform(fill.transform(spec.with_rates(train)))
    return out.select(fold_of(F.col("user_id"), folds).alias(_FOLD), F.col(LABEL).cast("double").alias(_LABEL, metadata=_CLASSES), _NUMBERS, *[f"_m_{c}_rates" for c in spec.rated])


def _vectors(frame: DataFrame, spec: FrameSpec, without_fold: int | None = None) -> DataFrame:
    """The fitting frame with its predictor vector, as ``FrameSpec.stages`` builds it."""
    assembler = VectorAssembler(inputCols=[_NUMBERS, *[_rate(c) for c in spec.rated]], outputCol=_FEATURES)
    return assembler.transform(spec.chosen_rates(frame, without_fold)).select(_FOLD, _LABEL, _FEATURES)


def _classifier(settings: TreeSettings) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=_FEATURES,
        labelCol=_LABEL,
        leafCol=_LEAF,
        predictionCol="_m_prediction",
        rawPredictionCol="_m_raw",
        probabilityCol="_m_probability",
        impurity="gini",
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances_per_node,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )


@dataclass
class GrownTree:
    """A fitted, unpruned tree with its pruning path on its training rows."""

    spec: FrameSpec
    tree: object
    path: PruningPath

    def leaves(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` with the grown tree's leaf index."""
        rows = self.spec.chosen_rates(self.spec.with_rates(df))
        return self.tree.transform(PipelineModel(stages=self.spec.stages()).transform(rows))


def _fit(spark: SparkSession, vectors: DataFrame, settings: TreeSettings, scratch: str):
    tree = _classifier(settings).fit(vectors)
    return tree, read_tree_shape(spark, tree, scratch)


def grow_tree(spark: SparkSession, frame: DataFrame, spec: FrameSpec, settings: TreeSettings, scratch: str) -> GrownTree:
    """Fits the unpruned tree on the fitting frame and derives its weakest-link sequence."""
    vectors = _vectors(frame, spec)
    tree, shape = _fit(spark, vectors, settings, scratch)
    counts = {k[0]: v for k, v in leaf_label_counts(tree.transform(vectors)).items()}
    return GrownTree(spec, tree, pruning_path(shape, counts))


def cross_validate(
    spark: SparkSession,
    frame: DataFrame,
    spec: FrameSpec,
    full: PruningPath,
    settings: TreeSettings,
    scratch: str,
) -> list[dict]:
    """Held-out error of every cp of the full-data path, by k user-id folds.

    Each fold's tree is fitted on the other folds and pruned along its own
    path; one pass over the fitting frame per fold counts rows by
    ``(held out, leaf, label)``. Factors' rates leave the fold out. Folds run side by side, as one small fit
    leaves most of a cluster idle. Returns one dict per distinct cp with
    ``cp, leaves, cv_error, cv_se, chosen`` (one-standard-error rule) and the
    ``subtree`` itself.
    """
    k = settings.folds
    cps: dict[float, Subtree] = {}
    for s in full.subtrees:
        cps[round(s.cp, 12)] = s  # the smallest subtree for a given cp
    grid = sorted(cps)
    # Subtree k is optimal for cp in [cp_k, cp_k+1): fold trees are pruned at
    # the interval's geometric mean, and at infinity for the root-only tree.
    probe = {
        cp: (math.sqrt(cp * grid[i + 1]) if i + 1 < len(grid) else math.inf)
        for i, cp in enumerate(grid)
    }

    def fold_errors(f: int) -> list[float]:
        held_out = F.col(_FOLD) == f
        vectors = _vectors(frame, spec, without_fold=f)
        tree, shape = _fit(spark, vectors.where(~held_out), settings, f"{scratch}/fold-{f}")
        both = leaf_label_counts(tree.transform(vectors.withColumn("_m_held", held_out)), by=("_m_held",))
        fold_path = pruning_path(shape, {leaf: c for (held, leaf), c in both.items() if not held})
        counts = {leaf: c for (held, leaf), c in both.items() if held}
        total = sum(a + b for a, b in counts.values())
        found = []
        for cp in grid:
            mapping = fold_path.leaf_map(fold_path.at(probe[cp]))
            wrong = sum((n1 if mapping[leaf][1] == 0 else n0) for leaf, (n0, n1) in counts.items())
            found.append(wrong / total if total else 0.0)
        return found

    with ThreadPool(k) as pool:
        by_fold = pool.map(lambda task: task(), [inheritable_thread_target(spark)(partial(fold_errors, f)) for f in range(k)])
    table = []
    for cp, e in zip(grid, zip(*by_fold, strict=True), strict=True):
        mean = sum(e) / len(e)
        se = math.sqrt(sum((x - mean) ** 2 for x in e) / (len(e) - 1) / len(e)) if len(e) > 1 else 0.0
        table.append({"cp": cp, "leaves": cps[cp].leaves, "cv_error": mean, "cv_se": se, "chosen": False, "subtree": cps[cp]})
    best = min(table, key=lambda r: (r["cv_error"], -r["cp"]))
    limit = best["cv_error"] + best["cv_se"] + 1e-12
    chosen = max((r for r in table if r["cv_error"] <= limit), key=lambda r: r["cp"])
    chosen["chosen"] = True
    return table


@dataclass
class TrainingResult:
    model: ChurnModel
    grown: GrownTree
    spec: FrameSpec
    cv_table: list[dict]


def train_churn_tree(
    spark: SparkSession,
    train: DataFrame,
    scratch: str,
    settings: TreeSettings | None = None,
    numeric=NUMERIC_PREDICTORS,
) -> TrainingResult:
    """Fits, cross-validates and prunes the churn tree on the training rows.

    ``numeric`` names the numeric predictors. The fitting frame is built once,
    persisted (memory, spilling to disk) for the k + 1 fits and released
    afterwards.
    """
    settings = settings or TreeSettings()
    spec = frame_spec(train, f"{scratch}/levels", numeric, folds=settings.folds)
    frame = fitting_frame(train, spec, settings.folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grown = grow_tree(spark, frame, spec, settings, f"{scratch}/tree")
        table = cross_validate(spark, frame, spec, grown.path, settings, f"{scratch}/cv")
        subtree = next(r["subtree"] for r in table if r["chosen"])
        model = prune(grown, spec, subtree, settings)
        return TrainingResult(model, grown, spec, table)
    finally:
        frame.unpersist()


def prune(grown: GrownTree, spec: FrameSpec, sub: Subtree, settings: TreeSettings) -> ChurnModel:
    """The pruned model: the grown tree's pipeline plus the leaf map of one of its subtrees."""
    stages = [*spec.stages(), grown.tree, SQLTransformer(statement=pruning_statement(grown.path.leaf_map(sub), grown.path.risks()))]
    info = {
        "cp": sub.cp,
        "leaves": sub.leaves,
        "gini_decrease": grown.path.kept_decrease(sub),
        "dropped_factors": [c for c in spec.factors if c not in spec.kept_factors],
        "max_depth": settings.max_depth,
    }
    return ChurnModel(PipelineModel(stages=stages), spec, info)


def feature_importance(model: ChurnModel) -> list[tuple[str, float]]:
    """Share of the pruned tree's Gini decrease owed to each predictor.

    Numeric predictors and their missing flags are listed separately
    (``recency`` and ``recency_missing``). Shares add up to 1; they are all 0
    if the tree is a single leaf.
    """
    kept = model.info["gini_decrease"]
    total = sum(kept.values()) or 1.0
    return [(name, kept.get(str(i), 0.0) / total) for i, name in enumerate(model.spec.predictors())]


def path_table(path: PruningPath) -> list[tuple[int, int, float]]:
    """``(leaves, training_errors, cp)`` for every subtree of the sequence."""
    return [(s.leaves, s.training_errors, s.cp) for s in path.subtrees]
