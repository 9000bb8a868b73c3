"""Scoring and explaining flows with a random forest stored as a node table.

A forest is a table with one row per tree node (model_name, tree_id, node_id,
feature, threshold, left_child, right_child, class_counts). Its trees are cut
into groups of bounded size. Each group is shipped to the tasks inside one
Python stage, and the stages follow each other over the same rows, adding
their trees' part to an array column. Rows are scored and explained where they
lie, with no shuffle, and a larger forest only takes more stages.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforest.functions.columns import c
from flowforest.functions.forest_kernel import FlatForest, predict_proba, tree_depth
from flowforest.functions.tree_shap import leaf_paths, shap_values
from flowforest.schema import CODE_COL, FEATURES, ID_COL

#: Node data that one Python stage ships to its tasks. Explanations take up to four times as much.
GROUP_BYTES = 64_000_000
#: Rows that a task scores or explains at once.
STEP_ROWS = 2_000
#: How far contributions and base value may miss the forest's probability.
ADDITIVITY_TOLERANCE = 1e-9

NODE_COLUMNS = ["model_name", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                "class_counts"]


def ship_by_value(*modules: str) -> None:
    """Send the batch kernels, and the functions of other named modules, to Python workers inside
    the task closures, so executors need no installed copy of this package."""
    import sys

    from pyspark import cloudpickle

    for name in ("flowforest.functions.forest_kernel", "flowforest.functions.tree_shap", __name__, *modules):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def load_forest(
    nodes: DataFrame,
    model_name: str,
    features: list[str] | None = None,
) -> FlatForest:
    """Read one model's nodes into flat arrays. The forest is whole only here; tasks get groups of its trees.

    ``features`` fixes the feature index order; it defaults to the features
    the model tests, in flow-table column order.
    """
    model = nodes.filter(F.col("model_name") == model_name).select(*NODE_COLUMNS[1:])
    pdf = model.toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    if pdf.empty:
        raise KeyError(f"no nodes for model {model_name!r}")
    if features is None:
        used = set(pdf["feature"].dropna())
        features = [f for f in FEATURES if f in used] + sorted(used - set(FEATURES))
    index_of = {f: i for i, f in enumerate(features)}
    missing = set(pdf["feature"].dropna()) - set(index_of)
    if missing:
        raise ValueError(f"model tests features outside the given list: {sorted(missing)}")
    trees = pdf["tree_id"].to_numpy(np.int64)
    places = (trees << 32) + pdf["node_id"].to_numpy(np.int64)

    def place_of(tree: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Where a tree's node stands (the last of repeated rows); -1 for no node."""
        wanted = (tree << 32) + node
        found = np.searchsorted(places, wanted, side="right") - 1
        if (places[found] != wanted)[node >= 0].any():
            raise KeyError(f"model {model_name!r} lacks nodes that others point to")
        return np.where(node >= 0, found, -1)

    left, right = (place_of(trees, pdf[n].fillna(-1).to_numpy(np.int64)) for n in ("left_child", "right_child"))
    feature = np.array([index_of[f] if isinstance(f, str) else -1 for f in pdf["feature"]], dtype=np.int64)
    # A split whose feature or threshold is missing cannot be evaluated: the
    # node then answers with its own class weights (the cover-weighted mean of its subtree).
    threshold = pdf["threshold"].to_numpy(dtype=np.float64)
    feature = np.where((left >= 0) & (right >= 0) & ~np.isnan(threshold), feature, -1)
    threshold = np.nan_to_num(threshold, nan=0.0)
    counts = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["class_counts"]])
    tree_ids = np.unique(trees)
    roots = place_of(tree_ids, np.zeros_like(tree_ids))
    depth = max(tree_depth(left, right, int(r)) for r in roots)
    return FlatForest(feature, threshold, left, right, counts, roots, list(features), depth)


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    if not names:
        return np.zeros((batch.num_rows, 0))
    return np.column_stack(
        [batch.column(n).to_numpy(zero_copy_only=False).astype(np.float64) for n in names]
    )


def _list_array(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float64()))


def _sum_over_trees(rows: DataFrame, forest: FlatForest, out: str, kernel_of) -> DataFrame:
    """``rows`` with the array column ``out``: the mean over all trees of what a kernel computes for each row.

    ``kernel_of(group)`` gives a function without arguments, which a task calls
    once for the function from an Arrow batch to a matrix with a line per row.
    """
    ship_by_value()
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType(), False), False)])
    for group in forest.groups(GROUP_BYTES):
        rows = rows.mapInArrow(_adder(kernel_of(group), group.num_trees / forest.num_trees, out), schema)
    return rows


def _adder(kernel, share: float, out: str):
    def run(batches):
        compute = kernel()
        field = pa.field(out, pa.list_(pa.field("element", pa.float64(), False)), False)
        for batch in (b.slice(first, STEP_ROWS) for b in batches for first in range(0, b.num_rows, STEP_ROWS)):
            part = compute(batch) * share
            columns, fields = batch.columns, list(batch.schema)
            if fields[-1].name == out:  # what the groups before this one came to
                part += columns.pop().flatten().to_numpy().reshape(part.shape)
                fields.pop()
            yield pa.RecordBatch.from_arrays([*columns, _list_array(part)], schema=pa.schema([*fields, field]))

    return run


def score(
    df: DataFrame,
    forest: FlatForest,
    keep: list[str] = (ID_COL, CODE_COL),
    prediction_col: str = "prediction",
    probability_col: str = "probability",
) -> DataFrame:
    """``keep`` columns plus the predicted class (double) and the class probabilities.

    The probability is the mean of the trees' leaf distributions; the
    prediction is its largest entry, ties within 1e-12 going to the smallest
    class code.
    """
    names = forest.features

    def kernel_of(group: FlatForest):
        def kernel():
            values = group.leaf_values()
            return lambda batch: predict_proba(group, _matrix(batch, names), values)

        return kernel

    rows = df.select(*[c(k) for k in dict.fromkeys([*keep, *names])])
    scored = _sum_over_trees(rows, forest, probability_col, kernel_of)
    least = F.array_max(c(probability_col)) - F.lit(1e-12)
    first = F.array_position(F.transform(c(probability_col), lambda p: p >= least), F.lit(True)) - 1
    return scored.select(*[c(k) for k in keep], first.cast("double").alias(prediction_col), c(probability_col))


def explain(
    df: DataFrame,
    forest: FlatForest,
    classes: list[int] | None = None,
    id_col: str = ID_COL,
    class_col: str | None = None,
    keep: list[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Tree SHAP of each row in arrays: id, ``keep``, ``feature_values``, ``classes``, ``base_values``,
    ``probabilities`` and ``contributions`` (all features of the first class, then of the next).

    With ``class_col`` each row is explained for the one class that column
    names; otherwise for every class in ``classes`` (all classes by default).
    A class that the forest never saw has probability, base and contributions 0.

    Explaining is CPU-bound, so rows are first spread round-robin over
    ``partitions`` tasks (see ``_task_count``).
    """
    names, p = forest.features, len(forest.features)
    codes = np.arange(forest.num_classes) if class_col else np.array(range(forest.num_classes) if classes is None else classes)
    keep = [k for k in keep if k != id_col]
    base = np.zeros(forest.num_classes)

    def kernel_of(group: FlatForest):
        paths = leaf_paths(group)
        base[:] += paths.base * (group.num_trees / forest.num_trees)

        def compute(batch: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
            x = _matrix(batch, names)
            phi, prob = shap_values(paths, x, p, codes), predict_proba(group, x, values)[:, codes]
            if class_col:
                want = batch.column(class_col).to_numpy(zero_copy_only=False).astype(np.int64)
                own = np.arange(len(x)), np.minimum(want, len(codes))
                phi = np.concatenate([phi, np.zeros((len(x), p, 1))], axis=2)[own[0], :, own[1]][:, :, None]
                prob = np.concatenate([prob, np.zeros((len(x), 1))], axis=1)[own][:, None]
            by_class = phi.transpose(0, 2, 1).reshape(len(x), phi.shape[2] * p)
            return np.concatenate([prob, by_class], axis=1)

        def kernel():
            values = group.leaf_values()
            return lambda batch: compute(batch, values)

        return kernel

    selected = dict.fromkeys([id_col, *keep, *names, *([class_col] if class_col else [])])
    rows = df.select(*[c(n) for n in selected]).repartition(_task_count(df, partitions))
    rows = _sum_over_trees(rows, forest, "_sums", kernel_of)
    k = 1 if class_col else len(codes)
    bases = F.array(*map(F.lit, base.tolist()))
    if class_col:
        own_class = c(class_col).cast("int")
        shown, bases = F.array(own_class), F.array(F.coalesce(F.get(bases, own_class), F.lit(0.0)))
    else:
        shown, bases = F.array(*map(F.lit, codes.tolist())), F.array(*map(F.lit, base[codes].tolist()))
    return rows.select(
        c(id_col), *[c(n) for n in keep], F.array(*[c(n).cast("double") for n in names]).alias("feature_values"),
        shown.alias("classes"), bases.alias("base_values"), F.slice("_sums", 1, k).alias("probabilities"),
        F.slice("_sums", k + 1, max(1, k * p)).alias("contributions"),
    )


def additivity_breaks(explained: DataFrame, n_features: int, id_col: str = ID_COL) -> DataFrame:
    """Rows and classes of ``explain`` whose base value and contributions miss the forest's probability:
    id, class, explained and probability."""
    rows = explained.select(c(id_col), "base_values", "probabilities", "contributions", F.posexplode("classes").alias("_k", "class"))
    own = F.slice("contributions", F.col("_k") * n_features + 1, F.lit(n_features))
    total = F.get("base_values", "_k") + F.aggregate(own, F.lit(0.0), lambda a, v: a + v)
    rows = rows.select(c(id_col), "class", total.alias("explained"), F.get("probabilities", "_k").alias("probability"))
    near = F.abs(F.col("explained") - F.col("probability")) <= ADDITIVITY_TOLERANCE
    return rows.where(~F.coalesce(near, F.lit(False)))


def long_form(
    explained: DataFrame, features: list[str], id_col: str = ID_COL, with_values: bool = True, with_output: bool = False
) -> DataFrame:
    """``explain``'s arrays as one row per row, class and feature: id, kept columns, class, feature,
    feature_value (when ``with_values``) and shap_value; ``with_output`` adds base_value and probability."""
    arrays = ("feature_values", "classes", "base_values", "probabilities", "contributions")
    kept = [c(n) for n in explained.columns if n not in arrays]
    rows = explained.select(*kept, *arrays[:4], F.posexplode("contributions").alias("_at", "shap_value"))
    p = max(1, len(features))
    feature, number = F.col("_at") % p, (F.col("_at") / p).cast("int")
    values = [F.get("feature_values", feature).alias("feature_value")] if with_values else []
    output = [F.get("base_values", number).alias("base_value"), F.get("probabilities", number).alias("probability")]
    return rows.select(
        *kept, F.get("classes", number).cast("int").alias("class"), F.get(F.array(*map(F.lit, features)), feature).alias("feature"),
        *values, "shap_value", *(output if with_output else []),
    )


def shap_long(
    df: DataFrame, forest: FlatForest, id_col: str = ID_COL, with_values: bool = True, with_output: bool = False, **options
) -> DataFrame:
    """Tree SHAP value per row, class and feature (options as in ``explain``, columns as in ``long_form``)."""
    return long_form(explain(df, forest, id_col=id_col, **options), forest.features, id_col, with_values, with_output)


def _task_count(df: DataFrame, partitions: int | None) -> int:
    """Tasks for a CPU-bound explanation stage: the caller's choice, else the larger
    of twice the cluster's cores and the session's shuffle partition count (which
    a deployment sizes to its data)."""
    if partitions:
        return partitions
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 2 * spark.sparkContext.defaultParallelism, shuffle)


def force_rows(rows: DataFrame, forest: FlatForest, id_col: str = ID_COL, code_col: str = CODE_COL) -> DataFrame:
    """How each feature pushes a row's true class probability away from the base value: id, class, feature,
    feature_value, shap_value, direction, rank (largest push first), base_value and output_value."""
    return ranked_forces(shap_long(rows, forest, id_col, with_output=True, class_col=code_col), id_col)


def ranked_forces(long: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """The columns of ``force_rows`` from explanations in long form, one class per row."""
    order = F.row_number().over(Window.partitionBy(id_col).orderBy(F.abs("shap_value").desc(), F.col("feature")))
    direction = F.when(F.col("shap_value") > 0, "up").when(F.col("shap_value") < 0, "down").otherwise("none")
    return long.select(id_col, "class", "feature", "feature_value", "shap_value", direction.alias("direction"),
                       order.alias("rank"), "base_value", F.col("probability").alias("output_value"))


def shap_wide(df: DataFrame, forest: FlatForest, class_code: int = 0, id_col: str = ID_COL,
              partitions: int | None = None) -> DataFrame:
    """One row per input row: id and one 32-bit float SHAP value per feature for one class."""
    explained = explain(df, forest, [class_code], id_col, partitions=partitions)
    values = [F.get("contributions", F.lit(i)).cast("float").alias(n) for i, n in enumerate(forest.features)]
    return explained.select(c(id_col), *values)


def base_values(nodes: DataFrame) -> DataFrame:
    """Expected class probability per model and class: mean over trees of root counts / root cover."""
    roots = nodes.filter(F.col("node_id") == 0)
    cover = F.aggregate("class_counts", F.lit(0.0), lambda acc, v: acc + v)
    exploded = roots.select("model_name", "tree_id", cover.alias("cover"),
                            F.posexplode("class_counts").alias("class", "count"))
    return exploded.groupBy("model_name", F.col("class").cast("int").alias("class")).agg(
        F.avg(F.col("count") / F.col("cover")).alias("base_value")
    )


def _reachable(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """model_name, tree_id, node_id and ``steps`` from the root, for the nodes that node 0 leads to by way of ``inner``.

    By pointer doubling: each node knows an ancestor and its distance, and each
    round joins it with that ancestor's own. Rounds grow with the logarithm of the depth.
    """
    tree = ["model_name", "tree_id"]
    edges = inner.select(*tree, F.col("node_id").alias("parent"), F.explode(F.array("left_child", "right_child")).alias("child"))
    roots = nodes.where("node_id = 0").select(*tree, "node_id", F.lit(0).alias("up"), F.lit(0).alias("steps")).distinct()
    walked = edges.select(*tree, F.col("child").alias("node_id"), F.col("parent").alias("up"), F.lit(1).alias("steps"))
    walked = walked.union(roots).checkpoint()
    while not walked.where("up != 0").isEmpty():
        above = walked.select(*tree, F.col("node_id").alias("up"), F.col("up").alias("higher"), F.col("steps").alias("more"))
        joined = walked.join(above, [*tree, "up"])
        walked = joined.select(*tree, "node_id", F.col("higher").alias("up"), (F.col("steps") + F.col("more")).alias("steps")).checkpoint()
    return walked.drop("up")


def impurity_importance(nodes: DataFrame) -> DataFrame:
    """Share of each feature in the impurity that a forest's splits remove: model_name, feature, impurity_importance.

    A split removes its own Gini impurity times its weight less its children's. Each
    tree's shares count alike, and a model's sum to 1. Only splits that scoring
    reaches count; features of others have 0. Copies of a node count once.
    """
    tree = ["model_name", "tree_id"]
    nodes = nodes.dropDuplicates([*tree, "node_id"])
    cover = F.aggregate("class_counts", F.lit(0.0), lambda total, n: total + n)
    squares = F.aggregate("class_counts", F.lit(0.0), lambda total, n: total + n * n)
    impure = nodes.select(*tree, "node_id", "feature", "threshold", "left_child", "right_child", (cover - F.try_divide(squares, cover)).alias("impurity"))
    inner = impure.where("feature is not null and threshold is not null and not isnan(threshold) and left_child >= 0 and right_child >= 0")
    splits = inner.join(_reachable(nodes, inner), [*tree, "node_id"])
    for side in ("left", "right"):
        splits = splits.join(impure.select(*tree, F.col("node_id").alias(f"{side}_child"), F.col("impurity").alias(side)), [*tree, f"{side}_child"])
    removed = splits.groupBy(*tree, "feature").agg(F.sum(F.col("impurity") - F.col("left") - F.col("right")).alias("removed"))
    share = F.try_divide("removed", F.sum("removed").over(Window.partitionBy(*tree)))
    shares = removed.withColumn("share", share).groupBy("model_name", "feature").agg(F.sum("share").alias("share"))
    named = nodes.where("feature is not null").select("model_name", "feature").distinct()
    shares = named.join(shares, ["model_name", "feature"], "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    return shares.select("model_name", "feature", F.try_divide("share", F.sum("share").over(Window.partitionBy("model_name"))).alias("impurity_importance"))


def mean_abs_contribution(rows: DataFrame, forest: FlatForest, id_col: str = ID_COL) -> DataFrame:
    """``feature`` and ``mean_abs_shap``: over all rows, the mean of its absolute contributions summed over classes."""
    values = shap_long(rows, forest, id_col, with_values=False)
    return values.groupBy("feature").agg((F.avg(F.abs("shap_value")) * forest.num_classes).alias("mean_abs_shap"))


def forest_summary(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Per model and tree: nodes, leaves, depth, distinct features tested and root cover.

    No tree is ever gathered into one task.
    """
    tree = ["model_name", "tree_id"]
    walked = _reachable(nodes, nodes.filter(F.col("left_child") >= 0))
    depth = walked.groupBy(*tree).agg(F.max("steps").alias("depth"))
    cover = F.aggregate("class_counts", F.lit(0.0), lambda acc, v: acc + v)
    stats = nodes.groupBy("model_name", "tree_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("left_child") == -1, 1)).alias("leaves"),
        F.countDistinct("feature").alias("features_used"),
        F.max(F.when(F.col("node_id") == 0, cover)).alias("root_cover"),
    )
    out = stats.join(depth, ["model_name", "tree_id"], "left")
    return out.select("model_name", "tree_id", "nodes", "leaves",
                      F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
                      "features_used", "root_cover")


def nodes_from_mllib(spark: SparkSession, model_path: str, model_name: str, features: list[str]) -> DataFrame:
    """Node table of an MLlib random forest saved at ``model_path``.

    MLlib stores each tree's nodes as Parquet under ``<path>/data``; a node's
    ``impurityStats`` are its class weights and a row goes left when its value
    is <= the split threshold. Categorical splits are rejected.
    """
    data = spark.read.parquet(os.path.join(model_path, "data"))
    nd = data.select(F.col("treeID").alias("tree_id"), F.col("nodeData.*"))
    cats = nd.filter((F.col("leftChild") >= 0) & (F.col("split.numCategories") != -1)).limit(1).count()
    if cats:
        raise ValueError("categorical splits are not supported")
    names = F.array(*[F.lit(f) for f in features])
    inner = F.col("leftChild") >= 0
    return nd.select(
        F.lit(model_name).alias("model_name"),
        F.col("tree_id").cast("int"),
        F.col("id").cast("int").alias("node_id"),
        F.when(inner, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(inner, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
        F.col("impurityStats").alias("class_counts"),
    )
