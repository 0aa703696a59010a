"""Hand-written digit jobs (``digit_images``): validation, scaling, exact
nearest neighbours, k-means, PCA, softmax regression and neural networks
trained on Spark, kernel scoring, and model comparison.

Scalers and projections are fitted on training rows only and applied to
every row. Wide linear algebra runs in NumPy inside Arrow-batched tasks;
only model-sized state (scalers, components, centres, weights) reaches the
driver.
"""

from __future__ import annotations

import json
import os
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.random import uniform
from larkspur.operators import class_trees as CT
from larkspur.operators import cluster as CL
from larkspur.operators import decomposition as DC
from larkspur.operators import features as FT
from larkspur.operators import gradient as G
from larkspur.operators import logistic as LG
from larkspur.operators import metrics as M
from larkspur.operators import stages as ST
from larkspur.operators import svm as SV
from larkspur.operators import tuning as TU
from larkspur.operators.selection import stratified_folds
from larkspur.operators.neighbors import dense_knn, rbf_kernel_sums
from larkspur.session import work_dir
from larkspur.sources.archives import read_array_archives
from larkspur.sources.ingest import write_load
from larkspur.sources.loaders import IMAGE_SIZE, digit_images_checked
from larkspur.sources.tables import read_table

SEED = 42
K_NEIGHBOURS = 5
CLASSES = 10


def valid_images(spark: SparkSession, root: str) -> DataFrame:
    return digit_images_checked(read_table(spark, root, "digit_images"))[0]


def load_digit_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated feature rows of 784 doubles; malformed images quarantined with a reason."""
    checked = digit_images_checked(read_table(spark, root, "digit_images"))
    return write_load(*checked, out or work_dir(spark, "digit_images"), "features")


def archived_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the array archives ``writer-<id>-<kind>.npz`` in a folder, one archive per writer and kind.

    Returns (writer_id, labelled, position, features, label): ``labelled`` tells whether the
    archive has labels, ``position`` is the image's place in it.
    """
    rows = read_array_archives(spark, folder)
    writer = F.regexp_extract("path", r"writer-(-?\d+)-[^/]*$", 1)
    return rows.select(
        F.when(writer != "", writer.cast("bigint")).alias("writer_id"), F.col("target").isNotNull().alias("labelled"),
        F.col("row").cast("int").alias("position"), "features", F.col("target").cast("int").alias("label"))


def _train(images: DataFrame) -> DataFrame:
    return images.where(F.col("split") == "train")


def minmax_scaled(images: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Images with features min-max scaled by the training rows' per-dimension range."""
    lo, hi = FT.minmax_arrays(_train(images) if fit_on is None else fit_on, "features")
    return images.withColumn("features", FT.minmax_scale(F.col("features"), lo, hi))


def digit_maxabs_scale(spark: SparkSession, root: str) -> DataFrame:
    images = valid_images(spark, root)
    lo, hi = FT.minmax_arrays(_train(images), "features")
    return images.select("image_id", FT.maxabs_scale(F.col("features"), lo, hi).alias("scaled"))


def digit_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return minmax_scaled(valid_images(spark, root)).select("image_id", F.col("features").alias("scaled"))


def neighbours(scaled: DataFrame) -> DataFrame:
    """Five nearest labelled training images of every test image."""
    queries = scaled.where(F.col("split") == "test").select(F.col("image_id").alias("qid"), "features")
    corpus = _train(scaled).where(F.col("label").isNotNull()).select(F.col("image_id").alias("cid"), "features")
    top = dense_knn(queries, corpus, K_NEIGHBOURS)
    labels = scaled.select(F.col("image_id").alias("cid"), F.col("label").alias("neighbour_label"))
    return top.join(labels, on="cid").select(
        F.col("qid").alias("image_id"), F.col("rank").cast("int"), F.col("cid").alias("neighbour_id"), "distance",
        "neighbour_label",
    )


def digit_knn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return neighbours(minmax_scaled(valid_images(spark, root)))


def vote(neigh: DataFrame, weightings: tuple[str, ...] = ("uniform", "inverse", "softmax")) -> DataFrame:
    """Weighted class votes per (image_id, weighting); ties to the smallest class."""
    per_image = neigh.withColumn("_min", F.min("distance").over(Window.partitionBy("image_id")))
    rows = per_image.select("*", F.explode(F.array(*[F.lit(w) for w in weightings])).alias("weighting"))
    w = (
        F.when(F.col("weighting") == "uniform", F.lit(1.0))
        .when(F.col("weighting") == "softmax", F.exp(F.col("_min") - F.col("distance")))
        .when(F.col("_min") == 0, F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) / F.col("distance"))
    )
    sums = rows.groupBy("image_id", "weighting", "neighbour_label").agg(
        F.round(F.sum(w), 12).alias("votes"), F.first("_min").alias("_min")
    )
    # With inverse weights and an exact match, the smallest class at distance 0 wins: every
    # zero-distance class then gets the same vote, so the class tie-break decides.
    exact = (F.col("weighting") == "inverse") & (F.col("_min") == 0)
    votes = F.when(exact, F.when(F.col("votes") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.col("votes"))
    best = F.min(F.struct((-votes).alias("v"), F.col("neighbour_label").alias("c")))
    return sums.groupBy("image_id", "weighting").agg(best["c"].cast("int").alias("predicted"))


def digit_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    return vote(digit_knn_neighbours(spark, root))


def digit_knn_tuning(spark: SparkSession, root: str, norms: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Leave-one-out accuracy of 5-NN on labelled training images for every distance norm and vote weighting."""
    weightings = ("uniform", "inverse", "softmax")
    labelled = _train(valid_images(spark, root)).where(F.col("label").isNotNull())
    scaled = minmax_scaled(labelled, fit_on=labelled).select("image_id", "features", "label").persist()
    labels = scaled.select("image_id", "label")
    rows = scaled.select(F.col("image_id").alias("qid"), "features")
    scores = []
    for p in norms:
        top = dense_knn(rows, rows.withColumnRenamed("qid", "cid"), K_NEIGHBOURS, exclude_self=True, p=p, block_rows=500)
        neigh = top.join(labels.select(F.col("image_id").alias("cid"), F.col("label").alias("neighbour_label")), on="cid")
        votes = vote(neigh.select(F.col("qid").alias("image_id"), "distance", "neighbour_label"), weightings)
        scores.append(votes.join(labels, "image_id").groupBy("weighting").agg(
            F.count(F.lit(1)).alias("n"), M.accuracy(F.col("label"), F.col("predicted")).alias("accuracy")
        ).select(F.lit(p).alias("p"), "weighting", "n", "accuracy"))
    table = reduce(DataFrame.unionByName, scores)
    # One row per setting, so a single window over all of them stays small.
    place = F.array_position(F.array(*[F.lit(w) for w in weightings]), F.col("weighting"))
    first = F.row_number().over(Window.orderBy(F.desc("accuracy"), "p", place))
    return table.withColumn("best", first == 1)


def digit_knn_holdout_errors(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out 5-NN with uniform votes over labelled training images; one error example per class."""
    labelled = _train(valid_images(spark, root)).where(F.col("label").isNotNull())
    scaled = minmax_scaled(labelled, fit_on=labelled)
    rows = scaled.select(F.col("image_id").alias("qid"), "features")
    top = dense_knn(rows, rows.withColumnRenamed("qid", "cid"), K_NEIGHBOURS, exclude_self=True)
    labels = scaled.select("image_id", "label")
    neigh = top.join(labels.select(F.col("image_id").alias("cid"), F.col("label").alias("neighbour_label")), on="cid")
    neigh = neigh.select(F.col("qid").alias("image_id"), "rank", "cid", "distance", "neighbour_label")
    preds = vote(neigh, ("uniform",)).join(labels, on="image_id")
    ids = neigh.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("rank", "cid"))).alias("_n")).select(
        "image_id", F.col("_n.cid").alias("neighbour_ids"))
    scored = preds.join(ids, on="image_id")
    wrong = F.col("predicted") != F.col("label")
    per_class = scored.groupBy("label").agg(
        F.avg((~wrong).cast("double")).alias("class_accuracy"),
        F.min(F.when(wrong, F.struct("image_id", "predicted", "neighbour_ids"))).alias("e"),
    )
    return per_class.where(F.col("e").isNotNull()).select(
        F.col("label").cast("int"), F.col("e.image_id").alias("image_id"), F.col("e.predicted").alias("predicted"),
        F.col("e.neighbour_ids").alias("neighbour_ids"), "class_accuracy",
    )


def digit_kmeans(spark: SparkSession, root: str, k: int = 5, iterations: int = 5, out: str | None = None) -> DataFrame:
    """k-means++ seeding and five Lloyd steps over all valid images (unscaled); centres written aside."""
    images = valid_images(spark, root).select("image_id", "features").persist()
    seeds = CL.kmeans_pp_seeds(images, k, SEED, id_col="image_id")
    assigned, centres = CL.lloyd(images, seeds, iterations, id_col="image_id")
    out = out or work_dir(spark, "digit_kmeans")
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cluster int, centre array<double>").write.mode(
        "overwrite").parquet(f"{out}/centres")
    spark.createDataFrame([(SEED, k, iterations)], "seed int, k int, iterations int").write.mode("overwrite").parquet(f"{out}/run")
    return assigned.select("image_id", F.col("cluster").cast("int"))


def _train_covariance(spark: SparkSession, root: str):
    scaled = minmax_scaled(valid_images(spark, root))
    return scaled, DC.covariance(_train(scaled), "features")


def digit_pca_components(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    _, (_, _, cov) = _train_covariance(spark, root)
    return spark.createDataFrame(DC.principal_components(cov, k), "component int, eigenvalue double, vector array<double>")


def digit_pca_power(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    _, (_, _, cov) = _train_covariance(spark, root)
    return spark.createDataFrame(DC.power_components(cov, k, SEED), "component int, eigenvalue double, vector array<double>")


def digit_pca_project(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    scaled, (_, _, cov) = _train_covariance(spark, root)
    comps = np.array([v for _, _, v in DC.principal_components(cov, k)]).T
    return DC.project(scaled, "features", comps, ["image_id"])


#: Projected rows that one task of the logistic solver reads.
FIT_ROWS = 20_000


class PcaLogistic:
    """Min-max scaling, projection on leading components, multinomial logistic regression (MLlib)."""

    def __init__(self, k: int = 20, c: float = 1.0):
        self.k, self.c = k, c

    def fit(self, train: DataFrame) -> "PcaLogistic":
        self.lo, self.hi = FT.minmax_arrays(train, "features")
        scaled = train.withColumn("features", FT.minmax_scale(F.col("features"), self.lo, self.hi))
        _, _, cov = DC.covariance(scaled, "features")
        self.components = np.array([v for _, _, v in DC.principal_components(cov, self.k)]).T
        projected = self._project(scaled, ["image_id", "label"])
        n = projected.count()
        # Every step of the solver is a Spark job over these short rows, so its tasks should be few.
        projected = projected.repartition(1 + n // FIT_ROWS)
        lr = LogisticRegression(family="multinomial", regParam=1.0 / (self.c * n), elasticNetParam=0.0,
                                standardization=False, maxIter=200, featuresCol="x", labelCol="label")
        self.model = lr.fit(projected.withColumn("label", F.col("label").cast("double")))
        return self

    def _project(self, scaled: DataFrame, keep: list[str]) -> DataFrame:
        return DC.project(scaled, "features", self.components, keep, out="p").withColumn("x", array_to_vector("p"))

    def predict(self, images: DataFrame, keep: list[str]) -> DataFrame:
        scaled = images.withColumn("features", FT.minmax_scale(F.col("features"), self.lo, self.hi))
        scored = self.model.transform(self._project(scaled, keep))
        return scored.select(*keep, F.col("prediction").cast("int").alias("predicted"))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "logistic"))
        state = {"lo": self.lo, "hi": self.hi, "components": self.components.tolist(), "k": self.k, "c": self.c}
        SparkSession.getActiveSession().createDataFrame([(json.dumps(state),)], "state string").write.mode(
            "overwrite").parquet(os.path.join(path, "transform"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PcaLogistic":
        state = json.loads(spark.read.parquet(os.path.join(path, "transform")).first()["state"])
        obj = cls(state["k"], state["c"])
        obj.lo, obj.hi, obj.components = state["lo"], state["hi"], np.array(state["components"])
        obj.model = LogisticRegressionModel.load(os.path.join(path, "logistic"))
        return obj


def held_out_tenth(labelled: DataFrame, purpose: str = "digit_holdout", share: float = 0.1):
    u = uniform(SEED, purpose, F.col("image_id"))
    return labelled.where(u >= share), labelled.where(u < share)


def accuracy_of(pred: DataFrame) -> float:
    return float(pred.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0] or 0.0)


def digit_pca_logistic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict test images with scaling, 20-component PCA and logistic regression.

    A tenth of the labelled images first measures the accuracy, which is reported; the saved model is then fitted on all.
    """
    images = valid_images(spark, root)
    labelled = _train(images).where(F.col("label").isNotNull())
    fit_part, held = held_out_tenth(labelled)
    held_acc = accuracy_of(PcaLogistic().fit(fit_part).predict(held, ["image_id", "label"]))
    model = PcaLogistic().fit(labelled)
    out = out or work_dir(spark, "digit_pca_logistic")
    model.save(f"{out}/model")
    spark.createDataFrame([(held_acc,)], "held_out_accuracy double").write.mode("overwrite").parquet(f"{out}/report")
    return model.predict(images.where(F.col("split") == "test"), ["image_id"])


# The odd-versus-even grid: polynomial degree, then inverse penalty strength C (degree-major order).
PARITY_DEGREES = [1, 2]
PARITY_C = [0.01, 1.0, 100.0]


def parity_rows(images: DataFrame) -> DataFrame:
    """Labelled training images with target = label mod 2."""
    labelled = _train(images).where(F.col("label").isNotNull())
    return labelled.select("image_id", "features", F.pmod(F.col("label"), F.lit(2)).cast("double").alias("target"))


def digit_parity_grid_search(spark: SparkSession, root: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """Five-fold stratified grid search of odd-versus-even logistic models; the winner is refitted and saved.

    The scaler is fitted inside every fold on that fold's training rows, as a pipeline
    would.  All settings of all folds are fitted until they converge, in the same passes.
    Returns one row per setting with its mean fold accuracy.
    """
    rows = parity_rows(valid_images(spark, root))
    folded = stratified_folds(rows, "target", "image_id", k=folds).persist()
    moments = [m for m in ((f, *FT.minmax_arrays(folded.where(F.col("fold") == f), "features")) for f in range(folds)) if m[1]]

    def fresh(setting: tuple[int, float], held_out: int | None) -> LG.Model:
        used = [m for m in moments if m[0] != held_out]
        lo, hi = np.min([m[1] for m in used], axis=0), np.max([m[2] for m in used], axis=0)
        varied = np.flatnonzero(hi > lo)  # the others are 0 once scaled, and so are their weights
        shift, factor = ST.scaling("minmax", lo[varied], hi[varied], 0.0, 0.0)
        return LG.Model(IMAGE_SIZE, degree=setting[0], c=setting[1], held_out=held_out, used=varied, shift=shift, factor=factor)

    settings = [(degree, c) for degree in PARITY_DEGREES for c in PARITY_C]
    blocks = LG.packed_blocks(folded, "features", "target", "fold")
    models = [fresh(setting, m[0]) for m in moments for setting in settings] if len(moments) > 1 else []
    scores = LG.held_out_accuracy(blocks, LG.fit_models(blocks, models))
    means = [float(np.mean(scores[i :: len(settings)])) if scores else None for i in range(len(settings))]
    best = TU.first_best(means) if scores else 0
    out = out or work_dir(spark, "digit_parity_grid_search")
    if moments:
        (model,) = LG.fit_models(blocks, [fresh(settings[best], None)])
        state = (model.degree, model.c, model.used.tolist(), model.shift.tolist(), model.factor.tolist(), model.params.tolist())
        spark.createDataFrame([state], "degree int, c double, used array<int>, shift array<double>, factor array<double>, params array<double>").write.mode(
            "overwrite").parquet(f"{out}/model/weights")
    folded.unpersist()
    table = [(degree, c, means[i], i == best) for i, (degree, c) in enumerate(settings)]
    return spark.createDataFrame(table, "degree int, c double, mean_accuracy double, chosen boolean")


def softmax_rows(images: DataFrame) -> DataFrame:
    """Labelled training images, min-max scaled, with a constant 1 last; a seeded fifth is 'test'."""
    scaled = minmax_scaled(_train(images)).where(F.col("label").isNotNull())
    part = F.when(uniform(SEED, "digit_fifth", F.col("image_id")) < 0.2, "test").otherwise("train")
    return scaled.select("image_id", F.concat("features", F.array(F.lit(1.0))).alias("x"), "label", part.alias("part"))


def _epoch_table(spark: SparkSession, hist, loss_col: str | None, loss_name: str = "loss") -> DataFrame:
    hist = hist.copy()
    hist["acc"] = hist["correct"] / hist["n"]
    acc = hist.pivot(index="epoch", columns="split", values="acc")
    if loss_col is None:
        rows = [(int(e), float(acc.loc[e, "train"]), float(acc.loc[e, "test"])) for e in acc.index]
        return spark.createDataFrame(rows, "epoch int, train_accuracy double, test_accuracy double")
    hist["loss"] = hist[loss_col] / hist["n"]
    loss = hist.pivot(index="epoch", columns="split", values="loss")
    rows = [(int(e), float(loss.loc[e, "train"]), float(loss.loc[e, "test"]), float(acc.loc[e, "train"]),
             float(acc.loc[e, "test"])) for e in acc.index]
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_loss double, train_accuracy double, test_accuracy double")


def digit_softmax_sgd(spark: SparkSession, root: str) -> DataFrame:
    """Softmax regression by mini-batch SGD (batch 10, lr 0.005, 10 epochs); loss and accuracy per epoch."""
    rows = softmax_rows(valid_images(spark, root))
    cfg = G.SGDConfig(epochs=10, batch_size=10, lr=0.005, seed=SEED)
    _, hist = G.train(rows, G.Softmax(CLASSES), cfg, id_col="image_id", features="x", split="part")
    return _epoch_table(spark, hist, "cross_entropy")


def digit_mlp_sgd(spark: SparkSession, root: str) -> DataFrame:
    """A 20-unit ReLU network trained by mini-batch backpropagation; accuracy per epoch."""
    rows = softmax_rows(valid_images(spark, root)).withColumn("x", F.slice("x", 1, IMAGE_SIZE))
    cfg = G.SGDConfig(epochs=10, batch_size=10, lr=0.01, seed=SEED)
    _, hist = G.train(rows, G.ReluNetwork(20, CLASSES), cfg, id_col="image_id", features="x", split="part")
    return _epoch_table(spark, hist, None)


def digit_svm_decision(spark: SparkSession, root: str, gamma: float = 1.0 / IMAGE_SIZE, bias: float = 0.5) -> DataFrame:
    """Kernel decision values of test images against a stand-in model: classes 0 (+1) and 1 (-1)."""
    scaled = minmax_scaled(valid_images(spark, root))
    support = _train(scaled).where(F.col("label").isin(0, 1)).select(
        F.col("image_id").alias("cid"), "features", F.when(F.col("label") == 0, 1.0).otherwise(-1.0).alias("coef"))
    queries = scaled.where(F.col("split") == "test").select(F.col("image_id").alias("qid"), "features")
    sums = rbf_kernel_sums(queries, support, gamma).drop("key")
    decision = F.coalesce(F.col("kernel_sum"), F.lit(0.0)) + F.lit(bias)
    return queries.select("qid").join(sums, on="qid", how="left").select(
        F.col("qid").alias("image_id"), decision.alias("decision"), F.when(decision > 0, 0).otherwise(1).alias("predicted"))


class DigitNetwork:
    """Max-abs scaling and a 500-unit ReLU network (Adam, L2), trained on Spark and saved as tables."""

    def __init__(self, hidden: int = 500, l2: float = 1e-4, max_epochs: int = 200, batch: int = 200, lr: float = 1e-3,
                 tol: float = 1e-4, patience: int = 2):
        self.hidden, self.l2, self.max_epochs, self.batch, self.lr = hidden, l2, max_epochs, batch, lr
        self.tol, self.patience = tol, patience

    def _net(self) -> G.ReluNetwork:
        return G.ReluNetwork(self.hidden, CLASSES, l2=self.l2, glorot=True)

    def _stop(self, hist) -> bool:
        train = hist[hist["split"] == "train"].sort_values("epoch")
        loss = (train["cross_entropy"] / train["n"]).tolist()
        if len(loss) <= self.patience:
            return False
        best_before = min(loss[: -self.patience])
        return min(loss[-self.patience :]) > best_before - self.tol

    def fit(self, labelled: DataFrame) -> "DigitNetwork":
        lo, hi = FT.minmax_arrays(labelled, "features")
        self.scale = [max(abs(a), abs(b)) or 1.0 for a, b in zip(lo, hi)]
        rows = labelled.select("image_id", FT.maxabs_scale(F.col("features"), lo, hi).alias("x"), "label",
                               F.lit("train").alias("part"))
        # Twenty local epochs per averaging round keep the number of Spark passes small.
        cfg = G.SGDConfig(epochs=self.max_epochs // 20, batch_size=self.batch, lr=self.lr, seed=SEED, adam=True,
                          local_epochs=20)
        self.params, self.history = G.train(rows, self._net(), cfg, id_col="image_id", features="x", split="part",
                                            stop=self._stop)
        return self

    def predict(self, images: DataFrame, keep: list[str]) -> DataFrame:
        scaled = images.withColumn("x", F.zip_with(F.col("features"), F.lit(self.scale), lambda x, s: x / s))
        return G.score(scaled.select(*keep, "x"), self._net(), self.params, features="x", keep=keep).withColumn(
            "predicted", F.col("predicted").cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, list(p.shape), p.ravel().tolist()) for i, p in enumerate(self.params)]
        spark.createDataFrame(rows, "layer int, shape array<int>, weights array<double>").write.mode("overwrite").parquet(
            os.path.join(path, "layers"))
        spark.createDataFrame([(self.scale, self.hidden)], "scale array<double>, hidden int").write.mode(
            "overwrite").parquet(os.path.join(path, "scaler"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigitNetwork":
        scaler = spark.read.parquet(os.path.join(path, "scaler")).first()
        net = cls(hidden=scaler["hidden"])
        net.scale = list(scaler["scale"])
        layers = sorted(spark.read.parquet(os.path.join(path, "layers")).collect(), key=lambda r: r["layer"])
        net.params = [np.array(r["weights"]).reshape(r["shape"]) for r in layers]
        return net


def digit_mlp_train_predict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit scaling and the network, save them, reload in a separate step and predict the test images.

    A tenth of the labelled images first measures the accuracy, which is reported; the saved network is then fitted on all.
    """
    images = valid_images(spark, root)
    labelled = _train(images).where(F.col("label").isNotNull())
    out = out or work_dir(spark, "digit_network")
    fit_part, held = held_out_tenth(labelled)
    held_acc = accuracy_of(DigitNetwork().fit(fit_part).predict(held, ["image_id", "label"]))
    DigitNetwork().fit(labelled).save(spark, f"{out}/model")
    spark.createDataFrame([(held_acc,)], "held_out_accuracy double").write.mode("overwrite").parquet(f"{out}/report")
    reloaded = DigitNetwork.load(spark, f"{out}/model")
    return reloaded.predict(images.where(F.col("split") == "test"), ["image_id"])


def digit_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of 5-NN, PCA + logistic regression and softmax SGD, scored in one pass."""
    labelled = _train(valid_images(spark, root)).where(F.col("label").isNotNull())
    held_mask = uniform(SEED, "digit_compare", F.col("image_id")) < 0.2
    rest, held = labelled.where(~held_mask), labelled.where(held_mask)
    lo, hi = FT.minmax_arrays(rest, "features")

    def scale(df: DataFrame) -> DataFrame:
        return df.withColumn("features", FT.minmax_scale(F.col("features"), lo, hi))

    queries = scale(held).select(F.col("image_id").alias("qid"), "features")
    corpus = scale(rest).select(F.col("image_id").alias("cid"), "features")
    neigh = dense_knn(queries, corpus, K_NEIGHBOURS).join(
        rest.select(F.col("image_id").alias("cid"), F.col("label").alias("neighbour_label")), on="cid"
    ).select(F.col("qid").alias("image_id"), "rank", "cid", "distance", "neighbour_label")
    knn = vote(neigh, ("uniform",)).select("image_id", F.col("predicted").alias("knn"))
    pca = PcaLogistic().fit(rest).predict(held, ["image_id"]).withColumnRenamed("predicted", "pca_logistic")
    rows = scale(labelled).select("image_id", F.concat("features", F.array(F.lit(1.0))).alias("x"), "label",
                                  F.when(held_mask, "test").otherwise("train").alias("part"))
    cfg = G.SGDConfig(epochs=10, batch_size=10, lr=0.005, seed=SEED)
    params, _ = G.train(rows, G.Softmax(CLASSES), cfg, id_col="image_id", features="x", split="part")
    soft = G.score(rows.where(F.col("part") == "test"), G.Softmax(CLASSES), params, features="x",
                   keep=["image_id"]).select("image_id", F.col("predicted").cast("int").alias("softmax"))
    joined = held.select("image_id", "label").join(knn, on="image_id").join(pca, on="image_id").join(soft, on="image_id")
    long = joined.unpivot(["image_id", "label"], ["knn", "pca_logistic", "softmax"], "model", "predicted")
    return long.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )


def digit_decision_grid(spark: SparkSession, root: str, steps: int = 50) -> DataFrame:
    """A logistic classifier on the first two principal components, evaluated on a 50 x 50 grid.

    The grid spans the training rows' range of both components; each grid
    point carries the predicted class and its probability: the table behind
    a decision-region plot.
    """
    images = valid_images(spark, root)
    labelled = _train(images).where(F.col("label").isNotNull())
    model = PcaLogistic(k=2).fit(labelled)
    scaled = labelled.withColumn("features", FT.minmax_scale(F.col("features"), model.lo, model.hi))
    pts = model._project(scaled, ["image_id"]).select(F.col("p")[0].alias("a"), F.col("p")[1].alias("b"))
    a0, a1, b0, b1 = pts.agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).first()
    idx = F.sequence(F.lit(0), F.lit(steps - 1))
    grid = spark.range(1).select(F.explode(idx).alias("gx")).select("gx", F.explode(idx).alias("gy"))
    x = F.lit(a0) + F.col("gx") * F.lit((a1 - a0) / (steps - 1))
    y = F.lit(b0) + F.col("gy") * F.lit((b1 - b0) / (steps - 1))
    pts_grid = grid.select(F.col("gx").cast("int"), F.col("gy").cast("int"), x.alias("x"), y.alias("y")).withColumn(
        "x_vec", array_to_vector(F.array("x", "y")))
    scored = model.model.setFeaturesCol("x_vec").transform(pts_grid)
    return scored.select(
        "gx", "gy", "x", "y", F.col("prediction").cast("int").alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def one_vs_one_rows(scaled: DataFrame) -> DataFrame:
    """Every labelled row once per class pair (i < j) it belongs to: key = 10 i + j, y = +1 for i, -1 for j."""
    others = F.filter(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda o: o != F.col("label"))
    rows = scaled.select("image_id", "features", "label", F.explode(others).alias("other"))
    i, j = F.least("label", "other"), F.greatest("label", "other")
    return rows.select((i * 10 + j).cast("long").alias("key"), F.col("image_id").alias("id"), "features",
                       F.when(F.col("label") == i, 1.0).otherwise(-1.0).alias("y"))


def pairwise_vote(decisions: DataFrame) -> DataFrame:
    """Each pair votes i when its decision is strictly positive, else j; most votes wins, ties to the smaller class."""
    winner = F.when(F.col("decision") > 0, F.floor(F.col("key") / 10)).otherwise(F.col("key") % 10).cast("int")
    votes = decisions.groupBy("qid", winner.alias("cls")).agg(F.count(F.lit(1)).alias("v"))
    return votes.groupBy("qid").agg(F.min(F.struct((-F.col("v")).alias("nv"), F.col("cls")))["cls"].alias("predicted"))


def svm_decisions(state_support: DataFrame, bias: dict, queries: DataFrame, gamma: float) -> DataFrame:
    """Decision values of every query for every pair, from support vectors in blocks."""
    keys = sorted(bias)
    support = state_support.select(F.col("id").alias("cid"), "features", "coef", "key")
    q = queries.select("qid", "features", F.explode(F.array(*[F.lit(k).cast("long") for k in keys])).alias("key"))
    sums = rbf_kernel_sums(q, support, gamma)
    bias_map = F.create_map(*[x for k in keys for x in (F.lit(k).cast("long"), F.lit(bias[k]))])
    return q.select("qid", "key").join(sums, on=["qid", "key"], how="left").select(
        "qid", "key", (F.coalesce(F.col("kernel_sum"), F.lit(0.0)) + F.element_at(bias_map, F.col("key"))).alias("decision"))


def digit_svm_one_vs_one(spark: SparkSession, root: str, gamma: float = 1.0 / IMAGE_SIZE, c: float = 1.0,
                         out: str | None = None) -> DataFrame:
    """RBF SVMs for all 45 class pairs solved together until they converge, pairwise vote on test images.

    A tenth of the labelled images first measures the accuracy, which is reported; the saved models are then fitted on all.
    """
    scaled = minmax_scaled(valid_images(spark, root))
    labelled = _train(scaled).where(F.col("label").isNotNull())
    out = out or work_dir(spark, "digit_svm")

    def fit(rows: DataFrame) -> tuple[DataFrame, dict]:
        state, bias, _ = SV.train(one_vs_one_rows(rows), c=c, gamma=gamma)
        return SV.support_vectors(state), bias

    def ids(images: DataFrame) -> DataFrame:
        return images.select(F.col("image_id").alias("qid"), "features")

    fit_part, held = held_out_tenth(labelled)
    voted = pairwise_vote(svm_decisions(*fit(fit_part), ids(held), gamma)).withColumnRenamed("qid", "image_id")
    held_acc = accuracy_of(voted.join(held.select("image_id", "label"), "image_id"))
    spark.createDataFrame([(held_acc,)], "held_out_accuracy double").write.mode("overwrite").parquet(f"{out}/report")
    support, bias = fit(labelled)
    support.select("key", "id", "alpha", "coef").write.mode("overwrite").parquet(f"{out}/support")
    spark.createDataFrame([(int(k), float(v)) for k, v in bias.items()], "key long, bias double").write.mode(
        "overwrite").parquet(f"{out}/bias")
    support = spark.read.parquet(f"{out}/support").join(labelled.select(F.col("image_id").alias("id"), "features"), on="id")
    test = ids(scaled.where(F.col("split") == "test"))
    return pairwise_vote(svm_decisions(support, bias, test, gamma)).select(
        F.col("qid").alias("image_id"), F.col("predicted").cast("int"))


STAGE_COMPONENTS = [0, 20]


def _fold_moments(folded: DataFrame, folds: int) -> list[tuple]:
    """Rows, mean, covariance and range of the pixels of each fold."""
    out = []
    for f in range(folds):
        part = folded.where(F.col("fold") == f)
        if not part.isEmpty():
            out.append((f, *DC.covariance(part, "features"), *map(np.array, FT.minmax_arrays(part, "features"))))
    return out


def _pooled(moments: list[tuple]) -> tuple:
    """The moments of several folds together."""
    n = sum(m[1] for m in moments)
    mean = sum(m[1] * m[2] for m in moments) / n
    covariance = sum(m[1] * (m[3] + np.outer(m[2] - mean, m[2] - mean)) for m in moments) / n
    return mean, covariance, np.min([m[4] for m in moments], axis=0), np.max([m[5] for m in moments], axis=0)


def digit_stage_search(spark: SparkSession, root: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """Six chains of scaling, projection and logistic regression, scored by cross-validation.

    Every stage is fitted without the held-out fold: scalings and projections follow from the
    moments of the other folds, and all classifiers are fitted in the same passes.  The best
    chain is then fitted on all labelled images, saved as one pipeline model, reloaded, and
    its predictions of the test images written next to it with a check of the reload.
    """
    images = valid_images(spark, root)
    labelled = _train(images).where(F.col("label").isNotNull())
    folded = stratified_folds(labelled, "label", "image_id", k=folds).persist()
    moments = _fold_moments(folded, folds)
    models, chains = [], [(kind, k) for kind in ST.SCALINGS for k in STAGE_COMPONENTS]
    for held_out in [m[0] for m in moments] if len(moments) > 1 else []:
        mean, covariance, lo, hi = _pooled([m for m in moments if m[0] != held_out])
        for kind, k in chains:
            shift, factor = ST.scaling(kind, lo, hi, mean, np.sqrt(np.diag(covariance)))
            leading = DC.principal_components(covariance * np.outer(factor, factor), k) if k else []
            matrix = np.array([v for _, _, v in leading]).T if k else None
            models.append(LG.Model(IMAGE_SIZE, CLASSES, held_out=held_out, shift=shift, factor=factor, components=matrix))
    blocks = LG.packed_blocks(folded, "features", "label", "fold")
    scores = LG.held_out_accuracy(blocks, LG.fit_models(blocks, models))
    means = [float(np.mean(scores[i :: len(chains)])) if scores else None for i in range(len(chains))]
    best = TU.first_best(means) if scores else 0
    out = out or work_dir(spark, "digit_stage_search")
    if moments:
        kind, k = chains[best]
        stages = [ST.ArrayScaler(kind=kind), *([ST.ArrayProjector(k=k)] if k else []), ST.ArrayLogistic(classes=CLASSES)]
        chain = Pipeline(stages=stages).fit(labelled)
        chain.write().overwrite().save(f"{out}/model")
        test = images.where(F.col("split") == "test")
        predict_saved_chain(spark, f"{out}/model", test).write.mode("overwrite").parquet(f"{out}/predictions")
        before = chain.transform(test).select("image_id", F.col("predicted").alias("before"))
        differ = before.join(spark.read.parquet(f"{out}/predictions"), "image_id", "full_outer").where(~F.col("before").eqNullSafe(F.col("predicted"))).count()
        spark.createDataFrame([(differ == 0, differ)], "reload_equal boolean, differing long").write.mode("overwrite").parquet(f"{out}/reload_check")
    folded.unpersist()
    table = [(kind, k, means[i], i == best) for i, (kind, k) in enumerate(chains)]
    return spark.createDataFrame(table, "scaling string, components int, mean_accuracy double, chosen boolean")


def predict_saved_chain(spark: SparkSession, model: str, images: DataFrame) -> DataFrame:
    """Predictions of images by a chain that :func:`digit_stage_search` saved earlier."""
    return PipelineModel.load(model).transform(images).select("image_id", "predicted")


def _tree_rows(images: DataFrame) -> DataFrame:
    """Labelled training images; every fourth id is held out."""
    held = F.pmod(F.col("image_id"), F.lit(4)) == 0
    return _train(images).where(F.col("label").isNotNull()).select("image_id", "features", "label", held.alias("held"))


def _share_right(leaves: list, side: str) -> float | None:
    counts = [(getattr(leaf, side), leaf.prediction) for leaf in leaves]
    total = sum(sum(c) for c, _ in counts)
    return float(sum(c[k] for c, k in counts) / total) if total else None


def digit_tree_depth_sweep(spark: SparkSession, root: str, deepest: int = 10) -> DataFrame:
    """Leaves and accuracy of one entropy tree for every depth limit; the deepest tree holds all the others."""
    rows = _tree_rows(valid_images(spark, root)).persist()
    one = rows.select(F.lit(0).alias("tree"), "features", "label", F.when(F.col("held"), 0.0).otherwise(1.0).alias("weight"))
    nodes = CT.grow_class_trees(one, CLASSES, deepest) if not rows.where("not held").isEmpty() else []
    rows.unpersist()
    table = []
    for limit in range(deepest + 1):
        leaves = CT.leaves_at(nodes, limit)
        table.append((limit, len(leaves), _share_right(leaves, "grown"), _share_right(leaves, "held_out")))
    return spark.createDataFrame(table, "max_depth int, leaves long, train_accuracy double, test_accuracy double")


def digit_forest_bagging(spark: SparkSession, root: str, trees: int = 10, depth: int = 3) -> DataFrame:
    """Accuracy of two random forests, one on bootstrap samples and one on all rows, grown in the same passes."""
    rows = _tree_rows(valid_images(spark, root)).persist()
    grown = rows.where("not held").select(F.col("image_id").alias("id"), "features", "label")
    bagged = CT.exact_samples(grown, trees, SEED).join(grown, "id").select("tree", "features", "label", F.col("weight").cast("double").alias("weight"))
    whole = grown.select(F.explode(F.sequence(F.lit(trees), F.lit(2 * trees - 1))).alias("tree"), "features", "label", F.lit(1.0).alias("weight"))
    mask = lambda: uniform(SEED, "tree_mask", "tree", "node", "feature") < 0.5
    samples = bagged.unionByName(whole).persist()
    nodes = CT.grow_class_trees(samples, CLASSES, depth, mask) if not grown.isEmpty() else []
    table = []
    for bagging in (False, True):
        mine = [n for n in nodes if (n.tree < trees) == bagging]
        guess = CT.forest_prediction(F.col("features"), mine, CLASSES) if mine else F.lit(None)
        right = rows.select("held", (guess == F.col("label")).cast("double").alias("right"))
        share = {r["held"]: (r["n"], r["share"]) for r in right.groupBy("held").agg(F.count(F.lit(1)).alias("n"), F.avg("right").alias("share")).collect()}
        table.append((bagging, share.get(True, (0, None))[0], share.get(False, (0, None))[1], share.get(True, (0, None))[1]))
    samples.unpersist()
    rows.unpersist()
    return spark.createDataFrame(table, "bagging boolean, n long, train_accuracy double, test_accuracy double")
