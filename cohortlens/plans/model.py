"""The early-warning classifier: design matrix, split, random forest, evaluation, explanation.

``fit_risk_model`` does the whole job once per state of the input files, cutoff
fraction and forest settings in a Spark application, so the queries that report on
the same model (predictions, metrics, importances, correlations, scoring) share it.
Every step writes its output to a fresh folder under the shared root: the
feature table, the split, the fitted model with its predictor layout, test
predictions, the class report, the AUC and the importances.  ``load_risk_model``
reads the model back from that folder for scoring in a later session.

The forest is kept in memory whole, so it is fitted on at most
``ForestSettings.fit_rows`` training rows, drawn in class proportion.  Splitting,
scoring and evaluation cover every row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import round_half_even, safe_ratio
from cohortlens.operators import balancing, encoding, forest, metrics, sampling, stats
from cohortlens.operators.features import DEFAULT_FRACTION, FEATURE_COLUMNS
from cohortlens.operators.profile import single_row
from cohortlens.plans.features import FEATURE_INPUTS, feature_frame
from cohortlens.session import new_output_dir, write_parquet
from cohortlens.sources.tables import file_state, read_tables

log = logging.getLogger(__name__)

LABEL = "passed_course"
ROW_ID = "enrolment_instance_id"
# Numeric predictors, in feature-table order (all numeric columns but the label).
NUMERIC_PREDICTORS = [c for c in FEATURE_COLUMNS if c not in
                      (LABEL, ROW_ID, "region", "code_module", "code_presentation")]
CATEGORICAL_PREDICTORS = ["region", "code_module", "code_presentation"]
# Quantities that oversampling may interpolate; the other predictors are codes and are copied.
INTERPOLATED = ["date_registration", "studied_credits", "num_of_prev_attempts", "sum_click", "days_clicked",
                "early_weighted_avg_score"]
SWEEP_FRACTIONS = [0.10, 0.25, 0.50]
# Forests that are grown side by side and then joined to one.
GROVES = 12
# Training rows in a partition at most.  Each partition keeps statistics of all growing nodes, most of which hold few rows.
GROVE_ROWS = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings: 100 Gini trees on bootstrap samples, sqrt(p) features per split."""
    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 128
    seed: int = 42
    test_fraction: float = 0.2
    threshold: float = 0.5
    # Memory for one iteration's split statistics; more lets one pass grow more nodes.
    node_memory_mb: int = 2048
    # Training rows the forest is fitted on at most; the trees grow with them.
    fit_rows: int = 1_000_000


@dataclass
class FittedRisk:
    """Everything one fit produced, each frame read back from its written copy."""
    out_dir: str
    features: DataFrame
    spec: encoding.DesignSpec
    split: DataFrame
    model: RandomForestClassificationModel
    # Test rows with all feature columns, their prediction and their pass probability.
    scored_test: DataFrame
    settings: ForestSettings
    report: DataFrame | None = None
    auc: DataFrame | None = None

    @property
    def test_predictions(self) -> DataFrame:
        return self.scored_test.select(ROW_ID, LABEL, "prediction", "probability_pass")


_FITTED: dict[tuple, FittedRisk] = {}


def design_spec(spark: SparkSession, folder: str, features: DataFrame) -> encoding.DesignSpec:
    """Predictor layout: region levels from all of student_info, module and run levels from the features."""
    info = read_tables(spark, folder, ["student_info"])["student_info"]
    levels = {"region": encoding.sorted_levels(info, "region")}
    levels.update(encoding.sorted_levels_of(features, ["code_module", "code_presentation"]))
    return encoding.DesignSpec(list(NUMERIC_PREDICTORS), levels)


def _forest(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, maxBins=settings.max_bins, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
        minInstancesPerNode=1, seed=settings.seed, cacheNodeIds=True,
        maxMemoryInMB=settings.node_memory_mb)


def fit_forest(rows: DataFrame, spec: encoding.DesignSpec, settings: ForestSettings) -> RandomForestClassificationModel:
    """Fit the forest on labelled ``rows``, or on ``fit_rows`` of them in class proportion if there are more."""
    n = rows.count()
    if n > settings.fit_rows:
        drawn = sampling.stratified_split(rows, LABEL, ROW_ID, Fraction(settings.fit_rows, n), settings.seed + 1,
                                          flag="_drawn")
        rows = drawn.where("_drawn").drop("_drawn")
    train = encoding.vector_assembler(rows, spec).withColumn("label", F.col(LABEL).cast("double"))
    parts = -(-min(n, settings.fit_rows) // GROVE_ROWS) or 1
    train = train.repartition(parts, ROW_ID).sortWithinPartitions(ROW_ID).select("features", "label").persist()
    try:
        return _grow(train, settings)
    finally:
        train.unpersist()


def _grow(train: DataFrame, settings: ForestSettings) -> RandomForestClassificationModel:
    """Grow the trees in up to ``GROVES`` forests at a time, each with a seed of its own, and join them to one.

    The cluster is kept busy by different trees, not by cutting the rows into many partitions.
    """
    count = min(GROVES, settings.num_trees)
    shares = [settings.num_trees * (i + 1) // count - settings.num_trees * i // count for i in range(count)]
    groves = [replace(settings, num_trees=trees, seed=settings.seed + 1000 * i, node_memory_mb=max(settings.node_memory_mb // count, 1))
              for i, trees in enumerate(shares)]
    with ThreadPoolExecutor(max_workers=count) as pool:
        grown = list(pool.map(lambda grove: _forest(grove).fit(train), groves))
    trees = [tree for grove in grown for tree in grove._java_obj.trees()]
    context = train.sparkSession.sparkContext
    package = context._jvm.org.apache.spark.ml.classification
    joined = context._gateway.new_array(package.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        joined[i] = tree
    whole = package.RandomForestClassificationModel(joined, grown[0].numFeatures, grown[0].numClasses)
    whole.set(whole.numTrees(), len(trees))
    return RandomForestClassificationModel(whole)


def score(model: RandomForestClassificationModel, spec: encoding.DesignSpec, rows: DataFrame,
          threshold: float = 0.5) -> DataFrame:
    """Rows with ``probability_pass`` (mean of the trees' class-1 leaf shares) and the 0/1 prediction."""
    assembled = encoding.vector_assembler(rows, spec)
    return (assembled.withColumn("probability_pass", forest.pass_probability(model, rows.sparkSession))
                     .withColumn("prediction", (F.col("probability_pass") > F.lit(threshold)).cast("int"))
                     .drop("features"))


def fit_risk_model(spark: SparkSession, folder: str, fraction: float = DEFAULT_FRACTION,
                   settings: ForestSettings = ForestSettings(), features: DataFrame | None = None) -> FittedRisk:
    """Build features, split, fit the forest on training rows, score test rows; write every output.

    ``features`` is the stored feature table at ``fraction``, if there is one already.
    """
    inputs = tuple(file_state(spark, folder, name) for name in FEATURE_INPUTS)
    key = (spark.sparkContext.applicationId, folder, inputs, float(fraction), settings)
    if key in _FITTED:
        return _FITTED[key]
    out = new_output_dir(spark, "risk_model")
    if features is None:
        features = write_parquet(feature_frame(spark, folder, fraction), f"{out}/features")
    spec = design_spec(spark, folder, features)
    split = write_parquet(sampling.stratified_split(features, LABEL, ROW_ID, settings.test_fraction,
                                                    settings.seed), f"{out}/split")
    model = fit_forest(split.where(~F.col("in_test")), spec, settings)
    forest.save_forest(model, f"{out}/model")
    spark.createDataFrame([(c, spec.levels[c]) for c in spec.levels], "predictor string, levels array<string>") \
         .coalesce(1).write.parquet(f"{out}/levels")
    scored = write_parquet(score(model, spec, split.where(F.col("in_test")), settings.threshold),
                           f"{out}/test_predictions")
    fitted = FittedRisk(out, features, spec, split, model, scored, settings)
    fitted.report = write_parquet(metrics.classification_report(fitted.test_predictions).coalesce(1),
                                  f"{out}/classification_report")
    fitted.auc = write_parquet(metrics.roc_auc(fitted.test_predictions).coalesce(1), f"{out}/roc_auc")
    importance_table(spark, fitted).coalesce(1).write.parquet(f"{out}/feature_importance")
    log.info("risk model written to %s", out)
    _FITTED[key] = fitted
    return fitted


def load_risk_model(spark: SparkSession, saved: str) -> tuple[RandomForestClassificationModel, encoding.DesignSpec]:
    """The forest and its predictor layout from the folder that a fit has written (``FittedRisk.out_dir``)."""
    levels = {r.predictor: list(r.levels) for r in spark.read.parquet(f"{saved}/levels").collect()}
    spec = encoding.DesignSpec(list(NUMERIC_PREDICTORS), {c: levels[c] for c in CATEGORICAL_PREDICTORS})
    return forest.load_forest(f"{saved}/model"), spec


def importance_table(spark: SparkSession, fitted: FittedRisk, top: int | None = None) -> DataFrame:
    """Predictors ranked by impurity importance (descending, ties by name): (rank, feature, importance)."""
    names = fitted.spec.names()
    values = fitted.model.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, values), key=lambda nv: (-nv[1], nv[0]))
    if top is not None:
        ranked = ranked[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def one_hot_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long design matrix of the feature table: numeric predictors and indicators equal to 1."""
    features = write_parquet(feature_frame(spark, folder), new_output_dir(spark, "design_input"))
    info = read_tables(spark, folder, ["student_info"])["student_info"]
    sources = {"region": info, "code_module": features, "code_presentation": features}
    return encoding.long_design(features, NUMERIC_PREDICTORS, sources)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of labelled feature rows with exact class quotas."""
    # The split runs several actions over its input, so the feature table is stored once first.
    features = write_parquet(feature_frame(spark, folder), new_output_dir(spark, "split_input"))
    split = sampling.stratified_split(features, LABEL, ROW_ID, 0.2, 42)
    return split.select(ROW_ID, LABEL, "in_test")


def risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics of the forest on the test rows: sizes, accuracy, AUC, at-risk recall and precision."""
    fitted = fit_risk_model(spark, folder)
    return summary_row(fitted)


def summary_row(fitted: FittedRisk) -> DataFrame:
    """One row: train and test sizes, accuracy, AUC, and recall and precision of the at-risk class."""
    sizes = fitted.split.agg(F.count_if(~F.col("in_test")).cast("bigint").alias("train_rows"),
                             F.count_if(F.col("in_test")).cast("bigint").alias("test_rows"))
    report = fitted.report if fitted.report is not None else metrics.classification_report(fitted.test_predictions)
    cells = report.agg(
        F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "0", F.col("recall"))).alias("fail_recall"),
        F.max(F.when(F.col("label") == "0", F.col("precision"))).alias("fail_precision"))
    auc = (fitted.auc if fitted.auc is not None else metrics.roc_auc(fitted.test_predictions)).select("roc_auc")
    merged = single_row(sizes, cells, auc)
    return merged.select("train_rows", "test_rows", "accuracy", "roc_auc", "fail_recall", "fail_precision")


def forest_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and pass probability of every test row."""
    return fit_risk_model(spark, folder).test_predictions


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    return fit_risk_model(spark, folder).report


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the pass probability on the test rows."""
    return fit_risk_model(spark, folder).auc


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most important predictors, importance rounded half to even at 3 places."""
    table = importance_table(spark, fit_risk_model(spark, folder), top=10)
    return table.select("rank", "feature", round_half_even("importance", 3).alias("importance"))


def top_feature_correlation(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """Correlation matrix of the most important predictors over all design-matrix rows."""
    fitted = fit_risk_model(spark, folder)
    names = [r.feature for r in importance_table(spark, fitted, top=top).collect()]
    wide = fitted.features.select(*[expr.alias(n) for n, expr in
                                    encoding.indicator_columns(fitted.spec, names).items()])
    return stats.correlation_matrix(wide, names)


def at_risk_scoring(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Score every feature row and flag those at risk of not passing.

    ``saved`` names the folder of an earlier fit whose forest is to be used; without it, one is fitted.
    """
    threshold = ForestSettings().threshold
    if saved is None:
        fitted = fit_risk_model(spark, folder)
        model, spec, features = fitted.model, fitted.spec, fitted.features
    else:
        model, spec = load_risk_model(spark, saved)
        features = feature_frame(spark, folder)
    table = score(model, spec, features, threshold).select(
        ROW_ID, "code_module", "code_presentation", LABEL, "probability_pass",
        (F.col("probability_pass") < F.lit(threshold)).alias("at_risk"))
    return write_parquet(table, new_output_dir(spark, "at_risk_scores"))


def risk_errors_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Missed failing students and false alarms of the forest on the test rows, per demographic group.

    A row per factor and level: codes as plain decimals, region as its text; rows without a value are left out.
    """
    factors = ["gender", "age_band", "highest_education", "imd_band", "disability", "region"]
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
                                 for f in factors]))
    rows = fit_risk_model(spark, folder).scored_test.select(levels.alias("g"), LABEL, "prediction") \
        .where(F.col("g.level").isNotNull())
    failed, passed = F.col(LABEL) == 0, F.col(LABEL) == 1
    counts = rows.groupBy("g.factor", "g.level").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(failed).alias("failed"),
        F.count_if(failed & (F.col("prediction") == 1)).alias("missed"),
        F.count_if(passed & (F.col("prediction") == 0)).alias("false_alarms"))
    return counts.select("*", safe_ratio("missed", "failed").alias("miss_rate"),
                         safe_ratio("false_alarms", F.col("test_rows") - F.col("failed")).alias("false_alarm_rate"))


def next_presentation_forecast(spark: SparkSession, folder: str,
                               settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Train on past presentations and test on the latest one, as for a new cohort.

    A row per module of the latest presentation and one for all of them (``code_module`` NULL);
    no rows when there is no earlier presentation to learn from.
    """
    out = new_output_dir(spark, "next_presentation")
    features = write_parquet(feature_frame(spark, folder), f"{out}/features")
    labelled = features.where(F.col(LABEL).isNotNull())
    latest = labelled.agg(F.max("code_presentation")).first()[0]
    past = labelled.where(F.col("code_presentation") < F.lit(latest))
    schema = ("code_module string, test_rows bigint, failed bigint, flagged bigint, caught bigint, roc_auc double")
    if latest is None or past.isEmpty():
        return spark.createDataFrame([], schema)
    spec = design_spec(spark, folder, features)
    model = fit_forest(past, spec, settings)
    forest.save_forest(model, f"{out}/model")
    scored = write_parquet(score(model, spec, labelled.where(F.col("code_presentation") == F.lit(latest)),
                                 settings.threshold), f"{out}/test_predictions")
    failed, flagged = F.col(LABEL) == 0, F.col("prediction") == 0
    counts = scored.groupBy("code_module").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(failed).alias("failed"),
        F.count_if(flagged).alias("flagged"), F.count_if(failed & flagged).alias("caught")).collect()
    # One small report per module: a university has few of them.
    rows = [(r.code_module, r.test_rows, r.failed, r.flagged, r.caught,
             metrics.roc_auc(scored.where(F.col("code_module") == F.lit(r.code_module))).first().roc_auc)
            for r in counts]
    rows.append((None, *[sum(r[i] for r in counts) for i in range(1, 5)], metrics.roc_auc(scored).first().roc_auc))
    return spark.createDataFrame(rows, schema)


def cutoff_sweep_auc(spark: SparkSession, folder: str, fractions: Sequence[float] = SWEEP_FRACTIONS) -> DataFrame:
    """Train and evaluate the whole job at several cutoff fractions: split sizes and test AUC each.

    The features at all fractions come from one scan of each table and are stored once.
    """
    fractions = [float(f) for f in fractions]
    swept = write_parquet(feature_frame(spark, folder, fractions), new_output_dir(spark, "swept_features"))
    # The fits are independent: submitting them from threads lets their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(fractions)) as pool:
        fits = list(pool.map(lambda f: fit_risk_model(
            spark, folder, f, features=swept.where(F.col("fraction") == F.lit(f)).drop("fraction")), fractions))
    parts = []
    for f, fitted in zip(fractions, fits):
        sizes = fitted.split.agg(F.count_if(~F.col("in_test")).cast("bigint").alias("train_rows"),
                                 F.count_if(F.col("in_test")).cast("bigint").alias("test_rows"))
        auc = metrics.roc_auc(fitted.test_predictions).select("roc_auc")
        parts.append(single_row(sizes, auc).select(F.lit(float(f)).alias("fraction"), "train_rows",
                                                         "test_rows", "roc_auc"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def balanced_training_rows(train: DataFrame, seed: int) -> DataFrame:
    """Training rows plus synthetic rows of the smaller class, so both classes are equal in size."""
    rows = train.select(ROW_ID, LABEL, *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)
    sizes = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    minority = min(sizes, key=lambda c: (sizes[c], c), default=0)
    return balancing.smote(rows, LABEL, minority, INTERPOLATED, ROW_ID, alike=["code_module"], seed=seed)


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the split plus synthetic minority rows that balance the two classes.

    Amounts are interpolated between a row and a near neighbour, preferably of the same module; codes are copied.
    """
    out = new_output_dir(spark, "smote_oversample")
    features = write_parquet(feature_frame(spark, folder), f"{out}/features")
    split = write_parquet(sampling.stratified_split(features, LABEL, ROW_ID, 0.2, 42), f"{out}/split")
    return write_parquet(balanced_training_rows(split.where(~F.col("in_test")), 42), f"{out}/training_rows")


def balanced_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's test metrics trained as is and trained on SMOTE-balanced rows, side by side.

    Both forests use the same split, settings and test rows; only the training rows
    differ, so the two summary rows show what balancing the classes changes.
    """
    fitted = fit_risk_model(spark, folder)
    settings = fitted.settings
    out = new_output_dir(spark, "balanced_risk_model")
    balanced = write_parquet(balanced_training_rows(fitted.split.where(~F.col("in_test")), settings.seed),
                             f"{out}/training_rows")
    model = fit_forest(balanced, fitted.spec, settings)
    forest.save_forest(model, f"{out}/model")
    scored = write_parquet(score(model, fitted.spec, fitted.split.where(F.col("in_test")), settings.threshold),
                           f"{out}/test_predictions")
    rebalanced = FittedRisk(out, fitted.features, fitted.spec, fitted.split, model, scored, settings)
    train_rows = balanced.agg(F.count(F.lit(1)).cast("bigint").alias("train_rows"))
    original = summary_row(fitted).select(F.lit("original").alias("training"), "*")
    resampled = single_row(summary_row(rebalanced).drop("train_rows"), train_rows) \
        .select(F.lit("smote").alias("training"), "train_rows", "test_rows", "accuracy", "roc_auc",
                "fail_recall", "fail_precision")
    return original.unionByName(resampled)
