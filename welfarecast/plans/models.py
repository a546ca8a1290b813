"""Contiguity weights, the four regression models, their tests and the predictions.

``SpatialStudy`` bundles one sample (a DataFrame of complete rows), its neighbour
graph and everything fitted on it; the table queries below build the sample from the
region tables of :mod:`welfarecast.plans.indices`.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welfarecast.functions.expressions import all_not_null
from welfarecast.operators import geometry as G, overlay, prepare as PR, ranks, regression as R, weights as WT
from welfarecast.plans import cdr
from welfarecast.plans.indices import RegionInputs, materialize
from welfarecast.session import new_run_dir, table_path
from welfarecast.sources.csv_files import read_csv, write_csv
from welfarecast.sources.tables import load_tables

# The compact design used for model comparison: the census index against one usage,
# one mobility, one light, one density and one remoteness predictor.
DESIGN_PREDICTORS = ["call_count", "radius_of_gyration_log", "nighttime_lights",
                     "population_density_log", "travel_time_major_cities_log"]

# The design predictors that come from call records, and those from satellite data.
DESIGN_SOURCES = {"mobile": DESIGN_PREDICTORS[:2], "satellite": DESIGN_PREDICTORS[2:]}

# Seeds of the splits over which the final model is scored; the first is that of the job.
SCORE_SEEDS = (PR.SPLIT_SEED, 2023, 2024, 2025, 2026)

# Two periods of 28 days: the model is fitted on the first and applied to the second.
FITTED_PERIOD, NEWER_PERIOD = (20130104, 20130201), (20130201, 20130301)

# Values of lambda at which the log-determinant is reported.
LOGDET_LAMBDAS = [-0.5, 0.5, 0.8, 0.9, 0.95]

# Order of the reported Chebyshev traces.
TRACE_ORDER = 16

# Central meridian of the boundaries' projection, UTM zone 44N (EPSG:32644).
BOUNDARY_MERIDIAN = 81.0


class SpatialStudy:
    """One sample, its row-standardised weights and the fits made on it."""

    def __init__(self, frame: DataFrame, edges: DataFrame, y: str, xs: Sequence[str],
                 id_col: str = "gnd_id", order: int = WT.LOGDET_ORDER):
        self.frame = frame
        self.y = y
        self.xs = list(xs)
        self.id_col = id_col
        self.order = order
        self.ids = frame.select(id_col)
        self.weights = WT.row_standardize(edges, self.ids, id_col).checkpoint(eager=True)
        self._memo: dict[str, object] = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def design(self, durbin: bool) -> R.Design:
        return self._get(("design", durbin),
                         lambda: R.build_design(self.frame, self.weights, self.y, self.xs, durbin, self.id_col))

    def symmetric(self) -> DataFrame:
        return self._get("sym", lambda: WT.symmetric_weights(self.weights).checkpoint(eager=True))

    def traces(self, order: int | None = None) -> list[float]:
        order = self.order if order is None else order
        return self._get(("traces", order), lambda: WT.chebyshev_traces(self.symmetric(), self.ids, order, self.id_col))

    def logdet(self) -> WT.LogDet:
        return self._get("logdet", lambda: WT.LogDet(self.traces()))

    def trace_ata(self, lam: float) -> float:
        return WT.trace_ata(self.symmetric(), self.ids, lam, self.id_col)

    def error_model(self, durbin: bool, name: str, without: Sequence[str] = ()) -> R.Fit:
        """Fit with a log-determinant that is exact at the lambda found.

        ``without`` leaves predictors and their neighbour averages out.
        """
        order = self.order
        design = self.design(durbin).without(without)
        while True:
            fit = R.fit_spatial_error(design, WT.LogDet(self.traces(order)), self.trace_ata, name)
            needed = WT.order_for(fit.lam)
            if needed <= order:
                return fit
            order = needed

    def ols(self) -> R.Fit:
        return self._get("ols", lambda: R.fit_least_squares(self.design(False), "ols"))

    def slx(self) -> R.Fit:
        return self._get("slx", lambda: R.fit_least_squares(self.design(True), "slx"))

    def sem(self) -> R.Fit:
        return self._get("sem", lambda: self.error_model(False, "sem"))

    def sdem(self) -> R.Fit:
        return self._get("sdem", lambda: self.error_model(True, "sdem"))

    def fits(self) -> list[R.Fit]:
        return [self.ols(), self.slx(), self.sem(), self.sdem()]

    def lm_tests(self) -> DataFrame:
        wtw, ww = WT.weight_traces(self.weights)
        rows = R.lm_tests(self.ols(), self.design(False), wtw, ww)
        return self.spark.createDataFrame(rows, "test string, statistic double, df bigint, p_value double")

    def lr_tests(self) -> DataFrame:
        full = self.sdem()
        rows = [(name, *R.lr_test(full, fit)) for name, fit in
                (("sem", self.sem()), ("slx", self.slx()), ("ols", self.ols()))]
        return self.spark.createDataFrame(rows, "restricted string, statistic double, df bigint, p_value double")

    def contributions(self, sources: dict[str, Sequence[str]]) -> DataFrame:
        """What the model loses without each source's predictors, as likelihood-ratio tests.

        The smaller models come from parts of the stored cross-products.
        """
        full = self.sdem()
        fits = {name: self.error_model(True, name, left_out) for name, left_out in sources.items()}
        return self.spark.createDataFrame([(name, fit.log_likelihood, *R.lr_test(full, fit)) for name, fit in fits.items()],
                                          "left_out string, log_likelihood double, statistic double, df bigint, p_value double")

    def residual_quartiles(self) -> DataFrame:
        """Minimum, quartiles and maximum of each model's residuals."""
        parts = [R.residuals(f, self.design(f.name in ("slx", "sdem"))) for f in self.fits()]
        return ranks.quantiles(reduce(DataFrame.unionByName, parts), "residual", ["model"],
                               {"minimum": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1})

    def breusch_pagan(self) -> DataFrame:
        row = R.breusch_pagan(self.sdem(), self.design(True))
        return self.spark.createDataFrame([row], "statistic double, df bigint, p_value double")

    def summary(self) -> DataFrame:
        l0 = R.intercept_only_loglik(self.design(False))
        rows = [(f.name, f.n, f.parameters, f.log_likelihood, f.aic, f.sigma2, f.lam, R.nagelkerke(f, l0))
                for f in self.fits()]
        return self.spark.createDataFrame(
            rows, "model string, n bigint, parameters bigint, log_likelihood double, aic double, "
                  "sigma2 double, lambda double, nagelkerke_r2 double")

    def predict_in_sample(self) -> DataFrame:
        return R.predict_in_sample(self.sdem(), self.design(True), self.id_col)

    def context(self, targets: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Predictors of the targets and this sample, and the weights over all of them."""
        ctx = self.frame.select(self.id_col, *self.xs).unionByName(targets.select(self.id_col, *self.xs))
        return ctx, WT.row_standardize(edges, ctx.select(self.id_col), self.id_col)

    def predict_out_of_sample(self, targets: DataFrame, edges: DataFrame) -> DataFrame:
        """Trend-only predictions for ``targets``, lagged over the targets plus this sample."""
        preds = R.predict_out_of_sample(self.sdem(), *self.context(targets, edges), self.xs, True, self.id_col)
        return preds.join(targets.select(F.col(self.id_col).alias("gnd_id")), "gnd_id", "left_semi")

    def prediction_intervals(self, targets: DataFrame, edges: DataFrame, width: float = 1.96) -> DataFrame:
        """Predictions of this sample and of ``targets`` with their variance and an interval.

        The error of an observed region is what its neighbours' errors leave open; that of
        any other one includes the errors which it shares with its neighbours.
        """
        fit, design = self.sdem(), self.design(True)
        observed = R.predict_in_sample(fit, design, self.id_col).join(R.in_sample_variance(fit, design, self.id_col), "gnd_id")
        ctx, w = self.context(targets, edges)
        w = w.checkpoint(eager=True)
        ids = targets.select(F.col(self.id_col).alias("gnd_id"))
        factors = WT.error_variance_factors(WT.symmetric_weights(w).checkpoint(eager=True), ids, fit.lam)
        other = (R.predict_out_of_sample(fit, ctx, w, self.xs, True, self.id_col, variance=True).join(factors, "gnd_id")
                 .withColumn("error_variance", F.lit(float(fit.sigma2)) * F.greatest("factor", F.lit(1.0))))
        columns = ["gnd_id", "fit", "trend_variance", "error_variance"]
        rows = (observed.select(F.lit(True).alias("observed"), *columns).unionByName(other.select(F.lit(False).alias("observed"), *columns))
                .withColumn("prediction_variance", F.col("trend_variance") + F.col("error_variance")))
        margin = F.lit(width) * F.sqrt("prediction_variance")
        return rows.select("gnd_id", "observed", "fit", "trend_variance", "error_variance", "prediction_variance",
                           (F.col("fit") - margin).alias("lower"), (F.col("fit") + margin).alias("upper"))

    def report(self) -> DataFrame:
        """Coefficients, fit statistics and specification tests of the four models, long form."""
        spark = self.spark
        rows = []
        for f in self.fits():
            for term, est, se, stat, p in f.coefficient_rows():
                rows.append(("coefficient", f.name, term, est, se, stat, p))
        for r in self.summary().collect():
            for item in ("n", "parameters", "log_likelihood", "aic", "sigma2", "lambda", "nagelkerke_r2"):
                v = r[item]
                rows.append(("fit", r["model"], item, None if v is None else float(v), None, None, None))
        for r in self.lm_tests().collect():
            rows.append(("lm_test", "ols", r["test"], None, None, r["statistic"], r["p_value"]))
        for r in self.lr_tests().collect():
            rows.append(("lr_test", "sdem", f"vs_{r['restricted']}", None, None, r["statistic"], r["p_value"]))
        bp = self.breusch_pagan().first()
        rows.append(("breusch_pagan", "sdem", "BP", None, None, bp["statistic"], bp["p_value"]))
        return spark.createDataFrame(rows, "section string, model string, item string, estimate double, "
                                           "std_error double, statistic double, p_value double")


# ---------------------------------------------------------------------------------------
# Geometry and the model sample
# ---------------------------------------------------------------------------------------

class RegionModels(RegionInputs):
    """Region inputs plus polygons, contiguity and the compact regression design."""

    TABLES = (*RegionInputs.TABLES, "gnd_polygons")

    def vertices(self) -> DataFrame:
        return self._memo("vertices", lambda: materialize(G.region_vertices(self.tables["gnd_polygons"]),
                                                           self.run, "region_vertices"))

    def edges(self) -> DataFrame:
        return self._memo("edges", lambda: materialize(G.contiguity_edges(self.vertices()), self.run,
                                                        "contiguity_edges"))

    def with_shape(self) -> DataFrame:
        return self.tables["gnd_polygons"].where(F.col("geometry").isNotNull()).select(F.col("code_7").alias("gnd_id"))

    def design_frame(self) -> DataFrame:
        def build():
            logs = self.log_inputs().select("gnd_id", "pc_1", *DESIGN_PREDICTORS)
            rows = logs.where(all_not_null(["pc_1", *DESIGN_PREDICTORS])).join(self.with_shape(), "gnd_id", "left_semi")
            return materialize(rows, self.run, "regression_design")
        return self._memo("design", build)

    def unobserved(self) -> DataFrame:
        """Regions with a boundary and all design predictors, but without a census index."""
        return (self.log_inputs().where(all_not_null(DESIGN_PREDICTORS) & F.col("pc_1").isNull())
                .join(self.with_shape(), "gnd_id", "left_semi").select("gnd_id", *DESIGN_PREDICTORS))

    def predictors(self) -> DataFrame:
        """Regions with a boundary and all design predictors, census index or not."""
        return (self.log_inputs().where(all_not_null(DESIGN_PREDICTORS))
                .join(self.with_shape(), "gnd_id", "left_semi").select("gnd_id", *DESIGN_PREDICTORS))

    def study(self) -> SpatialStudy:
        return self._memo("study", lambda: SpatialStudy(self.design_frame(), self.edges(), "pc_1", DESIGN_PREDICTORS))


def _models(spark: SparkSession, root: str) -> RegionModels:
    return RegionModels(spark, root)


def region_vertices_table(spark: SparkSession, root: str) -> DataFrame:
    return G.region_vertices(_models(spark, root).tables["gnd_polygons"])


def contiguity_edges_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).edges()


def island_regions_table(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return G.island_regions(m.tables["gnd_polygons"], m.vertices(), m.edges())


def tower_region_overlay_table(spark: SparkSession, root: str) -> DataFrame:
    """The overlay computed anew, in place of one delivered from a GIS."""
    t = load_tables(spark, root, "tower_locations", "gnd_polygons")
    return overlay.tower_region_overlay(G.region_vertices(t["gnd_polygons"]), t["tower_locations"], BOUNDARY_MERIDIAN)


def regression_design_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).design_frame()


def spatial_weights_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().weights


def spatial_lag_table(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    study = m.study()
    cols = ["pc_1", *DESIGN_PREDICTORS]
    lagged = WT.spatial_lag(m.design_frame(), study.weights, cols)
    return lagged.select("gnd_id", *[f"w_{c}" for c in cols])


def logdet_traces_table(spark: SparkSession, root: str) -> DataFrame:
    traces = _models(spark, root).study().traces(TRACE_ORDER)
    return spark.createDataFrame([(m, float(t)) for m, t in enumerate(traces)], "m int, trace double")


def logdet_approx_table(spark: SparkSession, root: str) -> DataFrame:
    ld = _models(spark, root).study().logdet()
    return spark.createDataFrame([(lam, ld.value(lam)) for lam in LOGDET_LAMBDAS], "lambda double, logdet double")


def fit_ols_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().ols().coefficients(spark)


def fit_slx_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().slx().coefficients(spark)


def fit_sem_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().sem().coefficients(spark)


def fit_sdem_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().sdem().coefficients(spark)


def lm_tests_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().lm_tests()


def lr_tests_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().lr_tests()


def breusch_pagan_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().breusch_pagan()


def model_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().summary()


def predict_in_sample_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().predict_in_sample()


def predict_unobserved_regions_table(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return m.study().predict_out_of_sample(m.unobserved(), m.edges())


def region_prediction_intervals_table(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return m.study().prediction_intervals(m.unobserved(), m.edges())


def residual_quartiles_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().residual_quartiles()


def source_contributions_table(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).study().contributions(DESIGN_SOURCES)


def updated_estimates(fitted: RegionModels, newer: RegionModels) -> DataFrame:
    """Each region's estimate by the predictors of two periods, with the model of the first.

    Only regions with all predictors in both periods count, also as neighbours. One pass sums
    the neighbours of both periods, so equal predictors give exactly equal estimates.
    """
    fit = fitted.study().sdem()
    later = {x: f"later_{x}" for x in DESIGN_PREDICTORS}
    both = materialize(fitted.predictors().join(newer.predictors().withColumnsRenamed(later), "gnd_id"), newer.run, "both_periods")
    weights = WT.row_standardize(fitted.edges(), both.select("gnd_id"))
    lagged = WT.spatial_lag(both, weights, [*DESIGN_PREDICTORS, *later.values()], prefix=R.lag_name(""))

    def estimate(names: dict[str, str]):
        columns = {R.INTERCEPT: F.lit(1.0), **{x: F.col(c) for x, c in names.items()},
                   **{R.lag_name(x): F.col(R.lag_name(c)) for x, c in names.items()}}
        return reduce(lambda total, term: total + F.lit(float(term[1])) * columns[term[0]], zip(fit.terms, fit.beta), F.lit(0.0))

    estimates = lagged.select("gnd_id", estimate({x: x for x in DESIGN_PREDICTORS}).alias("earlier_fit"), estimate(later).alias("later_fit"))
    return estimates.withColumn("change", F.col("later_fit") - F.col("earlier_fit"))


def updated_region_estimates_table(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of February 2013 by the model of January; the raw calls are read once."""
    calls = cdr.clean_calls_by_period_job(spark, table_path(root, "cdr_calls"), table_path(root, "cell_lookup"),
                                          [FITTED_PERIOD, NEWER_PERIOD], new_run_dir(spark, "calls"))
    fitted, newer = (RegionModels(spark, root, calls=calls.where(F.col("period_start") == start).drop("period_start"))
                     for start, _ in (FITTED_PERIOD, NEWER_PERIOD))
    return updated_estimates(fitted, newer)


# ---------------------------------------------------------------------------------------
# The final job: prepared frame, training fit, predictions for every region
# ---------------------------------------------------------------------------------------

PREDICTION_CSV_SCHEMA = T.StructType([
    T.StructField("gnd_id", T.StringType()), T.StructField("fit", T.DoubleType()),
    T.StructField("trend", T.DoubleType()), T.StructField("signal", T.DoubleType())])


class FinalModel:
    """SDEM on the prepared training split, predictions for all complete regions."""

    def __init__(self, models: RegionModels, seed: int = PR.SPLIT_SEED):
        self.m = models
        inputs = models.log_inputs()
        self.prepared = PR.prepare_model_frame(inputs, models.split(seed))
        cols = [*self.prepared.kept, PR.TARGET]
        frame = PR.complete_cases(self.prepared.frame, cols)
        self.complete = materialize(frame, models.run, f"complete_model_frame_{seed}")
        train = self.complete.where(F.col("split") == "train").select("gnd_id", *cols)
        self.study = SpatialStudy(train, models.edges(), PR.TARGET, self.prepared.kept)

    def predictions(self) -> DataFrame:
        """One row per polygon; gnd_id as text, NULL predictions where a region is incomplete."""
        s = self.study
        in_sample = s.predict_in_sample()
        test = self.complete.where(F.col("split") == "test").select("gnd_id", *self.prepared.kept)
        out_sample = s.predict_out_of_sample(test, self.m.edges())
        return R.attach_predictions(self.m.tables["gnd_polygons"], R.stack_predictions(in_sample, out_sample))

    def write(self) -> str:
        """Write the predictions, and next to them the report on all models, as headed CSV."""
        write_csv(self.study.report().repartition(1), f"{self.m.run}/model_comparison")
        return write_csv(self.predictions().repartition(1), f"{self.m.run}/predictions")

    def scores(self, predictions: DataFrame) -> DataFrame:
        truth = self.complete.select(F.col("gnd_id").cast("string").alias("gnd_id"), "split", PR.TARGET)
        j = predictions.where(F.col("fit").isNotNull()).join(truth, "gnd_id", "inner")
        err = F.col("fit") - F.col(PR.TARGET)
        return j.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                                      F.avg(err).alias("mean_error"))


def predict_regions_table(spark: SparkSession, root: str) -> DataFrame:
    final = FinalModel(_models(spark, root))
    path = final.write()
    return read_csv(spark, path, PREDICTION_CSV_SCHEMA)


def holdout_scores_table(spark: SparkSession, root: str) -> DataFrame:
    final = FinalModel(_models(spark, root))
    return final.scores(final.predictions())


def cross_validated_scores(models: RegionModels, seeds: Sequence[int] = SCORE_SEEDS) -> DataFrame:
    """Scores of the final model for each seed's split, then their mean and spread.

    The inputs are built once; filters, scaling and fit follow anew from each split. Their jobs
    are many but small, so those of all splits run side by side.
    """
    # What the splits share is built before they start.
    models.model_inputs()
    models.edges()

    def score(seed: int) -> DataFrame:
        final = FinalModel(models, seed)
        scores = final.scores(final.predictions()).select(F.lit(str(seed)).alias("seed"), "split", "n", "rmse", "mean_error")
        return materialize(scores, models.run, f"scores_{seed}")

    with ThreadPoolExecutor(len(seeds)) as pool:
        # Each thread gets a copy of its own of the session's job properties.
        running = [pool.submit(inheritable_thread_target(models.spark)(score), seed) for seed in seeds]
        parts = [scores.result() for scores in running]
    each = reduce(DataFrame.unionByName, parts)
    overall = each.groupBy("split").agg(F.sum("n").alias("n"), F.avg("rmse").alias("rmse"), F.avg("mean_error").alias("mean_error"),
                                        F.stddev_samp("rmse").alias("rmse_sd"))
    return (each.withColumn("rmse_sd", F.lit(None).cast("double"))
            .unionByName(overall.select(F.lit("all").alias("seed"), "split", "n", "rmse", "mean_error", "rmse_sd")))


def cross_validated_scores_table(spark: SparkSession, root: str) -> DataFrame:
    return cross_validated_scores(_models(spark, root))


def small_area_estimates_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain, raw call legs to one welfare prediction per region."""
    return predict_regions_table(spark, root)


def model_comparison_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side coefficients, fit statistics and tests of the four models on the training split."""
    return FinalModel(_models(spark, root)).study.report()


# Reference SQL (DuckDB) for the neighbour graph: every coordinate pair of every
# boundary, and all pairs of regions with two vertices within the tolerance (a plain
# range join, no snapping grid).
_VERTEX_PAIRS_SQL = r"""
SELECT code_7, unnest(regexp_extract_all(geometry, '-?[0-9][0-9.eE+-]*\s+-?[0-9][0-9.eE+-]*')) AS xy
FROM gnd_polygons WHERE geometry IS NOT NULL"""

CONTIGUITY_EDGES_SQL = rf"""
WITH v AS ({_VERTEX_PAIRS_SQL}),
p AS (SELECT DISTINCT code_7,
             CAST(regexp_extract(xy, '^(\S+)\s+(\S+)$', 1) AS DOUBLE) AS x,
             CAST(regexp_extract(xy, '^(\S+)\s+(\S+)$', 2) AS DOUBLE) AS y FROM v)
SELECT DISTINCT a.code_7 AS src, b.code_7 AS dst
FROM p a JOIN p b
  ON a.code_7 <> b.code_7 AND abs(a.x - b.x) <= 1.5e-8 AND abs(a.y - b.y) <= 1.5e-8"""

ISLAND_REGIONS_SQL = rf"""
WITH v AS ({_VERTEX_PAIRS_SQL}),
e AS ({CONTIGUITY_EDGES_SQL})
SELECT code_7, count(*) AS vertex_count FROM v
WHERE code_7 NOT IN (SELECT src FROM e)
GROUP BY code_7"""
