"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder holding the ``<table>.parquet``
datasets and returns a lazy DataFrame; nothing runs until the caller acts on
it. Jobs that must persist something (the clean table, a model, panel tables)
write under the session's shared folder (see ``breachlens.session``).

Run one from the command line with ``python -m breachlens <job> <tables>``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.model import classifier as clf
from breachlens.model import comparison as cmp
from breachlens.model import evaluation as ev
from breachlens.model import features as mf
from breachlens.model import monitoring as mon
from breachlens.model import split as sp
from breachlens.operators import approx as ax
from breachlens.operators import changes as chg
from breachlens.operators import consolidation as con
from breachlens.operators import exposure as exp
from breachlens.operators import incidents as inc
from breachlens.operators import outlook
from breachlens.operators import precedents as pre
from breachlens.operators import quality as qa
from breachlens.operators import reports as rep
from breachlens.operators import saved_views as sv
from breachlens.plans import dashboard as dash
from breachlens.plans import saved_dashboards
from breachlens.schema import CATEGORICAL_FEATURES, FEATURES, LABELS
from breachlens.session import new_run_dir, shared_dir
from breachlens.sources import csv_files
from breachlens.sources import extracts as ex
from breachlens.sources import tables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return inc.clean_incidents(tables.incident_reports(spark, root))


def _view(spark: SparkSession, root: str) -> DataFrame:
    return inc.default_view(_clean(spark, root))


def _stored(df: DataFrame, kind: str) -> DataFrame:
    """The rows of ``df`` from a table written once, for results that use them several times."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------ clean rows

def clean_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean incident table (one folder per year) and return it."""
    path = new_run_dir(spark, "clean_incidents")
    inc.write_clean_table(_clean(spark, root), path)
    return inc.read_clean_table(spark, path)


def filter_incidents(spark: SparkSession, root: str, years=(2019, 2020, 2021), sectors=None,
                     categories=("Cyber", "Non Cyber")) -> DataFrame:
    """Clean rows of one filter selection (by default three years, both labelled categories)."""
    return inc.filter_incidents(_clean(spark, root), years, sectors, categories)


def high_impact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Default-view rows whose band affected a thousand or more data subjects."""
    return inc.high_impact(_view(spark, root))


def data_type_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per kind of data, year and category."""
    return exp.data_type_exposure(_view(spark, root))


def time_to_report_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of reporting delays per sector and year."""
    return exp.time_to_report_by_sector(_view(spark, root))


def decision_outcomes_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mix of regulator decisions per incident type and impact band."""
    return exp.decision_outcomes_by_type(_view(spark, root))


# ------------------------------------------------------------ dashboard panels

def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Incident count, percent cyber, percent high impact and year range of the default view."""
    return rep.headline_kpis(_clean(spark, root))


def kpis_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Headline indicators per year of the default view."""
    return rep.kpis_by(_view(spark, root), "year")


def kpis_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Headline indicators per sector of the default view."""
    return rep.kpis_by(_view(spark, root), "sector")


def quarterly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Percent cyber and percent high impact per quarter of the default view."""
    return rep.kpis_by(_view(spark, root), "period")


def incidents_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly counts by category of the default view, in period order."""
    return rep.incidents_over_time(_view(spark, root))


def incidents_over_time_dense(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly counts by category with zeros for every unobserved pair."""
    return rep.incidents_over_time_dense(_view(spark, root))


def sector_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly counts per sector with the change against the previous year."""
    return rep.sector_year_trend(_view(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per category, largest first, with rank."""
    return rep.category_counts(_view(spark, root))


def sector_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per observed (sector, category) pair."""
    return rep.sector_category_counts(_view(spark, root))


def sector_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Heat-map grid: one row per sector, a count column per category."""
    return rep.sector_category_matrix(_view(spark, root))


def facet_crosstab(spark: SparkSession, root: str, col_a: str = "time_to_report",
                   col_b: str = "incident_category") -> DataFrame:
    """Counts of every observed pair of values of two raw columns."""
    return rep.facet_crosstab(inc.default_view(tables.incident_reports(spark, root)), col_a, col_b)


def type_label_purity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each incident type determines the cyber label."""
    return rep.type_label_purity(tables.incident_reports(spark, root))


def impact_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Counts by impact band and category, every band for every category."""
    return rep.impact_by_category(_view(spark, root))


def impact_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of the six impact bands."""
    return rep.impact_distribution(_view(spark, root))


def top_incident_types(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent incident types of the default view."""
    return rep.top_incident_types(_view(spark, root))


def sector_drilldown(spark: SparkSession, root: str, sector: str | None = "Health care") -> DataFrame:
    """The ten most frequent incident types within one sector (None: all sectors)."""
    return rep.sector_drilldown(_view(spark, root), sector)


def sector_drilldown_all(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent incident types of every sector."""
    return rep.sector_drilldown_all(_view(spark, root))


def top_type_trend(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Quarterly counts of the n most frequent incident types."""
    return rep.top_type_trend(_view(spark, root), n)


def top_type_share(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each top type's share of its quarter among the top types."""
    return rep.top_type_share(_view(spark, root), n)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted choices of every filter and scenario input over the whole table."""
    return rep.facet_values(_clean(spark, root))


def drilldown_options(spark: SparkSession, root: str) -> DataFrame:
    """Sectors offered by the drill-down selector, in code point order."""
    return rep.drilldown_options(_view(spark, root))


# ------------------------------------------------------------ saved views

def saved_view_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline indicators of every saved view."""
    cells = _stored(dash.counted_cells(_clean(spark, root)), "view_cells")
    return sv.saved_view_kpis(cells, inc.default_view(cells), tables.saved_views(spark, root), weight="n")


def saved_view_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly counts by category of every saved view."""
    return sv.saved_view_over_time(_view(spark, root), tables.saved_views(spark, root))


def saved_view_top_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Per saved view, quarterly shares of its own top incident types."""
    return sv.saved_view_top_type_share(_view(spark, root), tables.saved_views(spark, root))


def saved_view_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Per saved view, the ten most frequent types within its drill-down sector."""
    return sv.saved_view_drilldown(_view(spark, root), tables.saved_views(spark, root))


def saved_view_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per saved view, band by category counts with every band shown."""
    return sv.saved_view_impact(_view(spark, root), tables.saved_views(spark, root))


def saved_view_distinct_references(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different report references in every saved view, from stored summaries."""
    summaries = _stored(sv.reference_summaries(inc.default_view(tables.incident_reports(spark, root))), "reference_summaries")
    return sv.saved_view_distinct_references(summaries, tables.saved_views(spark, root))


# ------------------------------------------------------------ quality audits

def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Label values differing only in case or surrounding spaces."""
    return qa.label_variants(tables.incident_reports(spark, root))


def unmapped_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of quarter, band and category values the cleaning rules do not recognise."""
    return qa.unmapped_label_audit(tables.incident_reports(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row contents occurring more than once, with their number of copies."""
    return qa.duplicate_rows(tables.incident_reports(spark, root))


def repeated_references(spark: SparkSession, root: str) -> DataFrame:
    """References carrying several rows: copies, distinct contents, files, load span."""
    return qa.repeated_references(tables.incident_reports(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per load quarter and number of quarters between incident and load."""
    return qa.late_arrivals(tables.incident_reports(spark, root))


def normalize_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Risk scenarios with missing-value tokens turned into nulls."""
    return qa.normalize_null_tokens(tables.risk_scenarios(spark, root)).select(
        "scenario_id", *CATEGORICAL_FEATURES, "year")


# ------------------------------------------------------------ approximate summaries

def approx_distinct_references(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct references per year (HyperLogLog)."""
    return ax.approx_distinct_references(tables.incident_reports(spark, root))


def approx_top_types(spark: SparkSession, root: str) -> DataFrame:
    """Incident types holding at least one percent of the default view, estimated counts."""
    return ax.approx_top_types(inc.default_view(tables.incident_reports(spark, root)))


def approx_band_median_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median impact band per sector."""
    return ax.approx_band_median_by_sector(_view(spark, root))


def sample_incidents(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of the default view's clean rows."""
    return ax.sample_incidents(_view(spark, root), fraction, seed)


# ------------------------------------------------------------ consolidation

def saved_view_facet_values(spark: SparkSession, root: str) -> DataFrame:
    """The filter choices still available inside each saved view."""
    return sv.saved_view_facet_values(_view(spark, root), tables.saved_views(spark, root))


def incident_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write incident counts for every combination of five dimensions with all subtotals, and return them."""
    path = new_run_dir(spark, "incident_cube")
    con.incident_cube(_view(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def consolidate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per report reference, with all values that its rows state."""
    return con.consolidate_incidents(_clean(spark, root))


def harmonize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with one spelling per label; the replaced spellings are written as a table."""
    raw, path = tables.incident_reports(spark, root), new_run_dir(spark, "label_replacements")
    con.label_replacements(raw).write.parquet(path)
    return con.harmonize_labels(raw, spark.read.parquet(path))


def release_changes(spark: SparkSession, root: str, before: str) -> DataFrame:
    """Write which contents of incidents occur more or less often than in the table folder ``before``, and return them."""
    path = new_run_dir(spark, "release_changes")
    old, new = (tables.read_table(spark, folder, "incident_reports") for folder in (before, root))
    chg.row_changes(old, new).write.parquet(path)
    return spark.read.parquet(path)


def sector_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The runs of quarters at one level of incidents, per sector."""
    return outlook.sector_trend_breaks(inc.default_view(tables.incident_reports(spark, root)))


def project_late_reports(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Incidents of each sector and quarter loaded before a quarter's start (UTC), and those expected with late reports."""
    view = inc.default_view(tables.incident_reports(spark, root))
    return outlook.project_late_reports(_stored(outlook.load_lags(view, datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)), "load_lags"))


# ------------------------------------------------------------ release files

def ingest_incident_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Parse every release file, write kept rows and quarantined records, return the kept rows.

    A file loaded again into the same tables replaces its earlier rows.
    """
    run = new_run_dir(spark, "ingest")
    ex.load_extracts(tables.extract_lines(spark, root), 0, run)
    return ex.loaded_rows(spark, run)


def extract_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined release-file records with their reason."""
    return ex.extract_rejects(tables.extract_lines(spark, root))


def extract_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per release file: lines, blank lines, records, kept, rejected, header mismatches."""
    return ex.extract_load_summary(tables.extract_lines(spark, root))


def extract_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every release file mapped to the standard column names."""
    return ex.extract_layouts(tables.extract_lines(spark, root))


# ------------------------------------------------------------ classifier

_MODEL_COLUMNS = list(FEATURES) + ["label"]


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return mf.label_features(tables.incident_reports(spark, root))


def _weighted(rows: DataFrame) -> DataFrame:
    """Training rows as they are, each of weight 1. Counting equal ones would shuffle them all and hardly make them fewer."""
    return rows.select(*_MODEL_COLUMNS, F.lit(1).cast("long").alias("weight"))


def _model_kind(spark: SparkSession, root: str, kind: str) -> str:
    """Folder name for models of the present incident table: another when one of its files changes. No row is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables.table_path(root, "incident_reports"))
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{kind}/{found[0]}-{found[1] or 0}"


def _saved_home(spark: SparkSession, kind: str, last: str) -> str | None:
    """A finished folder of this kind under the shared folder, from this process or an earlier one."""
    base = f"{shared_dir(spark)}/{kind}"
    try:
        found = spark.read.parquet(f"{base}/*/{last}").select("_metadata.file_path").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and f"{base}/{found['file_path'].split('/')[-len(last.split('/')) - 2]}"


def _model_home(spark: SparkSession, root: str) -> str:
    """Folder of the saved classifier for the present labelled rows, which is trained if there is none."""
    kind = _model_kind(spark, root, "cyber_classifier")
    home = _saved_home(spark, kind, "report")
    if home is None:
        train_cyber_classifier(spark, root)
        home = _saved_home(spark, kind, "report")
    return home


def train_cyber_classifier(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Split labelled rows 80/20 per class, fit on the training part, save the model, report on test.

    The split is written once (cutting its lineage) and read back by the fit,
    the evaluation and later by the threshold sweep.
    """
    plain = (test_size, seed) == (0.2, 42)
    home = new_run_dir(spark, _model_kind(spark, root, "cyber_classifier" if plain else f"cyber_classifier-{test_size}-{seed}"))
    sp.assign_test_copies(sp.single_rows(_labelled(spark, root)), _MODEL_COLUMNS, "label", test_size, seed).write.parquet(f"{home}/split")
    assigned = spark.read.parquet(f"{home}/split")
    train = assigned.select(*_MODEL_COLUMNS, (F.col(sp.COPIES) - F.col(sp.TEST_COPIES)).alias("weight"))
    model = clf.fit_classifier(train)
    clf.save_model(model, f"{home}/classifier")
    test = assigned.where(F.col(sp.TEST_COPIES) > 0).select(*_MODEL_COLUMNS, F.col(sp.TEST_COPIES).alias("weight"))
    predicted = clf.score(model, test).withColumn("prediction", (F.col("p_cyber") > 0.5).cast("double"))
    ev.classification_report(predicted, weight="weight").write.parquet(f"{home}/report")
    return spark.read.parquet(f"{home}/report")


def label_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows projected to the seven model inputs and a 0/1 cyber label."""
    return _labelled(spark, root)


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every labelled row assigned to train or test, exact sizes per class, seeded."""
    return sp.stratified_split(sp.single_rows(_labelled(spark, root)), _MODEL_COLUMNS, "label", test_size, seed)


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """One-hot levels of each categorical input with order and frequency."""
    return mf.feature_vocabulary(_labelled(spark, root))


def scenario_unseen_levels(spark: SparkSession, root: str) -> DataFrame:
    """Scenario values the classifier never saw, which it ignores when scoring."""
    return mf.scenario_unseen_levels(tables.risk_scenarios(spark, root), _labelled(spark, root))


def _fit_all_rows(spark: SparkSession, root: str):
    """The labelled rows and the model fitted on all of them, fitted once for equal rows."""
    kind = _model_kind(spark, root, "all_rows_classifier")
    home = _saved_home(spark, kind, "weights")
    rows = _weighted(_labelled(spark, root))
    if home is None:
        home = new_run_dir(spark, kind)
        model = clf.fit_classifier(rows)
        clf.save_model(model, f"{home}/classifier")
        clf.coefficients(model).write.parquet(f"{home}/weights")
    return rows, clf.load_model(spark, f"{home}/classifier")


def classifier_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Every weight of the logistic regression fitted on all labelled rows."""
    _, model = _fit_all_rows(spark, root)
    return clf.coefficients(model)


def calibration_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted cyber probability against the actual share, per year, on the fitted rows."""
    rows, model = _fit_all_rows(spark, root)
    return ev.calibration_by_year(clf.score(model, rows), weight="weight")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall on held-out rows at thresholds 0.1 to 0.9."""
    home = _model_home(spark, root)
    model = clf.load_model(spark, f"{home}/classifier")
    test = (spark.read.parquet(f"{home}/split").where(F.col(sp.TEST_COPIES) > 0)
            .select(*_MODEL_COLUMNS, F.col(sp.TEST_COPIES).alias("weight")))
    return ev.threshold_sweep(clf.score(model, test), weight="weight")


def score_scenarios(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Score every risk scenario with the classifier saved at a path, and write the scored table.

    Only the scenarios and the model are read. Without a path, the classifier of ``train_cyber_classifier`` is used.
    """
    model = clf.load_model(spark, model or f"{_model_home(spark, root)}/classifier")
    scenarios = tables.risk_scenarios(spark, root).select("scenario_id", *FEATURES)
    out = new_run_dir(spark, "scored_scenarios")
    clf.score(model, scenarios).select("scenario_id", "p_cyber", "predicted_category").write.parquet(out)
    return spark.read.parquet(out)


def explain_scenarios(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """How much each input of every risk scenario pushes the classifier saved at a path towards cyber.

    Only the scenarios and the model are read. Without a path, a classifier is fitted on all labelled incidents; there is
    no result if one of the two labels has none.
    """
    if model is None:
        if _labelled(spark, root).select("label").distinct().count() < len(LABELS):
            return spark.createDataFrame([], "scenario_id long, feature string, contribution double, p_cyber double")
        _fit_all_rows(spark, root)
        model = f"{_saved_home(spark, _model_kind(spark, root, 'all_rows_classifier'), 'weights')}/classifier"
    return clf.load_model(spark, model).explain(tables.risk_scenarios(spark, root).select("scenario_id", *FEATURES), "scenario_id")


def scenario_precedents(spark: SparkSession, root: str) -> DataFrame:
    """How many recorded incidents resemble each risk scenario, how many were cyber and how they were usually decided."""
    return pre.scenario_precedents(tables.risk_scenarios(spark, root), tables.incident_reports(spark, root))


def _assigned_rows(spark: SparkSession, home: str) -> tuple[DataFrame, DataFrame]:
    """Counted training and test rows of a saved classifier."""
    assigned = spark.read.parquet(f"{home}/split")
    train = assigned.select(*_MODEL_COLUMNS, (F.col(sp.COPIES) - F.col(sp.TEST_COPIES)).alias("weight"))
    test = assigned.select(*_MODEL_COLUMNS, F.col(sp.TEST_COPIES).alias("weight"))
    return train.where("weight > 0"), test.where("weight > 0")


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Compare the classifier with one lacking incident type and with boosted trees on held-out rows; save the best."""
    home, out = _model_home(spark, root), new_run_dir(spark, "compared_classifiers")
    train, test = _assigned_rows(spark, home)
    models = {"baseline": clf.load_model(spark, f"{home}/classifier"),
              "no_type": clf.fit_classifier(train, categorical=[c for c in CATEGORICAL_FEATURES if c != "incident_type"]),
              "stronger": cmp.fit_trees(train)}
    found = cmp.compare(models, test)
    clf.save_model(models[found.where("selected").first()["model"]], f"{out}/classifier")
    found.write.parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def save_classifier(spark: SparkSession, root: str, model: str, loaded_before: str = "2023-01-01 00:00:00") -> bool:
    """Fit on the labelled rows loaded before a time (UTC) and save the model in the new folder ``model``.

    Nothing is saved, and the result is false, if one of the two labels has no rows.
    """
    rows = _labelled_by_load(spark, root).where(F.col("loaded_at") < _utc(loaded_before))
    if rows.select("label").distinct().count() < len(LABELS):
        return False
    clf.fit_classifier(_weighted(rows)).save(model)
    return True


def check_saved_classifier(spark: SparkSession, root: str, model: str, loaded_from: str = "2023-01-01 00:00:00") -> DataFrame:
    """Quality per load quarter of the model saved at a path, on labelled rows loaded since a time (UTC)."""
    rows = _labelled_by_load(spark, root).where(F.col("loaded_at") >= _utc(loaded_from))
    return mon.quality_by_load_quarter(clf.load_model(spark, model), rows)


def monitor_saved_model(spark: SparkSession, root: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Save a classifier of the incidents loaded before a time, and report its quality on later ones per load quarter."""
    path = new_run_dir(spark, "monitored_classifier")
    if not save_classifier(spark, root, path, cutoff):
        return spark.createDataFrame([], mon.QUARTER_COLUMNS)
    return check_saved_classifier(spark, root, path, cutoff)


def _labelled_by_load(spark: SparkSession, root: str) -> DataFrame:
    return mf.label_features(tables.incident_reports(spark, root), "loaded_at")


def _utc(time: str) -> Column:
    return F.lit(datetime.fromisoformat(time).replace(tzinfo=timezone.utc))


def score_incident_backlog(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Cyber probability of incidents with a year whose category is missing or unrecognised."""
    model = clf.load_model(spark, model or f"{_model_home(spark, root)}/classifier")
    raw = tables.incident_reports(spark, root)
    backlog = raw.where(F.col("year").isNotNull()
                        & (F.col("incident_category").isNull() | ~F.col("incident_category").isin(list(LABELS))))
    scored = clf.score(model, backlog.select("bi_reference", "incident_category", "source_file", "loaded_at",
                                             *FEATURES))
    return scored.select("bi_reference", "incident_category", "source_file", "loaded_at", "p_cyber",
                         "predicted_category")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """The model report's arithmetic on a rule: predict each incident type's majority label (ties Cyber)."""
    per_type = _labelled(spark, root).groupBy("incident_type").agg(
        F.sum("label").alias("_pos"), F.count("*").alias("_n"))
    pred = F.when(F.col("_pos") * 2 >= F.col("_n"), F.lit(1.0)).otherwise(F.lit(0.0))
    rows = per_type.select(pred.alias("prediction"), F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("_pos").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("_n") - F.col("_pos")).alias("weight")))))
    return ev.classification_report(rows, weight="weight")


# ------------------------------------------------------------ dashboard refresh

def dashboard_refresh(spark: SparkSession, root: str, years=None, sectors=None, categories=None,
                      top_n: int = 5, drill_sector: str | None = None) -> DataFrame:
    """Recompute and write every panel for one selection (by default all values); returns the panel list."""
    out = new_run_dir(spark, "dashboard")
    return dash.refresh_dashboard(spark, _clean(spark, root), out, years, sectors, categories, top_n, drill_sector)


def dashboard_from_csv_folder(spark: SparkSession, root: str, years=None, sectors=None, categories=None, top_n: int = 5,
                              drill_sector: str | None = None) -> DataFrame:
    """Load a folder of published CSV files and return every dashboard panel for one selection: panel, item, series, value.

    Rows, quarantined records and panels are written as tables. ``root`` is the folder of the CSV files.
    """
    run = new_run_dir(spark, "csv_dashboard")
    ex.load_extracts(csv_files.numbered_lines(spark, root), 0, run)
    view = spark.createDataFrame([(0, years, sectors, categories, top_n, drill_sector)], sv.SELECTION)
    return saved_dashboards.refresh_saved_dashboards(spark, ex.loaded_rows(spark, run), view, run).drop("view_id")


def refresh_saved_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and write every panel of all saved views, and return them as one table."""
    return saved_dashboards.refresh_saved_dashboards(
        spark, _clean(spark, root), tables.saved_views(spark, root), new_run_dir(spark, "saved_dashboards"))
