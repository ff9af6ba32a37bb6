"""Jobs that store the study's result tables.

Each ``*_saved`` job computes a result, stores it as a table under a folder,
replacing an earlier run's, and returns the stored table. ``write_result_tables`` writes the four
report tables in one run and counts what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelkit.operators.changes import table_changes
from panelkit.operators.keys import city_walk_scores
from panelkit.operators.link import SCORE_COLUMNS, link_panel
from panelkit.plans import describe, did, linking, predict
from panelkit.plans.study import TIME, UNIT, table, walk_scores
from panelkit.session import new_scratch_path
from panelkit.sources.sinks import read_stored_table, store_table


def _folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark, label)


def link_city_panel_saved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The linked panel, written as a table."""
    folder = _folder(spark, out_dir, "linked")
    return store_table(linking.link_city_panel(spark, base_dir), f"{folder}/link_city_panel")


def did_model_comparison_saved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five-model comparison, written as a table."""
    folder = _folder(spark, out_dir, "comparison")
    return store_table(did.did_model_comparison(spark, base_dir), f"{folder}/did_model_comparison")


def event_study_bands_saved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event-study bands, written as a table (ordered by event time)."""
    folder = _folder(spark, out_dir, "bands")
    stored = store_table(did.event_study_bands(spark, base_dir), f"{folder}/event_study_bands")
    return stored.orderBy("event_time")


def roc_comparison_saved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both models' ROC curves, written as a table."""
    folder = _folder(spark, out_dir, "roc")
    return store_table(predict.roc_comparison(spark, base_dir), f"{folder}/roc_comparison")


def heldout_roc_curves_saved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both logits' ROC curves on held-out rows, written as a table."""
    folder = _folder(spark, out_dir, "roc")
    return store_table(predict.heldout_roc_curves(spark, base_dir), f"{folder}/heldout_roc_curves")


RESULTS = {
    "summary_by_role": describe.summary_by_role,
    "did_model_comparison": did.did_model_comparison,
    "event_study_bands": did.event_study_bands,
    "roc_comparison": predict.roc_comparison,
}


def write_result_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each report table under ``out_dir``, replacing earlier runs.

    Returns one row per result with the row count read back from the folder.
    """
    folder = _folder(spark, out_dir, "results")
    rows = []
    for name, job in RESULTS.items():
        stored = store_table(job(spark, base_dir), f"{folder}/{name}")
        rows.append((name, stored.count()))
    schema = StructType([StructField("result", StringType()), StructField("n_rows", LongType())])
    return spark.createDataFrame(rows, schema)


def refresh_linked_scores(spark: SparkSession, base_dir: str, stored_dir: str) -> DataFrame:
    """Merge fresh city walk scores into the stored linked panel.

    The newest version of the table in ``stored_dir`` is read, its score columns are
    replaced, row by row on ``(city_code, year)``, by the scores that its
    name key matches now (null when none), and the result is stored as the
    next version; no row is added or removed and other columns are
    untouched. Running it again yields the same rows.
    """
    current = read_stored_table(spark, stored_dir)
    scores = walk_scores(spark, base_dir)
    keys = current.select(UNIT, TIME, "name_key")
    updates = keys.join(scores, keys["name_key"].eqNullSafe(scores["city_key"]), "left").select(
        UNIT, TIME, *[F.col(c).alias(f"_new_{c}") for c in SCORE_COLUMNS])
    merged = current.join(updates, [UNIT, TIME], "left").withColumns(
        {c: F.col(f"_new_{c}") for c in SCORE_COLUMNS}).select(*current.columns)
    stored = store_table(merged, stored_dir)
    return stored.select(UNIT, TIME, "name_key", *SCORE_COLUMNS)


def linked_panel_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None, last_year: int = 2015,
                         loaded_before: str = "2015-01-01 00:00:00") -> DataFrame:
    """What a new panel year and late street records changed in the stored linked panel.

    Stores the panel as it was, with city-years up to ``last_year`` and street records loaded before ``loaded_before``,
    then the panel of today as the next version, and compares the two cell by cell.
    """
    folder = f"{_folder(spark, out_dir, 'changes')}/linked_panel"
    panel, names, aliases, streets = (table(spark, base_dir, t) for t in ("city_panel", "city_names", "name_aliases", "street_segments"))
    known = streets.filter(F.col("loaded_at") < F.lit(loaded_before).cast(streets.schema["loaded_at"].dataType))
    versions = [(panel.filter(F.col(TIME) <= last_year), known), (panel, streets)]
    older, newer = (store_table(link_panel(p, names, aliases, city_walk_scores(s, aliases), keep=F.col("fsj2") == 0), folder)
                    for p, s in versions)
    return table_changes(older, newer, [UNIT, TIME], carry=["ws_mean"])
