"""The whole pipeline in one call, resumable after a stop.

Stages run in order, each reading the stored outputs of the one before. With
``resume`` on, the run starts at the first stage whose outputs are missing
(every output is written with a success marker, and a stage's outputs count
as present only when all of its tables are complete); every later stage is
rerun, since its inputs may have changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import jobs
from reviewlens.sources.csv import read_report
from reviewlens.sources.raw import RawInputs
from reviewlens.store import Store


@dataclass(frozen=True)
class Stage:
    name: str
    outputs: tuple[str, ...]
    run: Callable[[SparkSession, Store, RawInputs], object]
    kind: str = "table"


def _stages() -> list[Stage]:
    reports = tuple(f"reports/{name}" for name in jobs.REPORTS)
    return [
        Stage(
            "ingest",
            (jobs.REVIEWS, jobs.PRODUCTS, jobs.REJECTED, jobs.INGEST_AUDIT),
            lambda s, st, i: jobs.ingest_stage(s, st, i),
        ),
        Stage(
            "features",
            (jobs.INTERACTIONS, jobs.PRODUCT_FEATURES, jobs.SEGMENT_STATS),
            lambda s, st, i: jobs.features_stage(st),
        ),
        Stage("split", (jobs.USER_IDS, jobs.ITEM_IDS, jobs.SPLITS), lambda s, st, i: jobs.split_step(st)),
        Stage("train", (jobs.MODEL,), lambda s, st, i: jobs.train_step(st), kind="model"),
        Stage(
            "evaluate",
            (jobs.MODEL_RESULTS, "reports/model_results"),
            lambda s, st, i: jobs.evaluate_stage(s, st),
        ),
        Stage("export", reports, lambda s, st, i: jobs.export_stage(s, st)),
    ]


STAGE_NAMES = tuple(stage.name for stage in _stages())


def _present(store: Store, name: str, kind: str) -> bool:
    if kind == "model":
        return store.has_model(name)
    if name.startswith("reports/"):
        return store.has_files(name)
    return store.has(name)


def stage_complete(store: Store, stage: Stage) -> bool:
    """True when every output of the stage is stored completely, from the exported files alone."""
    if stage.name == "export" and jobs.reports_include_feed(store):
        return False
    return all(_present(store, name, stage.kind) for name in stage.outputs)


def first_missing_stage(store: Store) -> str | None:
    """Name of the first stage with a missing output, or None."""
    for stage in _stages():
        if not stage_complete(store, stage):
            return stage.name
    return None


def run_stages(
    spark: SparkSession,
    store: Store,
    inputs: RawInputs,
    resume: bool = True,
    until: str | None = None,
) -> list[str]:
    """Run the stages in order up to ``until`` (inclusive); returns the names of those run."""
    ran: list[str] = []
    rerun_rest = not resume
    for stage in _stages():
        if rerun_rest or not stage_complete(store, stage):
            stage.run(spark, store, inputs)
            ran.append(stage.name)
            rerun_rest = True
        if stage.name == until:
            break
    return ran


def ensure(spark: SparkSession, store: Store, inputs: RawInputs, until: str) -> None:
    """Make sure the stages up to ``until`` have complete outputs, running what is missing."""
    run_stages(spark, store, inputs, resume=True, until=until)


# Manifest entries: name and how to count the stored output.
def _manifest_parts(spark: SparkSession, store: Store) -> list[DataFrame]:
    def rows(name: str, df: DataFrame) -> DataFrame:
        """One manifest row: the output's name and row count."""
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")

    splits = jobs.read_split(store)
    parts = [
        rows("reviews", store.read(jobs.REVIEWS)),
        rows("products", store.read(jobs.PRODUCTS)),
        rows("interactions", store.read(jobs.INTERACTIONS)),
        rows("product_features", store.read(jobs.PRODUCT_FEATURES)),
        rows("product_skin_stats", store.read(jobs.SEGMENT_STATS)),
        rows("train", splits.filter(F.col("split") == "train")),
        rows("test", splits.filter(F.col("split") == "test")),
        rows("model_results", store.read(jobs.MODEL_RESULTS)),
    ]
    for name in jobs.REPORTS:
        parts.append(rows(name, read_report(spark, jobs.report_path(store, name))))
    return parts


def manifest(spark: SparkSession, store: Store) -> DataFrame:
    """``(name, n_rows)`` of every stored output of the pipeline."""
    parts = _manifest_parts(spark, store)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_pipeline(
    spark: SparkSession,
    inputs: RawInputs,
    store: Store | None = None,
    resume: bool = True,
    until: str | None = None,
) -> DataFrame:
    """Run ingest, features, split and training, evaluation and export; return the manifest."""
    store = store or Store.for_inputs(spark, inputs.all_paths())
    run_stages(spark, store, inputs, resume=resume, until=until)
    if until is not None and until != STAGE_NAMES[-1]:
        return None
    return manifest(spark, store)


# Stored tables, the step that writes each, and the tables that step reads.
def _producers() -> dict[str, tuple[tuple[str, ...], Callable[[SparkSession, Store, RawInputs], object]]]:
    return {
        jobs.REVIEWS: ((), lambda s, st, i: jobs.ingest_reviews_step(s, st, i)),
        jobs.PRODUCTS: ((), lambda s, st, i: jobs.ingest_catalog_step(s, st, i)),
        jobs.INTERACTIONS: ((jobs.REVIEWS,), lambda s, st, i: jobs.interactions_step(st)),
        jobs.PRODUCT_FEATURES: ((jobs.INTERACTIONS, jobs.PRODUCTS), lambda s, st, i: jobs.product_features_step(st)),
        jobs.SEGMENT_STATS: ((jobs.INTERACTIONS,), lambda s, st, i: jobs.segment_stats_step(st)),
        jobs.SPLITS: ((jobs.INTERACTIONS,), lambda s, st, i: jobs.split_step(st)),
        jobs.MODEL: ((jobs.SPLITS,), lambda s, st, i: jobs.train_step(st)),
    }


def require(spark: SparkSession, store: Store, inputs: RawInputs, table: str) -> None:
    """Make sure ``table`` is stored, first writing any missing table it is computed from."""
    needs, produce = _producers()[table]
    present = store.has_model(table) if table == jobs.MODEL else store.has(table)
    if present:
        return
    for need in needs:
        require(spark, store, inputs, need)
    produce(spark, store, inputs)
