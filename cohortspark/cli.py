"""Run a study, one of its jobs, or one of the jobs that keep its tables current."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortspark.plans.analysis import jobs as analysis
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.analysis.reports import store_reports
from cohortspark.plans.audit import jobs as audit
from cohortspark.plans.cohort import jobs as cohort
from cohortspark.plans.cohort.concept_sets import concept_features
from cohortspark.plans.cohort.late_labs import merge_lab_results
from cohortspark.plans.cohort.refresh import refresh
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.cohort.tables import StudyTables
from cohortspark.plans.effects import jobs as effects
from cohortspark.plans.signups import jobs as signups
from cohortspark.plans.spec import DEFAULT, StudySpec
from cohortspark.session import create_session
from cohortspark.sources.deliveries import Delivery, DeliveryError
from cohortspark.sources.lab_files import load_lab_files
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS
from cohortspark.sources.scratch import scratch_scope
from cohortspark.sources.split_layout import from_split_tables
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import SchemaError, Sources
from cohortspark.streaming.feeds import read_feed
from cohortspark.streaming.labs import ingest_labs
from cohortspark.streaming.stays import LiveStudy

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (audit, cohort, effects, analysis, signups)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each trackable variable to its streaming method and input feeds.
_TRACKERS = {
    "creatinine": (LiveStudy.track_creatinine, ["labevents"]),
    "exposure": (LiveStudy.track_exposure, ["prescriptions", "inputevents"]),
    "outcome": (LiveStudy.track_outcome, ["kdigo_stages"]),
    "funnel": (LiveStudy.track_funnel, ["kdigo_stages"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortspark").setLevel(logging.INFO)
    try:
        uses_spark = "master" in options
        with (
            scratch_scope(create_session(options.master))
            if uses_spark
            else nullcontext()
        ):
            options.action(options)
    except (SchemaError, DeliveryError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _print_defaults(options: argparse.Namespace) -> None:
    """Print the default study settings as JSON."""
    print(DEFAULT.to_json())


def _run(options: argparse.Namespace) -> None:
    """Run a job, and print or save its result."""
    spark = create_session(options.master)
    job = JOBS[options.job]
    cli_kwargs = {
        "output": options.output,
        "spec": options.config,
        "place": options.publish_to,
        "database": options.catalog,
        "buckets": options.buckets,
        "target": options.target,
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        k: v for k, v in cli_kwargs.items() if k in job_params and v is not None
    }
    _output_result(job(spark, _sources(spark, options), **job_kwargs), options)


def _analyse(options: argparse.Namespace) -> None:
    """Run the main analysis on an analysis table that was built elsewhere."""
    store = TableStore(create_session(options.master), options.output)
    df = store.spark.read.parquet(options.table)
    _output_result(
        store_reports(Analysis.of_export(df, store, options.config))["effects"], options
    )


def _concepts(options: argparse.Namespace) -> None:
    """Count each stay's diagnoses and doses that match a table of concept sets."""
    spark = create_session(options.master)
    concept_sets_df = spark.read.load(
        options.sets, format=options.sets_format, header=True
    )
    study = Study(_sources(spark, options), options.config.cohort)
    _output_result(concept_features(study, concept_sets_df), options)


def _show(options: argparse.Namespace) -> None:
    """Print or save a stored table."""
    store = TableStore(create_session(options.master), options.output)
    _output_result(store.read(options.table), options)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.save(options.save, format=options.save_format, header=True)
    else:
        sort_columns = "sort_order" if "sort_order" in df.columns else df.columns[:2]
        df.orderBy(sort_columns).show(options.rows, truncate=False)


def _load_labs(options: argparse.Namespace) -> None:
    """Load lab results from CSV files."""
    store = TableStore(create_session(options.master), options.output)
    load_lab_files(options.files, store, options.period_months).groupBy(
        "status"
    ).count().show()


def _ingest_labs(options: argparse.Namespace) -> None:
    """Ingest and deduplicate a stream of lab results."""
    store = TableStore(create_session(options.master), options.output)
    feed_df = _read_table_feed(store.spark, options, "labevents")
    ingest_labs(feed_df, store, options.every, options.period_months).awaitTermination()


def _merge_labs(options: argparse.Namespace) -> None:
    """Merge late-arriving lab results into the stage tables, building the cohort if needed."""
    tables = _open_stage_tables(options)
    changes_df = merge_lab_results(tables, tables.spark.read.parquet(options.results))
    changes_df.groupBy("action").count().show()


def _refresh(options: argparse.Namespace) -> None:
    """Propagate a delivery of inserts, updates and deletes to all stage tables."""
    tables = _open_stage_tables(options)

    def read_source_tables(folder: str) -> dict[str, DataFrame]:
        sources = Sources.from_folder(tables.spark, folder, options.source_format)
        return {
            name: df
            for name in HOSPITAL_SCHEMAS
            if (df := sources.open(name)) is not None
        }

    upserts = read_source_tables(options.delivery)
    deletions = read_source_tables(f"{options.delivery}/deleted")
    if not upserts and not deletions:
        raise FileNotFoundError(f"There is no source table in {options.delivery}.")
    changes_df = refresh(tables, Delivery.of(upserts, deletions, options.number))
    changes_df.groupBy("table_name", "action").count().show()


def _open_stage_tables(options: argparse.Namespace) -> StudyTables:
    spark = create_session(options.master)
    study = Study(_sources(spark, options), options.config.cohort)
    if options.catalog:
        return StudyTables.in_catalog(
            study, options.output, options.catalog, options.buckets
        )
    return StudyTables(study, TableStore(spark, options.output))


def _track(options: argparse.Namespace) -> None:
    """Incrementally update a study variable from streaming events."""
    spark = create_session(options.master)
    study = Study(_sources(spark, options), options.config.cohort)
    streaming_study = LiveStudy(study, TableStore(spark, options.output), options.every)
    track, tables = _TRACKERS[options.variable]
    track(
        streaming_study, *(_read_table_feed(spark, options, table) for table in tables)
    ).awaitTermination()


def _read_table_feed(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame:
    return read_feed(spark, table, f"{options.feeds}/{table}", options.files_per_batch)


def _sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.database:
        sources = Sources.from_catalog(spark, options.database, options.release)
    else:
        sources = Sources.from_folder(spark, options.source, options.source_format)
    return from_split_tables(sources) if options.split_layout else sources


def _study_file(path: str) -> StudySpec:
    try:
        return StudySpec.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")


def _store_options(parser: argparse.ArgumentParser) -> None:
    _session_options(parser)
    parser.add_argument("--output", required=True, help="folder of the stored tables")


def _config_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--config", type=_study_file, default=DEFAULT, help="JSON study settings"
    )


def _study_options(parser: argparse.ArgumentParser) -> None:
    _config_options(parser)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of source tables")
    source_group.add_argument("--database", help="catalog database of source tables")
    parser.add_argument(
        "--source-format", default="parquet", choices=["parquet", "orc"]
    )
    parser.add_argument(
        "--release", help="name of the database's state, which lets runs resume"
    )
    parser.add_argument(
        "--split-layout", action="store_true", help="one source table per concept"
    )


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", help="database that has the stages as bucketed tables"
    )
    parser.add_argument("--buckets", type=int, help="default: by the number of stays")


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="new folder for the result, instead of printing it"
    )
    parser.add_argument(
        "--save-format", default="parquet", choices=["parquet", "csv", "json"]
    )
    parser.add_argument("--rows", type=int, default=100, help="rows to print")


def _period_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--period-months", type=int, default=12, help="months per stored period"
    )


def _feed_options(parser: argparse.ArgumentParser) -> None:
    _store_options(parser)
    parser.add_argument(
        "--feeds", required=True, help="folder with a subfolder per event table"
    )
    parser.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up and end"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    add_command("list", _list_jobs)
    add_command("defaults", _print_defaults)
    run_parser = add_command(
        "run", _run, _session_options, _study_options, _catalog_options, _result_options
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--output", help="folder in which tables are stored and found again"
    )
    run_parser.add_argument(
        "--publish-to", help="folder for published stages or keyed sources"
    )
    run_parser.add_argument(
        "--target", help="covariate that full_forest_predictions predicts"
    )
    concepts_parser = add_command(
        "concepts", _concepts, _session_options, _study_options, _result_options
    )
    concepts_parser.add_argument(
        "sets", help="files with the columns kind, concept and pattern"
    )
    concepts_parser.add_argument(
        "--sets-format", default="csv", choices=["csv", "parquet", "json"]
    )
    analyse_parser = add_command(
        "analyse", _analyse, _store_options, _config_options, _result_options
    )
    analyse_parser.add_argument("table", help="Parquet files of the analysis table")
    show_parser = add_command("show", _show, _store_options, _result_options)
    show_parser.add_argument("table", help="name of the stored table")
    load_parser = add_command("load-labs", _load_labs, _store_options, _period_options)
    load_parser.add_argument("files", help="CSV files, or their folder")
    add_command("ingest-labs", _ingest_labs, _feed_options, _period_options)
    merge_parser = add_command(
        "merge-labs", _merge_labs, _study_options, _store_options, _catalog_options
    )
    merge_parser.add_argument(
        "results", help="Parquet files of lab results that arrived late"
    )
    refresh_parser = add_command(
        "refresh", _refresh, _study_options, _store_options, _catalog_options
    )
    refresh_parser.add_argument(
        "delivery", help="folder of new or corrected rows, and of deleted/"
    )
    refresh_parser.add_argument(
        "--number", type=int, help="the highest wins; default: the next"
    )
    track_parser = add_command("track", _track, _study_options, _feed_options)
    track_parser.add_argument("variable", choices=_TRACKERS)
    return parser
