"""Command-line interface to ingest exports, build the gold table, and run batch or stream jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from toxledger import plans, sql_functions
from toxledger.clinical.data import TrialData
from toxledger.clinical.gold import TARGET_DRUG_COUNT
from toxledger.plans.build import STAGES, Build, StageError, run_stages, stage_number
from toxledger.plans.deliveries import report_profile_changes
from toxledger.plans.intake import save_profile
from toxledger.reporting import log
from toxledger.session import get_session
from toxledger.sources import filesystem
from toxledger.sources.ingest import Landing, ingest_tables, read_organ_rules
from toxledger.sources.records import ingest_records
from toxledger.sources.scratch import materialize
from toxledger.sources.tables import (
    ALL_TABLES,
    PRIORITY_TABLES,
    ORGAN_RULES_TABLE,
    MissingTableError,
)
from toxledger.sources.workspace import Workspace
from toxledger.streaming import bursts, deadlines, events, monitoring, studies
from toxledger.streaming.job import read_parquet_stream

# Stream name -> its source tables, then a factory that takes a workspace and the static tables.
STREAMS = {
    "event_ingest": (
        "adverse_events",
        lambda ws, data: events.EventIngest(ws, data.organ_rules),
    ),
    "distinct_events": ("adverse_events", lambda ws, _: events.ResentEventFilter(ws)),
    "study_summaries": ("adverse_events", lambda ws, _: events.StudySummaries(ws)),
    "monthly_organ_counts": (
        "adverse_events",
        lambda ws, data: events.MonthlyOrganCounts(ws, data.organ_rules),
    ),
    "high_grade_alerts": (
        "adverse_events",
        lambda ws, data: events.HighGradeAlerts(ws, materialize(data.drug_studies)),
    ),
    "latest_studies": ("studies", lambda ws, _: studies.LatestStudies(ws)),
    "reporting_bursts": ("adverse_events", lambda ws, _: bursts.ReportingBursts(ws)),
    "sequential_safety_test": (
        "adverse_events",
        lambda ws, data: monitoring.SequentialSafetyTest(
            ws, materialize(data.drug_studies)
        ),
    ),
    "serious_near_stops": (
        "adverse_events",
        "studies",
        lambda ws, _: monitoring.SeriousEventsNearStops(ws),
    ),
    "overdue_records": ("studies", lambda ws, _: deadlines.OverdueRecords(ws)),
    "stops_after_reports": (
        "adverse_events",
        "studies",
        lambda ws, _: deadlines.StopsAfterReports(ws),
    ),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in :mod:`toxledger.plans` requiring only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(job).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = job
    return dict(sorted(jobs.items()))


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in find_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _ingest(args: argparse.Namespace) -> int:
    raw_workspace = Workspace(get_session(args.master), args.raw_dir)
    statuses = ingest_tables(
        args.source_dir, raw_workspace, [*args.tables, ORGAN_RULES_TABLE]
    )
    if args.organ_rules:
        raw_workspace.save(
            read_organ_rules(raw_workspace.spark, args.organ_rules), ORGAN_RULES_TABLE
        )
    elif statuses[ORGAN_RULES_TABLE] is Landing.MISSING:
        raise MissingTableError(
            f"The export has no table '{ORGAN_RULES_TABLE}', which the build needs. Pass --organ-rules "
            "with a Parquet or CSV file of rule_no, organ_system and keyword."
        )
    return int(Landing.FAILED in statuses.values())


def _records(args: argparse.Namespace) -> int:
    ingest_records(args.source, Workspace(get_session(args.master), args.raw_dir))
    return 0


def _profile(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    data = TrialData(spark, args.data_dir)
    workspace = Workspace(spark, args.work_dir)
    report_df = save_profile(data, data.landed_tables(), workspace)
    if args.since:
        changes_df = report_profile_changes(
            Workspace(spark, args.since), workspace, workspace
        )
        report_df = changes_df.where("change_type != 'same'")
    report_df.orderBy("table_name").show(report_df.count(), truncate=40)
    return 0


def _build(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    data = TrialData(spark, args.data_dir)
    workspace = Workspace(spark, args.work_dir)
    context = Build(data, workspace, args.count, args.exact_profile)
    last_stage = (
        len(STAGES)
        if args.complete or args.start > stage_number("export")
        else "export"
    )
    run_stages(context, first=args.only or args.start, last=args.only or last_stage)
    return 0


def _run(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    job = find_jobs()[args.job]
    takes_work_dir = "work_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, args.data_dir, **({"work_dir": args.work_dir} if takes_work_dir else {})
    )
    results_workspace = Workspace(
        spark, Workspace(spark, args.work_dir).path("results")
    )
    results_workspace.save(result_df, args.job).show(truncate=40)
    return 0


def _sql(args: argparse.Namespace) -> int:
    result_df = sql_functions.query(
        TrialData(get_session(args.master), args.data_dir), args.statement
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0


def _stream(args: argparse.Namespace) -> int:
    spark = get_session(args.master)
    data, (*tables, job_factory) = TrialData(spark, args.data_dir), STREAMS[args.stream]

    def read_source_stream(table: str) -> DataFrame:
        input_dir = (
            filesystem.join(args.inbox, table) if len(tables) > 1 else args.inbox
        )
        return read_parquet_stream(
            spark, input_dir, data.stored(table).schema, args.max_files
        )

    job = job_factory(Workspace(spark, args.work_dir), data)
    job.start(*map(read_source_stream, tables), every=args.every).awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="toxledger", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    def add_dir_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("data_dir", help="the folder of raw tables")
        subparser.add_argument("work_dir", help="the folder for all output")

    add_command("jobs", _list_jobs, "list the jobs that 'run' knows")

    ingest = add_command(
        "ingest", _ingest, "land an export's Parquet files as raw tables"
    )
    ingest.add_argument("source_dir", help="the folder of the export")
    ingest.add_argument("raw_dir", help="the folder for the raw tables")
    ingest.add_argument(
        "--organ-rules", help="Parquet or CSV with rule_no, organ_system, keyword"
    )
    table_group = ingest.add_mutually_exclusive_group()
    table_group.add_argument(
        "--tables", nargs="+", default=ALL_TABLES, help="by default all eleven"
    )
    table_group.add_argument(
        "--priority-only", dest="tables", action="store_const", const=PRIORITY_TABLES
    )

    records = add_command(
        "records", _records, "land nested JSON study records as raw tables"
    )
    records.add_argument("source", help="a file or folder of JSON Lines")
    records.add_argument("raw_dir", help="the folder for the raw tables")

    profile = add_command("profile", _profile, "profile every raw table that is there")
    add_dir_arguments(profile)
    profile.add_argument(
        "--since", help="an earlier work folder; show what has changed since"
    )

    build = add_command("build", _build, "build and publish the gold table")
    add_dir_arguments(build)
    build.add_argument(
        "--count", type=int, default=TARGET_DRUG_COUNT, help="drugs to publish"
    )
    build.add_argument(
        "--complete", action="store_true", help="then fill gaps from the literature"
    )
    build.add_argument(
        "--exact-profile",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="count distinct values, which is the default, or only estimate them",
    )
    stage_group = build.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--from", dest="start", type=stage_number, default=1, help="resume here"
    )
    stage_group.add_argument(
        "--only", type=stage_number, help=f"1 to 13, or: {', '.join(STAGES)}"
    )

    run = add_command(
        "run", _run, "run one job and store its result in WORK_DIR/results"
    )
    run.add_argument("job", choices=find_jobs(), metavar="job")
    add_dir_arguments(run)

    sql = add_command(
        "sql", _sql, "query a folder of tables in SQL, with the cleaning functions"
    )
    sql.add_argument("data_dir", help="a folder of raw tables, or a work folder")
    sql.add_argument(
        "statement", help="such as 'SELECT clean_drug_name(drug_name) FROM {drugs}'"
    )
    sql.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )

    stream = add_command(
        "stream", _stream, "keep a table current from files that arrive in a folder"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "inbox", help="where raw files arrive; for two tables, in a folder each"
    )
    add_dir_arguments(stream)
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.action(args)
    except (StageError, MissingTableError) as error:
        log.error("%s", error)
        return 1
