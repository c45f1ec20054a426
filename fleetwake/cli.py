"""Run the telemetry jobs. Master, connector jars and credentials come from the Spark config."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake import models, plans, streaming
from fleetwake.operators.pairing import PAIRING_WAIT_S
from fleetwake.plans.enrichment import backfill
from fleetwake.plans.replay import replay
from fleetwake.plans.retention import erase_vehicles, expire, open_history_table
from fleetwake.plans.stage import compact_batches
from fleetwake.schemas import FIX_SCHEMA, LOCATION_SCHEMA, make_schema
from fleetwake.sinks import stores
from fleetwake.sinks.files import COMMITS_DIR, Folder
from fleetwake.sinks.redis_hashes import RedisHashSink
from fleetwake.sinks.tables import Table, open_stage_table
from fleetwake.sources.topics import open_topic
from fleetwake.streaming import metrics
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.enricher import start_enricher, start_stream_join_enricher
from fleetwake.streaming.runner import Feed, Progress, await_queries
from fleetwake.streaming.stage_report import summarize_date_range

_TOPIC_HELP = "kafka://host:port/name or a folder, optionally followed by ?option=value"
_TRIGGER_INTERVAL_HELP = (
    'follow a live feed at this interval, such as "5 seconds"; default: drain and stop'
)
_SAVE_HELP = "write the result to this new Parquet folder; default: show a few rows"
_PARAMETER_PARSERS = {
    int: int,
    date: date.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs: public functions with the signature ``(spark, data_dir, ...)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (streaming, plans, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.builder.appName(f"fleetwake {args.command}").getOrCreate()


def _list(args: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in find_jobs().items()
    }
    print("\n".join(f"{name:30} {summary}" for name, summary in summaries.items()))


def _parse_job_parameters(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments using the type annotations of ``job``."""
    parsers = {
        name: _PARAMETER_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in _PARAMETER_PARSERS
    }
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has {list(parsers)}"
            )
        try:
            parameters[name] = parsers[name](raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot read {name}: {error}") from error
    return parameters


def _run(args: argparse.Namespace) -> None:
    """Run one job on a data directory."""
    job = find_jobs()[args.job]
    accepted_params = inspect.signature(job).parameters
    if (args.topic or args.every) and "feed" not in accepted_params:
        raise SystemExit(
            f"{args.job} is a batch job; it takes neither --topic nor --every"
        )
    if args.output_dir and "output_dir" not in accepted_params:
        raise SystemExit(
            f"{args.job} writes nothing itself; keep its result with --save"
        )
    if args.every and not args.output_dir:
        raise SystemExit("a live job needs --output-dir, or it could not resume")
    job_kwargs = _parse_job_parameters(job, args.set)
    spark = _get_spark_session(args)
    source_config = Feed(
        open_topic(spark, args.topic) if args.topic else None, args.every
    )
    optional_kwargs = {"output_dir": args.output_dir, "feed": source_config}
    job_kwargs |= {
        name: value
        for name, value in optional_kwargs.items()
        if name in accepted_params
    }
    _write_or_show(job(spark, args.data_dir, **job_kwargs), args.save)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show()


def _enrich(args: argparse.Namespace) -> None:
    """Enrich fixes from a raw topic and write them to an enriched topic and a stage table."""
    if args.state_store and args.deduplicate:
        raise SystemExit(
            "--state-store keeps every copy of a fix; it excludes --deduplicate"
        )
    spark = _get_spark_session(args)
    raw_topic = open_topic(spark, args.raw)
    enriched_topic = open_topic(spark, args.enriched)
    stage_table = open_stage_table(spark, args.stage, args.stage_format)
    query_config = Progress(args.checkpoint, args.every)
    if args.state_store:
        await_queries(
            start_stream_join_enricher(
                raw_topic, stage_table, enriched_topic, query_config, args.wait
            )
        )
    else:
        await_queries(
            start_enricher(
                raw_topic,
                stage_table,
                enriched_topic,
                query_config,
                args.deduplicate,
                args.wait,
            )
        )


def _consume(args: argparse.Namespace) -> None:
    """Consume the enriched topic and write metrics to Parquet stores or Redis."""
    spark = _get_spark_session(args)
    store_factories = (
        stores.vehicle_store,
        stores.fastest_store,
        stores.location_store,
    )
    sinks = [open_store(spark, args.stores) for open_store in store_factories]
    if args.redis:
        redis_url = args.redis.rstrip("/")
        sinks = [
            RedisHashSink(f"{redis_url}/{db}", sink.keys[0])
            for db, sink in enumerate(sinks)
        ]
    vehicle_sink, fastest_sink, location_sink = sinks
    position_store = stores.open_position_store(spark, args.stores)
    if args.locations:
        locations_df = spark.read.schema(LOCATION_SCHEMA).parquet(args.locations)
        proximity_metric = metrics.vehicles_near_locations(
            position_store, location_sink, locations_df
        )
    else:
        proximity_metric = metrics.vehicles_near_start(position_store, location_sink)
    fleet_metrics = [
        metrics.vehicle_totals(vehicle_sink),
        metrics.fastest_by_minute(fastest_sink),
        proximity_metric,
    ]
    query_config = Progress(args.checkpoint, args.every)
    await_queries(
        start_consumer(open_topic(spark, args.enriched), fleet_metrics, query_config)
    )


def _backfill(args: argparse.Namespace) -> None:
    """Enrich archived fixes and write them to a table partitioned by day."""
    if bool(args.days) == args.whole_table:
        raise SystemExit("say what to replace: either --days or --whole-table")
    backfill(
        _get_spark_session(args).read.schema(FIX_SCHEMA).parquet(args.fixes),
        args.stage,
        args.days,
    )


def _replay(args: argparse.Namespace) -> None:
    """Publish archived fixes to a raw topic."""
    spark = _get_spark_session(args)
    replay(
        spark.read.schema(FIX_SCHEMA).parquet(args.fixes),
        open_topic(spark, args.raw),
        args.name,
    )


def _report(args: argparse.Namespace) -> None:
    """Report each vehicle's distance and speed for a date range of a stage table."""
    _write_or_show(
        summarize_date_range(
            _get_spark_session(args), args.stage, args.first, args.last
        ),
        args.save,
    )


def _merge(args: argparse.Namespace) -> None:
    """Compact a stage table's small batch files for the given days."""
    compact_batches(open_stage_table(_get_spark_session(args), args.stage), args.days)


def _expire(args: argparse.Namespace) -> None:
    """Move expired days from a stage table to a history table aggregated by vehicle and minute."""
    spark = _get_spark_session(args)
    expire(
        open_stage_table(spark, args.stage),
        open_history_table(spark, args.history),
        args.before,
    )


def _erase(args: argparse.Namespace) -> None:
    """Erase vehicles from a stage table and the stores, and list the stale files left to delete."""
    spark = _get_spark_session(args)
    other_stores = [
        stores.vehicle_store(spark, args.stores),
        stores.open_position_store(spark, args.stores),
    ]
    other_stores += [open_history_table(spark, args.history)] if args.history else []
    stage_table = open_stage_table(spark, args.stage)
    fastest_store = stores.fastest_store(spark, args.stores)
    if stale_paths := erase_vehicles(
        spark.read.parquet(args.ids), stage_table, fastest_store, other_stores
    ):
        print(*stale_paths, sep="\n")
        raise SystemExit(
            "the erasure is complete only once the paths listed have been removed"
        )


def _unused(args: argparse.Namespace) -> None:
    """List the unreferenced directories of a table or store. Run only while no job is writing."""
    spark = _get_spark_session(args)
    folder = Folder(spark, args.path)
    partition_columns = {name.partition("=")[0] for name in folder.names("*=")}
    if "version" in partition_columns:
        paths = stores.KeyedStore(spark, args.path, make_schema(), []).unused()
    elif folder.names(f"{COMMITS_DIR}/*-"):
        period_column = min(partition_columns - {"batch"}, default=None)
        paths = Table(spark, args.path, make_schema(), by=period_column).unused()
    else:
        raise SystemExit(f"{args.path} is neither a table nor a store")
    print(*paths, sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetwake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_command("list", _list)

    add_arg = add_command("run", _run)
    add_arg(
        "job", choices=find_jobs(), metavar="JOB", help="a name from the list command"
    )
    add_arg("--data-dir", required=True, help="folder of the input tables")
    add_arg(
        "--output-dir",
        help="where the job keeps its tables and progress; default: temporary",
    )
    add_arg("--save", help=_SAVE_HELP)
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    add_arg(
        "--topic", help=f"for streaming jobs, in place of the archive: {_TOPIC_HELP}"
    )
    add_arg("--every", help=_TRIGGER_INTERVAL_HELP)

    add_arg = add_command("enrich", _enrich)
    add_arg("--raw", required=True, help=_TOPIC_HELP)
    add_arg("--enriched", required=True, help=_TOPIC_HELP)
    add_arg("--stage", required=True, help="path of the stage table")
    add_arg("--stage-format", choices=["parquet", "delta"], default="parquet")
    add_arg(
        "--checkpoint", required=True, help="where offsets and waiting fixes are kept"
    )
    add_arg("--every", help=_TRIGGER_INTERVAL_HELP)
    add_arg(
        "--wait",
        type=int,
        default=PAIRING_WAIT_S,
        help="seconds to wait for late fixes",
    )
    add_arg(
        "--deduplicate",
        action="store_true",
        help="check ranges and ignore resent fixes",
    )
    add_arg(
        "--state-store",
        action="store_true",
        help="keep waiting fixes in RocksDB, for long waits",
    )

    add_arg = add_command("consume", _consume)
    add_arg("--enriched", required=True, help=_TOPIC_HELP)
    add_arg("--stores", required=True, help="folder of the Parquet stores")
    add_arg(
        "--redis",
        help="redis://host:port; vehicles, minutes and locations go to databases 0 to 2",
    )
    add_arg(
        "--locations",
        help="Parquet table of locations to count for; default: the starting zone",
    )
    add_arg(
        "--checkpoint", required=True, help="where offsets and running totals are kept"
    )
    add_arg("--every", help=_TRIGGER_INTERVAL_HELP)

    add_arg = add_command("backfill", _backfill)
    add_arg("--fixes", required=True, help="Parquet table of archived fixes")
    add_arg("--stage", required=True, help="path of the table to write")
    add_arg(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="UTC days to replace in the table",
    )
    add_arg(
        "--whole-table",
        action="store_true",
        help="enrich all days, and drop any others",
    )

    add_arg = add_command("replay", _replay)
    add_arg("--fixes", required=True, help="Parquet table of archived fixes")
    add_arg("--raw", required=True, help=_TOPIC_HELP)
    add_arg(
        "--name",
        required=True,
        help="of this replay; a folder topic takes each name once",
    )

    add_arg = add_command("report", _report)
    add_arg("--stage", required=True, help="path of the stage table, in any format")
    add_arg(
        "--first", type=date.fromisoformat, help="first UTC day; default: the earliest"
    )
    add_arg("--last", type=date.fromisoformat, help="last UTC day; default: the latest")
    add_arg("--save", help=_SAVE_HELP)

    add_arg = add_command("merge", _merge)
    add_arg("--stage", required=True, help="path of the Parquet stage table")
    add_arg(
        "--days",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        help="UTC days to rewrite",
    )

    add_arg = add_command("expire", _expire)
    add_arg("--stage", required=True, help="path of the Parquet stage table")
    add_arg("--history", required=True, help="path of the history table")
    add_arg(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="first UTC day to keep in detail",
    )

    add_arg = add_command("erase", _erase)
    add_arg(
        "--ids", required=True, help="Parquet table of the vehicle_id values to erase"
    )
    add_arg("--stage", required=True, help="path of the Parquet stage table")
    add_arg("--stores", required=True, help="folder of the Parquet stores")
    add_arg("--history", help="path of the history table, if there is one")

    add_arg = add_command("unused", _unused)
    add_arg("path", help="of a table or store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    args.action(args)
