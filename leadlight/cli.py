"""Command-line interface: one subcommand per lead-scoring stage, plus `run` for any job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadlight import catalog, policy
from leadlight.functions.scores import is_labelled
from leadlight.models.features import FeatureSpec
from leadlight.models.registry import ModelRegistry
from leadlight.models.training import forest
from leadlight.plans.curation.pseudonyms import pseudonymize_history
from leadlight.plans.ingest.prepare import prepare_exports
from leadlight.plans.profiling.report import explore_exports
from leadlight.plans.rollout.enforcement import enforce_rollbacks
from leadlight.plans.routing.crm import sync_crm_changes
from leadlight.plans.routing.definition import ThresholdHistory, redefine_high_priority
from leadlight.plans.training.batch_scores import score_table
from leadlight.plans.training.train import retrain_and_promote, train_and_save
from leadlight.plans.training.versions import compare_versions
from leadlight.session import build_session
from leadlight.sources.incremental import KeyedTable
from leadlight.sources.storage import list_names
from leadlight.sources.tables import write_table
from leadlight.streaming import end_to_end
from leadlight.streaming.published import query_scored_leads
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    LIVE_TRIGGER,
    TriggerConfig,
    stream_table,
)
from leadlight.streaming.scoring import (
    REPLAY_TRIGGER,
    SCORED_LEADS_TABLE,
    holdout_stream_replay,
    score_folder,
)
from leadlight.streaming.serving import TopicScorer

Arguments = argparse.Namespace

_PATHS = {
    "csv": "a CSV export, or a folder of them",
    "table": "a Parquet table with the 13 working columns",
    "model": "the folder of the saved model",
    "metrics": "the JSON file for the holdout's metrics",
    "inbox": "the folder in which Parquet files of leads arrive",
    "data_dir": "the folder that holds the warehouse tables",
    "registry": "the folder of the model registry",
    "key_file": "a local file that holds the secret key",
    "out_dir": "the folder of the job's output",
}
_OPTIONS = {
    "--threshold": {
        "type": float,
        "default": policy.HIGH_PRIORITY_THRESHOLD,
        "help": "the probability above which a lead is high-priority",
    },
    "--top-labels": {
        "type": int,
        "help": "encode only so many labels of each category",
    },
    "--definitions": {
        "help": "take the threshold from this output folder of `redefine`"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session(f"leadlight-{args.command}")
    if definitions_dir := vars(args).get("definitions"):
        args.threshold = ThresholdHistory(spark, definitions_dir).threshold_pct() / 100
    result_df = args.handler(spark, args)
    if result_df is not None:
        result_df.show(args.rows, truncate=False)


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Split CSV exports into a training table and staged files for streaming."""
    prepare_exports(spark, args.csv, args.out_dir, args.files, args.seed)


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile CSV exports."""
    return explore_exports(spark, args.csv).orderBy("section", "column_name", "item")


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and evaluate the random forest, then save the model and metrics."""
    estimator = forest(args.trees, args.depth, args.seed)
    leads_df = spark.read.parquet(args.table)
    spec = FeatureSpec(top_labels=args.top_labels)
    return train_and_save(
        leads_df, args.model, args.metrics, estimator, spec, args.seed
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a table of leads with a saved model."""
    leads_df = spark.read.parquet(args.table)
    return score_table(
        leads_df, args.model, args.out_dir, ["lead_number"], args.threshold
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score files with a saved model as they arrive in a directory."""
    return score_folder(
        spark,
        args.model,
        args.inbox,
        args.out_dir,
        _get_trigger_config(args),
        args.console,
    )


def _end_to_end(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the prepare, train and stream stages in order, or rerun a single stage."""
    if args.stage == "prepare":
        return prepare_exports(spark, args.csv, args.out_dir)
    if args.stage == "train":
        return end_to_end.train_prepared(spark, args.out_dir, args.top_labels)
    if args.stage == "stream":
        return end_to_end.score_prepared(spark, args.out_dir, _get_trigger_config(args))
    return end_to_end.run_all_stages(
        spark, args.csv, args.out_dir, _get_trigger_config(args), args.top_labels
    )


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model, replay the holdout set as a stream into a named table, and report accuracy."""
    options = {"n_files": args.files, "top_labels": args.top_labels}
    return holdout_stream_replay(
        spark, args.data_dir, args.out_dir, _get_trigger_config(args), **options
    )


def _list_stale_folders(spark: SparkSession, args: Arguments) -> None:
    """List stale directories from earlier job runs that are safe to delete."""
    for name in list_names(spark, args.out_dir):
        if table := KeyedTable.open(spark, f"{args.out_dir}/{name}"):
            for stale_dir in table.superseded():
                print(stale_dir)


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query against a stream's scored leads or another of its tables."""
    return query_scored_leads(spark, args.out_dir, args.name, args.sql)


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain on recent leads and deploy the model if it passes validation; intended to run daily."""
    return retrain_and_promote(
        spark, args.data_dir, args.registry, top_labels=args.top_labels
    )


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the parameters of all saved model versions and their metrics on a table of leads."""
    labelled_df = spark.read.parquet(args.table).filter(is_labelled())
    return compare_versions(ModelRegistry(spark, args.registry), labelled_df)


def _enforce_rollout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Track rollout steps in a registry and roll back failed ones; intended to run on a schedule."""
    return enforce_rollbacks(
        spark, args.data_dir, args.registry, roll_back=not args.alert_only
    )


def _update_threshold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune or set the high-priority threshold and rebuild the queues with it."""
    options = {"precision_pct": args.precision, "threshold_pct": args.cutoff}
    return redefine_high_priority(spark, args.data_dir, args.out_dir, **options)


def _sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the daily changes to high-priority leads that have not yet been synced to the CRM."""
    options = {"last_day": args.last_day, "threshold": args.threshold}
    return sync_crm_changes(spark, args.data_dir, args.out_dir, **options)


def _pseudonymize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the history with pseudonymized prospect IDs."""
    if not (key := Path(args.key_file).read_text(encoding="utf-8").strip()):
        raise SystemExit(f"{args.key_file} holds no key")
    return pseudonymize_history(spark, args.data_dir, args.out_dir, key=key)


def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll production back to the previous model version."""
    print(f"in production: {ModelRegistry(spark, args.registry).roll_back()}")


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Score topic messages with the current production model."""
    scorer = TopicScorer(
        spark, ModelRegistry(spark, args.registry), args.out_dir, args.threshold
    )
    scorer.serve(
        stream_table(spark, args.data_dir, "topic_messages", _get_trigger_config(args)),
        _get_trigger_config(args),
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any job against the warehouse and write its result to OUT_DIR/result."""
    job = catalog.jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {name: vars(args)[name] for name in ("threshold", "top_labels")}
    overrides = {name: value for name, value in options.items() if value is not None}
    if unsupported := overrides.keys() - parameters:
        raise SystemExit(f"{args.job} has no option {', '.join(sorted(unsupported))}")
    available_kwargs = {
        "out_dir": args.out_dir,
        "pace": _get_trigger_config(args),
        **overrides,
    }
    job_kwargs = {
        name: available_kwargs[name] for name in available_kwargs.keys() & parameters
    }
    return write_table(
        job(spark, args.data_dir, **job_kwargs), f"{args.out_dir}/result"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlight", description="Lead scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if name == "run":
            subparser.add_argument(
                "job", choices=catalog.jobs(), metavar="job", help="see `jobs`"
            )
        for argument in arguments:
            subparser.add_argument(
                argument, **_OPTIONS.get(argument) or {"help": _PATHS[argument]}
            )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    threshold_options = ("--threshold", "--definitions")
    prepare = add_command("prepare", _prepare, "csv", "out_dir")
    prepare.add_argument(
        "--files", type=int, default=policy.N_STAGED_FILES, help="files to stage"
    )
    prepare.add_argument("--seed", type=int, default=policy.SEED)

    add_command("explore", _explore, "csv").set_defaults(rows=500)

    train = add_command("train", _train, "table", "model", "metrics", "--top-labels")
    train.add_argument("--trees", type=int, default=policy.N_TREES)
    train.add_argument("--depth", type=int, default=policy.MAX_DEPTH)
    train.add_argument("--seed", type=int, default=policy.SEED)

    add_command("score", _score, "model", "table", "out_dir", *threshold_options)

    stream = _add_trigger_options(
        add_command("stream", _stream, "model", "inbox", "out_dir"), LIVE_TRIGGER
    )
    stream.add_argument("--console", action="store_true", help="also print every batch")

    pipeline = _add_trigger_options(
        add_command("end-to-end", _end_to_end, "csv", "out_dir", "--top-labels"),
        CATCH_UP_TRIGGER,
    )
    pipeline.add_argument(
        "--stage", choices=("prepare", "train", "stream"), help="run only this"
    )

    replay = _add_trigger_options(
        add_command("replay", _replay, "data_dir", "out_dir", "--top-labels"),
        REPLAY_TRIGGER,
    )
    replay.add_argument(
        "--files", type=int, default=policy.N_STAGED_FILES, help="files to stage"
    )

    monitor = add_command("monitor", _monitor, "out_dir")
    monitor.add_argument("--name", default=SCORED_LEADS_TABLE, help="the table's name")
    monitor.add_argument("--sql", help="the query (default: select everything)")

    enforce = add_command("enforce", _enforce_rollout, "data_dir", "registry")
    enforce.add_argument("--alert-only", action="store_true", help="roll nothing back")

    target_group = add_command(
        "redefine", _update_threshold, "data_dir", "out_dir"
    ).add_mutually_exclusive_group()
    target_group.add_argument(
        "--precision", type=float, default=policy.TARGET_PRECISION_PCT
    )
    target_group.add_argument(
        "--cutoff", type=int, choices=range(100), metavar="PERCENT"
    )

    sync = add_command("sync", _sync, "data_dir", "out_dir", *threshold_options)
    sync.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the log's last day"
    )

    add_command("pseudonymize", _pseudonymize, "data_dir", "out_dir", "key_file")
    add_command("leftovers", _list_stale_folders, "out_dir")
    add_command("retrain", _retrain, "data_dir", "registry", "--top-labels")
    add_command("compare", _compare, "registry", "table")
    add_command("rollback", _rollback, "registry")
    _add_trigger_options(
        add_command(
            "serve", _serve, "data_dir", "registry", "out_dir", *threshold_options
        ),
        LIVE_TRIGGER,
    )
    run = _add_trigger_options(
        add_command("run", _run, "data_dir", "out_dir", *_OPTIONS), CATCH_UP_TRIGGER
    )
    run.set_defaults(threshold=None)
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")
    return parser


def _add_trigger_options(
    parser: argparse.ArgumentParser, default: TriggerConfig
) -> argparse.ArgumentParser:
    parser.add_argument("--files-per-batch", type=int, default=default.files_per_batch)
    parser.add_argument(
        "--interval",
        default=default.interval,
        help="keep running, a batch every e.g. '30 seconds'",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="end when no input is left"
    )
    return parser


def _get_trigger_config(args: Arguments) -> TriggerConfig:
    return TriggerConfig(args.files_per_batch, None if args.catch_up else args.interval)
