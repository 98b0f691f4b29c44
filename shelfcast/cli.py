"""Train, compare and calibrate sales models on Spark. Each command prints its first result rows."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calibration import Calibration
from shelfcast.models.linear import SOLVERS
from shelfcast.models.lineup import LASSO, DEFAULT_LEARNERS, MEDIAN
from shelfcast.operators.fold_plans import SHUFFLED
from shelfcast.plans import (
    diagnostics,
    exploration,
    fitting,
    ingestion,
    leaderboard,
    quality,
    search,
    submission,
    training,
    validation,
)
from shelfcast.session import build_session
from shelfcast.settings import DEFAULT_SCALE, DEFAULT_SHIFT
from shelfcast.sources.leaderboard import leaderboard_path
from shelfcast.streaming import monitoring, scoring
from shelfcast.workspace import scratch

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

# Commands that take only the data and output directories.
_SIMPLE_JOBS = {
    "explore": exploration.exploration_report,
    "plan-folds": validation.shuffled_fold_plan,
    "submit-deliveries": submission.submission_from_csv,
}
_STREAMS = {
    "features": scoring.stream_engineered_features,
    "scores": scoring.stream_calibrated_scores,
    "counts": monitoring.stream_pooled_counts,
    "encodings": monitoring.stream_target_encoding,
    "health": monitoring.stream_daily_input_health,
    "leaderboard": monitoring.stream_oof_leaderboard,
}


def _import_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import train.csv and test.csv as input tables in the data directory."""
    train_path = args.train or f"{args.data}/train.csv"
    test_path = args.test or f"{args.data}/test.csv"
    accepted_df = ingestion.import_csv_files(spark, train_path, test_path, args.data)
    rejected_df = spark.read.parquet(f"{args.data}/quarantine/*").select(
        "file", "reason"
    )
    status_df = accepted_df.selectExpr("file", "'accepted' AS verdict").union(
        rejected_df
    )
    file_status_df = status_df.selectExpr(
        "substring_index(file, '/', -1) AS file", "verdict"
    )
    return file_status_df.groupBy("file", "verdict").count().orderBy("file", "verdict")


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the input rows that violate a feature engineering assumption."""
    return quality.input_domain_check(spark, args.data)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate, refit and save the named models (default: all five)."""
    options = args.models, args.resume, args.fold_plan, args.solver
    return training.train_model_lineup(spark, args.data, args.output, *options)


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain the named models and show the full merged leaderboard."""
    return training.retrain_named_models(spark, args.data, args.output, args.models)


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the test rows with models saved in the output directory."""
    return training.score_saved_models(spark, args.data, args.output, args.models)


def _submit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the final submission, its note and its summary."""
    options = args.fold_plan, args.solver
    return submission.calibrated_submission(spark, args.data, args.output, *options)


def _calibrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the lasso submission, calibrated with the given scale and shift."""
    options = Calibration(args.scale, args.shift), args.fold_plan, args.solver
    return submission.calibration_candidate_run(spark, args.data, args.output, *options)


def _select(spark: SparkSession, args: Arguments) -> DataFrame:
    """Submit the model and calibration_grid setting with the lowest validation error."""
    return submission.select_and_submit(
        spark, args.data, args.output, args.models, args.fold_plan
    )


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a grid search and publish each model's best configuration to the leaderboard."""
    options = args.grids, args.fold_plan
    return search.search_and_publish_models(spark, args.data, args.output, *options)


def _search_lasso(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate combinations of lasso penalty and target smoothing."""
    return search.lasso_parameter_search(
        spark, args.data, args.output, fold_plan=args.fold_plan
    )


def _search_trees(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the tree models' current hyperparameters with alternatives."""
    options = search.tree_candidates(args.draws), args.fold_plan
    return search.tree_parameter_search(spark, args.data, args.output, *options)


def _ablate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how removing each feature group changes the lasso's MAE."""
    return fitting.feature_group_ablation(spark, args.data).orderBy("mae_increase")


def _diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write diagnostics for the last training run's best model, falling back to the archive."""
    if leaderboard_path(spark, args.output) and not args.archive:
        return diagnostics.diagnose_results(spark, args.output)
    return diagnostics.model_diagnostics_report(
        spark, args.data, args.output, args.boosted_model
    )


def _leaderboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the output directory's leaderboard as Markdown, falling back to the archive."""
    if leaderboard_path(spark, args.output):
        return leaderboard.results_leaderboard_view(spark, args.output)
    return leaderboard.leaderboard_view(spark, args.data, args.output)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming query, resuming from its last checkpoint."""
    return _STREAMS[args.stream](spark, args.data, args.output, args.every)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, help_source: Callable | None = None):
        summary = (help_source or handler).__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", default="data", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", default="results", help="folder for the results"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_cv_command(
        name: str, handler: Callable, default_fold_plan: str | None = None
    ):
        subparser = add_command(name, handler)
        help_text = f"a stored plan or '{SHUFFLED}' (default: {default_fold_plan or 'row_id mod 5'})"
        subparser.add_argument("--fold-plan", default=default_fold_plan, help=help_text)
        return subparser

    import_parser = add_command("import-csv", _import_csv)
    import_parser.add_argument("--train", help="labelled CSV file, folder or pattern")
    import_parser.add_argument("--test", help="unlabelled CSV file, folder or pattern")
    add_command("check", _check)

    models_help = f"any of {', '.join(DEFAULT_LEARNERS)}"
    train_parser = add_cv_command("train", _train)
    train_parser.add_argument("models", nargs="*", help=models_help)
    train_parser.add_argument(
        "--resume", action="store_true", help="keep the finished models"
    )
    add_command("retrain", _retrain).add_argument("models", nargs="+", help=models_help)
    add_command("score", _score).add_argument("models", nargs="*", help=models_help)

    add_cv_command("search", _search, SHUFFLED).add_argument(
        "--grids",
        type=json.loads,
        default=search.PENALTY_GRIDS,
        help='JSON such as {"rf": {"max_depth": [8, 12]}, "lasso_te200": {}}',
    )
    add_cv_command("search-lasso", _search_lasso)
    add_cv_command("search-trees", _search_trees).add_argument(
        "--draws", type=int, default=0, help="random settings to add for each model"
    )
    add_command("ablate", _ablate)

    select_parser = add_cv_command("select", _select, SHUFFLED)
    select_parser.add_argument(
        "models", nargs="*", default=[LASSO, MEDIAN], help=models_help
    )
    submit_parser = add_cv_command("submit", _submit)
    calibrate_parser = add_cv_command("calibrate", _calibrate)
    for command_parser in (train_parser, submit_parser, calibrate_parser):
        command_parser.add_argument(
            "--solver", choices=SOLVERS, default="gram", help="for linear models"
        )
    calibrate_parser.add_argument("--scale", type=float, default=DEFAULT_SCALE)
    calibrate_parser.add_argument("--shift", type=float, default=DEFAULT_SHIFT)
    diagnose_parser = add_command("diagnose", _diagnose)
    diagnose_parser.add_argument(
        "--archive", action="store_true", help="use the archive in any case"
    )
    diagnose_parser.add_argument(
        "--boosted-model", help="saved tree model to add to the archive's report"
    )
    add_command("leaderboard", _leaderboard)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("stream", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    for name, job in _SIMPLE_JOBS.items():
        add_command(
            name, lambda spark, args, job=job: job(spark, args.data, args.output), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    with scratch(spark):
        args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=40)
