"""Command-line interface: `python -m matinee --home FOLDER COMMAND ...`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matinee import schemas
from matinee.jobs import models
from matinee.jobs.features import MODES, build_features
from matinee.jobs.refresh import create_refresh_job, refresh_recommendations
from matinee.jobs.workspace import Workspace
from matinee.models.factors import FactorModel
from matinee.session import build_session
from matinee.sources.database import ServingDatabase
from matinee.sources.files import require_paths_absent
from matinee.sources.scratch import scratch_scope
from matinee.sources.tables import read_table, write_table

_MODELS = ("rank", "recall")


def _features(
    spark: SparkSession, workspace: Workspace, args: argparse.Namespace
) -> None:
    build_features(spark, workspace, args.source)


def _train(spark: SparkSession, workspace: Workspace, args: argparse.Namespace) -> None:
    if args.model == "rank":
        print(f"{workspace.ranker}: {models.train_rank(spark, workspace)}")
    else:
        print(
            f"{workspace.factor_model}: test RMSE {models.train_recall(spark, workspace)}"
        )


def _run_inference(
    spark: SparkSession, workspace: Workspace, args: argparse.Namespace
) -> None:
    require_paths_absent(spark, args.output)
    ratings = read_table(spark, args.ratings or workspace.test, schemas.RATINGS)
    if args.model == "rank":
        result = models.use_rank(spark, workspace, ratings)
    else:
        result = models.use_recall(
            FactorModel.load(spark, workspace.factor_model), ratings
        )
    write_table(result, args.output)


def _refresh(
    spark: SparkSession, workspace: Workspace, args: argparse.Namespace
) -> None:
    history = workspace.read_splits(spark)
    database = ServingDatabase.from_settings(spark)
    job = create_refresh_job(
        spark, workspace, history, database, args.ranker, args.cold_start
    )
    refresh_recommendations(
        job, workspace.landing, args.every, args.archive, args.everyone
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="Movie recommendations on Spark."
    )
    parser.add_argument("--home", required=True, help="the workspace folder")
    commands = parser.add_subparsers(required=True)

    features = commands.add_parser(
        "features", help="turn raw files into features and splits"
    )
    features.add_argument("source", choices=MODES)
    features.set_defaults(run=_features)

    train = commands.add_parser(
        "train", help="fit and save the ranker or the recall model"
    )
    train.add_argument("model", choices=_MODELS)
    train.set_defaults(run=_train)

    use = commands.add_parser(
        "use", help="score pairs, or recall movies, with a saved model"
    )
    use.add_argument("model", choices=_MODELS)
    use.add_argument(
        "--ratings", help="Parquet ratings to work on (default: the test split)"
    )
    use.add_argument("--output", required=True, help="a new folder for the result")
    use.set_defaults(run=_run_inference)

    refresh = commands.add_parser(
        "refresh", help="publish new lists for the users who just rated"
    )
    refresh.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    refresh.add_argument("--archive", help="a folder to which consumed files are moved")
    refresh.add_argument(
        "--everyone", action="store_true", help="refresh all logged users"
    )
    refresh.add_argument(
        "--ranker", help="serve from the ranker saved here, of any kind"
    )
    refresh.add_argument(
        "--cold-start",
        action="store_true",
        help="fill in missing profiles and empty lists",
    )
    refresh.set_defaults(run=_refresh)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Invalid arguments exit with a usage error before Spark is started."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.run(spark, Workspace.under(args.home), args)
