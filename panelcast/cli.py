"""Command-line interface: run `python -m panelcast <command>`, or use `spark-submit`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelcast.functions.parsing import DATE_FORMAT
from panelcast.models.settings import WET_DRY
from panelcast.operators.splitting import DEFAULT_SEED
from panelcast.plans import analyses, exports, saved_models

ANALYSES = {
    "tree": analyses.DECISION_TREE,
    "tuned-tree": analyses.TUNED_TREE,
    "forest": analyses.RANDOM_FOREST,
    "tuned-forest": analyses.TUNED_FOREST,
    "boosted": analyses.BOOSTED_TREES,
}


def parse_analysis(text: str) -> analyses.Analysis:
    """Parse `NAME`, `NAME:<number of quantile classes>` or `NAME:wet-dry` into an analysis."""
    name, _, classes = text.partition(":")
    if name not in ANALYSES:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of {', '.join(ANALYSES)}"
        )
    if not classes:
        return ANALYSES[name]
    try:
        return ANALYSES[name].with_classes(
            WET_DRY if classes == "wet-dry" else int(classes)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_analyse_command(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = analyses.analyse_files(
        spark, options.paths, options.analyses, options.seed, options.date_format
    )
    if options.output:
        for index, report in enumerate(reports, start=1):
            report.save(f"{options.output}/{index}-{report.analysis.name}")


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> None:
    saved_models.score_files(
        spark, options.model, options.paths, options.output, options.date_format
    )


def _run_archive_command(spark: SparkSession, options: argparse.Namespace) -> None:
    exports.load_archive(
        spark, options.paths, options.archive, options.quarantine, options.date_format
    )


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "paths", nargs="+", help="station text files, folders or globs"
    )
    input_parser.add_argument(
        "--date-format", default=DATE_FORMAT, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(
        "panelcast", description="Forecast precipitation classes."
    )
    commands = parser.add_subparsers(required=True)

    analyse = commands.add_parser(
        "analyse", parents=[input_parser], help="fit models and report on them"
    )
    analyse.add_argument(
        "--analyses",
        nargs="+",
        type=parse_analysis,
        default=[analyses.DECISION_TREE],
        metavar="NAME[:CLASSES]",
        help=f"any of {', '.join(ANALYSES)}; CLASSES is a number or wet-dry (default: tree:3)",
    )
    analyse.add_argument("--seed", type=int, default=DEFAULT_SEED)
    analyse.add_argument("--output", help="a new folder for the reports and the models")
    analyse.set_defaults(run=_run_analyse_command)

    score = commands.add_parser(
        "score", parents=[input_parser], help="score files with a saved model"
    )
    score.add_argument("--model", required=True, help="the folder of a saved model")
    score.add_argument(
        "--output", required=True, help="a new folder for the scored rows"
    )
    score.set_defaults(run=_run_score_command)

    archive = commands.add_parser(
        "archive", parents=[input_parser], help="load files into the archive"
    )
    archive.add_argument(
        "--archive", required=True, help="the folder of the archive table"
    )
    archive.add_argument(
        "--quarantine", required=True, help="the folder for lines with a bad key"
    )
    archive.set_defaults(run=_run_archive_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.builder.appName("panelcast").getOrCreate(), options)
