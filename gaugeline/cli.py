"""Analyse a folder of readings from the command line."""

import argparse
import logging
from collections.abc import Sequence

from gaugeline.parameters import DEFAULTS, PARAMETER_NAMES
from gaugeline.plans.runs import analyze_export, analyze_folder
from gaugeline.session import build_session

logger = logging.getLogger("gaugeline")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeline", description=__doc__, allow_abbrev=False
    )
    parser.add_argument("input_dir", help="searched at any depth for the readings file")
    parser.add_argument(
        "results_dir", help="receives three CSV tables and manifest.json"
    )
    parser.add_argument(
        "--export", action="store_true", help="read all CSV files as parts of one table"
    )
    parser.add_argument(
        "--layout",
        action="append",
        default=[],
        help="a time layout to try first, such as 'DD.MM.YYYY hh:mm'",
    )
    for name in PARAMETER_NAMES:
        parser.add_argument(
            f"--{name}",
            nargs="?",
            const="",
            help=f"default: {getattr(DEFAULTS, name)!r}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one analysis. Unknown arguments and invalid values are logged as warnings and do not abort the run."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    args, unknown_args = _build_parser().parse_known_args(argv)
    if unknown_args:
        logger.warning("ignoring unknown arguments: %s", " ".join(unknown_args))
    analyze = analyze_export if args.export else analyze_folder
    raw_params = {name: getattr(args, name) for name in PARAMETER_NAMES}
    run = analyze(
        build_session(), args.input_dir, args.results_dir, args.layout, **raw_params
    )

    run_stats = run.facts.first()
    for warning in run_stats["parameter_warnings"]:
        logger.warning(warning)
    for finding in run.findings().collect():
        logger.log(
            logging.INFO if finding["severity"] == "note" else logging.WARNING,
            finding["message"],
        )
    logger.info(
        "%(n_instruments)d instruments, %(n_buckets)d buckets, %(n_anomalies_kept)d anomalies reported",
        run_stats.asDict(),
    )
