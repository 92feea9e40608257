"""Command-line interface: ``paxlens <job> --data-dir DIR [options]``.

Each job's options come from its function signature, and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from paxlens.catalog import JOBS, Job
from paxlens.models.growth import BoostingParams
from paxlens.session import build_session
from paxlens.sources import snapshots
from paxlens.versions import ModelVersion, parse_version


def _as_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` as an argparse type that shows the original error message to the user."""

    def parse_argument(text: str) -> object:
        try:
            return parse(text)
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from None

    return parse_argument


def _parse_float_or_str(text: str) -> float | str:
    try:
        return float(text)
    except ValueError:
        return text


OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "out_dir": {
        "help": "folder for what the job stores; give the same one to rerun or resume"
    },
    "model_dir": {"help": "folder that a training job saved the model in"},
    "version": {"type": _as_argument_type(parse_version), "help": "model version"},
    "view": {"type": int, "help": "number of the feature view"},
    "n_trials": {"type": int, "help": "parameter sets to try"},
    "params": {
        "type": _as_argument_type(lambda text: BoostingParams(**json.loads(text))),
        "help": "boosting parameters as a JSON object",
    },
    "n_final_features": {"type": int, "help": "features in the last model"},
    "control": {
        "action": argparse.BooleanOptionalAction,
        "help": "also fit on shuffled labels",
    },
    "n_bars": {"type": int, "help": "features to show"},
    "sample_size": {"type": int, "help": "rows to explain"},
    "split_feature": {"help": "feature that defines a group of respondents"},
    "split_value": {"type": _parse_float_or_str, "help": "its value inside the group"},
    "pair": {"nargs": 2, "metavar": "INPUT", "help": "two inputs to vary together"},
    "repeats": {"type": int, "help": "permutations of each feature"},
    "seed": {"type": int, "help": "seed of the random draw"},
    "database": {"help": "database that keeps the views beyond this session"},
    "strict": {
        "action": "store_true",
        "help": "fail on odd input instead of reporting it",
    },
}


def _add_job_subparser(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.partition("\n")[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        option = dict(OPTIONS[parameter.name])
        default = parameter.default
        required = default is parameter.empty
        if default and not required:
            default_label = (
                default.name if isinstance(default, ModelVersion) else default
            )
            option["help"] += f" (default: {default_label})"
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **option
        )
    subparser.add_argument(
        "--save", metavar="TABLE", help="also publish the result as this table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paxlens", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_table, n_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paxlens").setLevel(logging.INFO)

    result_df = jobs[job_name](build_session(f"paxlens {job_name}"), **options)
    if output_table:
        result_df = snapshots.publish(result_df, output_table)
    result_df.show(n_rows, truncate=40)
