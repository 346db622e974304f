"""Command-line interface with one command per job. Each prints its report as a line of JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from shelfcast.cli import batch, questions, streams
from shelfcast.scratch import clear_scratch
from shelfcast.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *questions.COMMANDS)
PROGRAM = "shelfcast"


def build_parser(
    commands: Sequence = COMMANDS, program: str = PROGRAM
) -> argparse.ArgumentParser:
    """Build the argument parser. The selected command's handler is exposed as ``args.run``."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in commands:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            option.add_to(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence = COMMANDS,
    program: str = PROGRAM,
) -> None:
    """Run one command and clean up its intermediate results, even if it fails."""
    args = build_parser(commands, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        print(json.dumps(args.run(spark, args)))
    finally:
        clear_scratch(spark)
