"""Load, maintain and query a warehouse of online-learning data."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException

from edumart.cli import loading, maintenance, reading, streams
from edumart.cli.arguments import Call, Command
from edumart.storage.table import TableNotFoundError

log = logging.getLogger("edumart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code so that schedulers can detect failures."""
    context = _build_parser().parse_args(argv, Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        context.command.run(context)
    except (
        TableNotFoundError,
        OSError,
        PySparkException,
        RuntimeError,
        ValueError,
    ) as error:
        log.error(
            "%s failed: %s", context.command.name, error, exc_info=context.traceback
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("edumart", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (loading, maintenance, streams, reading):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subparsers)
    return parser
