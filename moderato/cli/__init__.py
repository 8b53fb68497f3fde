"""Command-line interface. Run `python -m moderato <command>`, or pass the same arguments via `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from moderato.cli import classification, monitoring, queries, senders
from moderato.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moderato", description="Text moderation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (senders, classification, monitoring, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming command runs until it is stopped, fails or, with `--once`, has caught up."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moderato").setLevel(logging.INFO)
    args.run(build_session(f"moderato {args.command}"), args)
