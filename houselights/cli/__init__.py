"""Command-line interface: :mod:`.parser` defines the commands and :mod:`.commands` implements them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from houselights.cli.parser import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("houselights").setLevel(logging.INFO)
    args.run(args)
