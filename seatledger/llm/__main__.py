"""CLI entry point: `python -m seatledger.llm report NAME --data FOLDER [--save FOLDER]`."""

import sys

from seatledger.cli import main
from seatledger.llm import queries
from seatledger.registry import collect_public_functions

GROUPS = {
    "report": (
        "run a corpus operator over a whole table",
        collect_public_functions(queries),
    )
}

if __name__ == "__main__":
    sys.exit(main(offered=GROUPS))
