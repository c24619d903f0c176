"""CLI for the corpus queries: ``python -m vanebook.llm <command> --folder <input tables> [options]``."""

import sys

from vanebook.catalog import get_public_functions
from vanebook.cli import main
from vanebook.llm import queries

sys.exit(main(commands=get_public_functions(queries)))
