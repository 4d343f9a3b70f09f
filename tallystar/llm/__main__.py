"""Entry point for ``python -m tallystar.llm`` and spark-submit."""

import sys

from tallystar.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
