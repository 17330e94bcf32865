"""Entry point for ``python -m lineweave`` and ``spark-submit``."""

from lineweave.cli import main

main()
