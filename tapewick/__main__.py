"""Run as ``python -m tapewick``, or pass this file to ``spark-submit``."""

from tapewick.cli import main

main()
