"""Run a job with ``python -m gatecast``, or by passing this file to ``spark-submit``."""

from gatecast.cli import main

if __name__ == "__main__":
    main()
