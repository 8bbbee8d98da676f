"""CLI entry point for ``python -m fleetpulse`` or ``spark-submit``."""

from fleetpulse.cli import main

if __name__ == "__main__":
    main()
