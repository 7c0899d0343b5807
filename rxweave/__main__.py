"""Entry point for `python -m rxweave` and for `spark-submit`."""

from rxweave.cli import main

if __name__ == "__main__":
    main()
