"""Entry point for `python -m rxweave.llm` and for `spark-submit`."""

from rxweave.llm.cli import main

if __name__ == "__main__":
    main()
