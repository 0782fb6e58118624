"""Entry point for `python -m ledgermend` and `spark-submit`."""

from ledgermend.cli import main

if __name__ == "__main__":
    main()
