"""CLI entry point for `python -m twinshelf` and `spark-submit`."""

from twinshelf.cli import main

if __name__ == "__main__":
    main()
