"""Entry point for `python -m cardlake` and for spark-submit."""

from cardlake.cli import main

if __name__ == "__main__":
    main()
