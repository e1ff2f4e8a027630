"""Entry point for ``python -m classmill`` and ``spark-submit``."""

from classmill.cli import main

if __name__ == "__main__":
    main()
