"""Entry point for ``python -m tillmere`` and ``spark-submit``."""

from tillmere.cli import main

if __name__ == "__main__":
    main()
