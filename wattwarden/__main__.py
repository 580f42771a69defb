"""Entry point for ``python -m wattwarden`` and spark-submit."""

from wattwarden.cli import main

if __name__ == "__main__":
    main()
