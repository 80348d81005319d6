"""Entry point for ``python -m auditloom`` and for ``spark-submit``."""

from auditloom.cli import main

if __name__ == "__main__":
    main()
