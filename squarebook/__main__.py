"""Entry point for ``python -m squarebook`` and for ``spark-submit``."""

from squarebook.cli import main

raise SystemExit(main())
