"""CLI entry point. Run ``python -m starreel`` or pass this file to ``spark-submit``."""

from starreel.cli import main

raise SystemExit(main())
