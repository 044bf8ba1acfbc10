"""Entry point for ``python -m review_aspects`` and for ``spark-submit``."""

from review_aspects.cli import main

if __name__ == "__main__":
    main()
