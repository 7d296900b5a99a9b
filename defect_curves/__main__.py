"""Entry point for `python -m defect_curves` and spark-submit."""

from defect_curves.cli import main

if __name__ == "__main__":
    main()
