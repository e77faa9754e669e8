"""Entry point for ``python -m houselights``. See :mod:`houselights.cli`."""

from houselights.cli import main

if __name__ == "__main__":
    main()
