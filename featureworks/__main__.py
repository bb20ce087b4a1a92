"""Entry point for ``python -m featureworks``. See :mod:`featureworks.cli`."""

from featureworks.cli import main

if __name__ == "__main__":
    main()
