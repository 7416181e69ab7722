"""Entry point for ``python -m marketframe``. See :mod:`marketframe.cli`."""

from marketframe.cli import main

main()
