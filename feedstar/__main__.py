"""``python -m feedstar``: see :mod:`feedstar.cli`."""

from feedstar.cli import main

main()
