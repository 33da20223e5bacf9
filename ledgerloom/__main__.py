"""``python -m ledgerloom``: see :mod:`ledgerloom.cli`."""

import sys

from ledgerloom.cli import main

sys.exit(main())
