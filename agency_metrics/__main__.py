"""``python -m agency_metrics <job> ...`` runs a job from the command line."""

import sys

from agency_metrics.cli import main

sys.exit(main())
