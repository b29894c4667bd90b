"""Run the favourite report job: ``python -m favorank INPUT [INPUT ...] OUTPUT [options]``."""

import sys

from favorank.plans.job import main

sys.exit(main())
