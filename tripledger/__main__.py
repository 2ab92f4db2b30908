"""Entry point. Run `python -m tripledger`, or pass this file to `spark-submit`."""

from tripledger.cli import main

raise SystemExit(main())
