import sys

from cytocohort.cli import main

sys.exit(main())
