import sys

from vanebook.cli import main

sys.exit(main())
