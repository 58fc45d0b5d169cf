import sys

from scopesift.cli import main

sys.exit(main())
