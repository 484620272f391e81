import sys

from viewledger.cli import main

sys.exit(main())
