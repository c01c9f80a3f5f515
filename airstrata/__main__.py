from airstrata.cli import main

raise SystemExit(main())
