from quaystar.cli import main

raise SystemExit(main())
