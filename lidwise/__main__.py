from lidwise.cli import main

raise SystemExit(main())
