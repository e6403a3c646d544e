from haulbook.cli import main

raise SystemExit(main())
