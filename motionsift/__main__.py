from motionsift.cli import main

raise SystemExit(main())
