from linetally.cli import main

raise SystemExit(main())
