from claimspark.cli import main

raise SystemExit(main())
