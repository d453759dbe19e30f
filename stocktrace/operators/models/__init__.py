"""Statistical models of demand, shortage risk and suppliers."""
