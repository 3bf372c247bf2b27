"""Models that estimate what the reports hard-code or drop: bands, tiers, amounts, segments and outliers."""
