"""Invoice reconciliation, developer payouts and forecast evaluation."""
