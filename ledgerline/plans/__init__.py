"""Reports: balances, counterparty countries, company views and monitoring."""
